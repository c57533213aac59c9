"""Strict conversion of text fields to numbers.

Spark's casts accept things a CSV validator must reject (``NaN``, ``Infinity``, padded text under
some settings) and reject things it must accept (``3.7`` into an integer under ANSI rules), so the
accepted spellings are stated here as patterns and the conversion is built from ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def _canonical(type_name: str) -> str:
    t = type_name.strip().lower()
    aliases = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint",
               "float": "double"}
    return aliases.get(t, t)


def parse_number(text: Column, type_name: str) -> Column:
    """Reads trimmed text as a decimal number (exponent form allowed) into ``type_name``.

    Integer targets truncate toward zero (``'3.7'`` gives 3, ``'-3.7'`` gives -3) and give NULL
    outside their range. NULL, empty text, ``NaN``, infinities, commas and other junk give NULL.
    """
    t = _canonical(type_name)
    s = trimmed(text)
    ok = s.rlike(DECIMAL_TEXT)
    if t in ("double",):
        return F.when(ok, _finite(s.try_cast("double")))
    if t in ("int", "bigint", "smallint", "tinyint"):
        # Without an exponent the digits before the point are the answer, whatever follows.
        whole = F.regexp_replace(s, r"\..*$", "")
        whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
        exponent = s.rlike("[eE]")
        return F.when(ok & ~exponent, whole.try_cast(t)).otherwise(
            F.when(ok & exponent, s.try_cast("decimal(38,18)").try_cast(t)))
    raise ValueError(f"unsupported numeric type name: {type_name!r}")


def parse_strict(text: Column, type_name: str) -> Column:
    """Reads trimmed text under a declared CSV schema: integer columns accept only an optional
    sign and digits (in range), floating columns also accept decimals and exponents."""
    t = _canonical(type_name)
    s = trimmed(text)
    if t in ("double",):
        return F.when(s.rlike(DECIMAL_TEXT), _finite(s.try_cast("double")))
    if t in ("int", "bigint", "smallint", "tinyint"):
        return F.when(s.rlike(INTEGER_TEXT), s.try_cast(t))
    raise ValueError(f"unsupported numeric type name: {type_name!r}")


def canonical_type(type_name: str) -> str:
    """Normalised numeric type name (``integer`` is ``int``, ``long`` is ``bigint``); raises on
    names it does not know."""
    t = _canonical(type_name)
    if t not in ("int", "bigint", "smallint", "tinyint", "double"):
        raise ValueError(f"unsupported numeric type name: {type_name!r}")
    return t
