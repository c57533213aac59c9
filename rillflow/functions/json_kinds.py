"""Strict JSON payloads as VARIANT values, with the JSON kind of each field.

``try_parse_json`` parses strict JSON (a ``NaN`` token, truncated text or single quotes give
NULL) into Spark's VARIANT type. The kind of a value comes from ``schema_of_variant``, so a
quoted number is told apart from a number and an absent field from a JSON null. Everything runs
inside the JVM; no payload is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def allow_repeated_names(df: DataFrame) -> DataFrame:
    """Lets the session of ``df`` parse objects that repeat a field name, which JSON allows; the last
    value counts. Without this setting Spark takes them for broken."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse(text: Column) -> Column:
    """VARIANT of a strict JSON text, NULL when the text is not exactly one strict JSON value.

    The parser stops after the first complete value. Text after it breaks at least one of the two
    wrappers below, since nothing can close an array and an object alike."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.variant_get(in_object, "$.v", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def kind_of(v: Column) -> Column:
    """JSON kind of a VARIANT value: string, number, boolean, null, object or array; NULL for a
    SQL NULL (an absent field)."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), None)
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
              | s.startswith("DECIMAL"), "number")
        .otherwise(F.lower(s))
    )


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level field (or a dotted nested path), NULL when absent."""
    path = "$" + "".join(f"['{p}']" for p in name.split(".")) if "." in name else _path(name)
    return F.variant_get(v, path, "variant")


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def number_field(v: Column, name: str) -> Column:
    """The field as double when it is a JSON number (not a quoted one), else NULL."""
    f = field(v, name)
    return F.when(kind_of(f) == "number", F.try_variant_get(f, "$", "double"))


def integer_field(v: Column, name: str, sql_type: str = "int") -> Column:
    """The field when it is a JSON integer within ``sql_type``'s range, else NULL."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f).isin(*INTEGER_KINDS),
                  F.try_variant_get(f, "$", sql_type))


def timestamp_field(v: Column, name: str) -> Column:
    """The field read as a zone-less timestamp when it is ISO-8601 text, else NULL."""
    return string_field(v, name).try_cast("timestamp_ntz")


def present(v: Column, name: str) -> Column:
    """True when the object has the field, even with a JSON null value."""
    return field(v, name).isNotNull()


def fields_with_kinds(v: Column) -> Column:
    """MAP of field name to VARIANT value for an object (NULL for other values)."""
    return F.when(is_object(v), F.variant_get(v, "$", "map<string,variant>"))
