"""Arithmetic on zone-less timestamps that no session time zone or clock change can shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, counted in its own days."""
    seconds = (F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600
               + F.minute(ts) * 60)
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def iso_text(ts: Column) -> Column:
    """A zone-less timestamp as ISO-8601 text with all six fraction digits
    (``2026-02-03T10:00:00.123456``); NULL stays NULL."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 6), 6, "0"))
