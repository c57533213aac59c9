"""Words of a text as column expressions, with their positions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything but 0-9, a-z and characters outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; an empty array for NULL."""
    low = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase,
                      string.ascii_lowercase)
    return F.array_remove(F.split(low, SEPARATORS), "")


def with_grams(docs: DataFrame, width: int) -> DataFrame:
    """One row per position of ``words``: ``pos`` and the words g0, g1, ... that start there
    (NULL beyond the end). A row without words gives one row of NULLs."""
    following = [F.col("words"), *(F.slice("words", i + 1, F.size("words"))
                                   for i in range(1, width))]
    spread = docs.select("*", F.posexplode_outer(F.arrays_zip(
        *(c.alias(f"g{i}") for i, c in enumerate(following)))).alias("pos", "gram"))
    return spread.select(*docs.columns, "pos", "gram.*")


def small(df: DataFrame, most_rows: int, most_bytes: int = 64 << 20) -> DataFrame:
    """Marks a table for broadcast if it is counted to have no more than ``most_rows`` rows and
    ``most_bytes`` bytes of content; beyond that Spark joins it by a shuffle."""
    found = df.limit(most_rows + 1).select(F.length(F.to_json(F.struct("*"))).alias("n")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if found.rows <= most_rows and found.bytes <= most_bytes else df
