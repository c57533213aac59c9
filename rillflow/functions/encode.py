"""Encoding rows as keyed JSON topic records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_object(fields: Mapping[str, Column]) -> Column:
    """UTF-8 JSON text of one object with exactly ``fields``; NULL values are written as JSON
    null."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]),
                     {"ignoreNullFields": "false"})


def topic_records(df: DataFrame, topic: str, key: Column, fields: Mapping[str, Column]
                  ) -> DataFrame:
    """``topic, key, value`` rows ready for a topic or file sink; an empty key becomes NULL."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.nullif(key, F.lit("")).alias("key"),
        json_object(fields).alias("value"),
    )
