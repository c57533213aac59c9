"""Sources and sinks by round trip: what is written reads back the same."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators import ranking
from rillflow.plans.staff import PEOPLE_OUT_SCHEMA, clean_mean_fill
from rillflow.sources import files
from tests.conftest import data_folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_any_format_round_trip(spark, scratch, fmt):
    src = spark.read.parquet(os.path.join(data_folder("odd"), "merchants.parquet"))
    path = os.path.join(scratch, fmt)
    files.sink_file(src, path, fmt)
    back = files.scan_file(spark, path, fmt, schema=src.schema)
    _same(src, back)


def test_csv_with_header_and_inference(spark, scratch):
    src = spark.createDataFrame([(1, "a b", 2.5), (2, None, None)], "id int, name string, x double")
    path = os.path.join(scratch, "csv")
    files.sink_file(src, path, "csv")
    back = files.scan_file(spark, path)
    assert [f.dataType for f in back.schema.fields] == [T.IntegerType(), T.StringType(),
                                                        T.DoubleType()]
    _same(src, back)


def test_typed_csv_appends_by_position(spark, scratch):
    rows = [(None, "", 0, 0.0, " Sales ", 0), (7, "Ann, Jr.", 31, 1.5, "Unassigned", 3)]
    df = spark.createDataFrame(rows, "a long, b string, c int, d double, e string, f int")
    path = os.path.join(scratch, "people")
    files.sink_csv_typed(df, path, PEOPLE_OUT_SCHEMA)
    files.sink_csv_typed(df, path, PEOPLE_OUT_SCHEMA)
    back = files.scan_csv_typed(spark, path, PEOPLE_OUT_SCHEMA, view="people_out")
    assert back.columns == [f.name for f in PEOPLE_OUT_SCHEMA.fields]
    _same(df.unionByName(df).toDF(*back.columns), back)
    assert spark.sql("SELECT count(*) FROM people_out").first()[0] == 4
    with pytest.raises(ValueError):
        files.sink_csv_typed(df.drop("f"), path, PEOPLE_OUT_SCHEMA)


def test_cached_scan(spark, scratch):
    path = os.path.join(data_folder("sf0.001"), "staff.parquet")
    df = files.scan_cached(spark, path)
    try:
        assert df.is_cached and df.count() == spark.read.parquet(path).count()
    finally:
        df.unpersist()


def test_mean_fill_pipeline_from_csv(spark, scratch):
    """The cleaning pipeline reads a header CSV export with inferred types as well."""
    staff = spark.read.parquet(os.path.join(data_folder("sf0.01"), "staff.parquet")).drop(
        "hired_at")
    csv_path = os.path.join(scratch, "export")
    files.sink_file(staff, csv_path, "csv")
    raw = files.scan_file(spark, csv_path)
    out = os.path.join(scratch, "cleaned")
    report = clean_mean_fill(raw, out)
    assert report["row_count"] == staff.count() and report["column_count"] == 5
    cleaned = spark.read.parquet(out)
    assert cleaned.where(F.col("age").isNull() | F.col("salary").isNull()).count() == 0
    assert report["rows_removed"] == report["row_count"] - cleaned.count()


def test_exact_csv_keeps_every_value(spark, scratch):
    """Texts that a CSV reader could take for something else."""
    texts = [None, "", " ", "null", "NULL", "\\N", "\\", "\\n", "\n", "\r\n", "a\\\nb", '"', '""', ",", "a,\"b\"",
             " x ", "\t", "#", "1e5", "NaN", "\u00e9\u2028\u0085", "x" * 100_000, "\\s", "'"]
    numbers = [None, float("nan"), float("inf"), -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    times = [None, dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2026, 3, 29, 2, 30)]
    rows = [(t, numbers[i % 7], times[i % 3], None if i % 5 else 2 ** 62, t)
            for i, t in enumerate(texts * 2)]
    df = spark.createDataFrame(rows, "a string, b double, c timestamp_ntz, d long, `e f` string")
    path = os.path.join(scratch, "exact")
    files.save_csv(df, path)
    back = files.load_csv(spark, path, df.schema)
    assert back.schema == df.schema
    _same(df, back)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        files.load_csv(spark, os.path.join(scratch, "nowhere"), df.schema)
    files.save_csv(df.limit(0), os.path.join(scratch, "none"))
    assert files.load_csv(spark, os.path.join(scratch, "none"), df.schema).count() == 0


def test_rows_are_numbered_across_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("n"), F.col("id").cast("string").alias("t"))
    got = ranking.numbered(df.repartition(7), [F.desc("n"), F.asc("t")], "place").collect()
    want = sorted(((-(i % 3), str(i)) for i in range(1000)))
    assert [(-r.n, r.t) for r in sorted(got, key=lambda r: r.place)] == want
    assert sorted(r.place for r in got) == list(range(1000))
    assert ranking.numbered(df.limit(0), [F.asc("t")], "place").count() == 0
