"""File sources and sinks: any Spark format, typed CSV, exact CSV, cached scans."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def scan_file(spark: SparkSession, path: str, file_format: str = "csv", header: bool = True,
              infer_schema: bool = True, schema: T.StructType | str | None = None) -> DataFrame:
    """Reads any Spark file format; CSV with a header and type inference unless a schema is
    given (a declared schema avoids the extra inference pass over the data)."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.option("header", header).option("inferSchema",
                                                        infer_schema and schema is None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# NULL marker of typed CSV tables, so that NULL and empty text stay distinct.
CSV_NULL = "\\N"


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   view: str | None = None, null_value: str = CSV_NULL) -> DataFrame:
    """Reads header-less CSV under a declared schema (no inference pass) and optionally
    registers it as a view. Quoted empty fields stay empty text; ``null_value`` marks NULL."""
    df = (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
          .option("nullValue", null_value).option("emptyValue", "").option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    if view:
        df.createOrReplaceTempView(view)
    return df


def scan_cached(spark: SparkSession, path: str, file_format: str = "parquet",
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Reads a table and holds it in memory; call ``unpersist`` when done."""
    return held(spark.read.format(file_format).load(path), level)


def held(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keeps a table in memory for repeated use and reports its size; call ``unpersist`` when
    done."""
    df = df.persist(level)
    log.info("%s rows of %s columns are held in memory", df.count(), len(df.columns))
    return df


def sink_file(df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
    """Writes a table in any Spark format (CSV with a header)."""
    w = df.write.format(file_format).mode(mode)
    if file_format == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def sink_csv_typed(df: DataFrame, path: str, schema: T.StructType, mode: str = "append",
                   null_value: str = CSV_NULL) -> None:
    """Inserts rows by position into a declared CSV table: column i of ``df`` goes to field i of
    ``schema`` (cast to its type). NULL is written as ``null_value``, empty text as a quoted
    empty field, and text keeps its surrounding spaces."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    positioned = df.toDF(*[f.name for f in schema.fields])
    typed = positioned.select(*[positioned[f.name].cast(f.dataType).alias(f.name)
                                for f in schema.fields])
    (typed.write.mode(mode).option("header", False).option("nullValue", null_value)
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


# CSV files that lose nothing. Within text, a backslash starts one of three codes, so the NULL marker
# and line breaks cannot occur in it and every line of a file is a row, which lets Spark split files.
TEXT_CODES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
EXACT_CSV = {"header": True, "nullValue": CSV_NULL, "quote": '"', "escape": '"',
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _recoded(df: DataFrame, codes) -> DataFrame:
    def recode(c: Column) -> Column:
        for old, new in codes:
            c = F.replace(c, F.lit(old), F.lit(new))
        return c

    return df.select(*[recode(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def save_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes CSV files with a header that :func:`load_csv` reads back without any change: NULL,
    empty text, the word null, NaN, spaces, quotes and line breaks stay apart."""
    _recoded(df, TEXT_CODES).write.mode(mode).options(**EXACT_CSV, emptyValue='""').csv(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads files of :func:`save_csv`. The header must name the columns of ``schema``, and a value
    that is not of its type is an error."""
    try:
        rows = spark.read.schema(schema).options(
            **EXACT_CSV, emptyValue="", enforceSchema=False, mode="FAILFAST").csv(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"no CSV files can be read at {path}: {error}") from error
    return _recoded(rows, [(new, old) for old, new in reversed(TEXT_CODES)])
