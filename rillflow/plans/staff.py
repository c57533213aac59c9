"""Jobs over the people export (``staff``) and its raw CSV form (``staff_text``): profiling,
missing-value handling, deduplication, scaling, banding, ranking and the cleaning pipelines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.numbers import parse_strict, trimmed
from rillflow.operators import clean, features, profile, ranking, scale
from rillflow.session import new_job_dir
from rillflow.sources.files import (held, load_csv, save_csv, scan_csv_typed, sink_csv_typed,
                                    sink_file)
from rillflow.sources.tables import read_table

log = logging.getLogger(__name__)

STAFF_NUMERIC = ("person_id", "age", "salary")
SCALED = ("age", "salary")
# Fixed defaults for missing people fields.
STAFF_DEFAULTS = {"name": "Unknown", "age": 0, "salary": 0.0, "department": "Unassigned"}
# Declared schema of the people CSV and of the typed six-column output.
PEOPLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("salary", T.DoubleType()),
    T.StructField("department", T.StringType()),
])
PEOPLE_OUT_SCHEMA = T.StructType(PEOPLE_SCHEMA.fields + [T.StructField("age_group",
                                                                      T.IntegerType())])
# Per-column conversions of the raw CSV fields.
TEXT_CAST_MAPPING = {"age": "integer", "salary": "double"}
TEXT_DECLARED_TYPES = {"id": "bigint", "age": "int", "salary": "double"}


def staff(spark: SparkSession, folder: str) -> DataFrame:
    """The people export as stored."""
    return read_table(spark, folder, "staff")


# --- profiling -------------------------------------------------------------------------------

def staff_profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the people export."""
    return profile.shape(staff(spark, folder))


def staff_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: present, NULL and NaN counts and numeric statistics."""
    return profile.column_profile(staff(spark, folder))


def staff_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, removed as exact repeats and left."""
    return profile.dedup_report(staff(spark, folder))


def staff_text_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared numeric column of the raw export: fields checked and failing conversion."""
    return profile.type_errors(read_table(spark, folder, "staff_text"), TEXT_DECLARED_TYPES)


# --- missing values ----------------------------------------------------------------------------

def staff_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """People rows without any missing value."""
    return clean.drop_incomplete(staff(spark, folder))


def staff_keep_required(spark: SparkSession, folder: str) -> DataFrame:
    """People rows whose id, name and age are present."""
    return clean.keep_required(staff(spark, folder), ["person_id", "name", "age"])


def staff_fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numbers replaced by zero."""
    return clean.fill_zero(staff(spark, folder))


def staff_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing fields replaced by fixed per-column defaults."""
    return clean.fill_constants(staff(spark, folder), STAFF_DEFAULTS)


def staff_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numbers replaced by the column mean, types kept."""
    return clean.impute_mean(staff(spark, folder), STAFF_NUMERIC)


def staff_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age and salary replaced by the exact median."""
    return clean.impute_median(staff(spark, folder), ["age", "salary"])


def staff_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, text included, replaced by the most frequent value."""
    return clean.impute_mode(staff(spark, folder),
                             ["name", "age", "salary", "department", "hired_at"])


def staff_text_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields converted by the per-column type mapping."""
    return clean.cast_columns(read_table(spark, folder, "staff_text"), TEXT_CAST_MAPPING)


# --- deduplication -----------------------------------------------------------------------------

def staff_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The people export without exact repeats."""
    return clean.distinct_rows(staff(spark, folder))


def staff_one_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """One whole record per person id."""
    return clean.one_per_key(staff(spark, folder), ["person_id"])


def staff_department_salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Salary statistics per department after removing exact repeats; department spellings that
    differ only in case or surrounding white space are one department."""
    rows = clean.distinct_rows(staff(spark, folder))
    sal = clean.usable_value(rows, "salary")
    return (
        rows.groupBy(F.lower(trimmed(F.col("department"))).alias("department"))
        .agg(
            F.count_distinct("person_id").alias("people"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(sal).alias("salaried"),
            F.avg(sal).alias("avg_salary"),
            F.min(sal).alias("min_salary"),
            F.max(sal).alias("max_salary"),
        )
    )


# --- features, scaling and ranking -------------------------------------------------------------

def staff_age_salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Age and salary band of each people row."""
    s = staff(spark, folder)
    return s.select(
        "person_id", "age", "salary",
        features.labelled_band(F.col("age"), features.AGE_BANDS).alias("age_band"),
        features.labelled_band(F.col("salary"), features.SALARY_BANDS).alias("salary_band"),
    )


def _scaled(df: DataFrame) -> DataFrame:
    return df.select("person_id", "age", "salary", "age_scaled", "salary_scaled")


def staff_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Age and salary standardised to zero mean and unit sample deviation."""
    return _scaled(scale.standard(staff(spark, folder), SCALED))


def staff_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Age and salary rescaled to the range 0 to 1."""
    return _scaled(scale.minmax(staff(spark, folder), SCALED))


def staff_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Age and salary scaled by median and interquartile range."""
    return _scaled(scale.robust(staff(spark, folder), SCALED))


def staff_salary_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of salary within each department, highest first."""
    s = staff(spark, folder).select("person_id", "department", "salary")
    ranked = ranking.dense_rank_desc(s, ["department"], clean.usable_value(s, "salary"),
                                     "salary_rank")
    return ranked.select("person_id", "department", "salary", "salary_rank")


# --- cleaning pipelines ------------------------------------------------------------------------

def clean_mean_fill(df: DataFrame, output_path: str) -> dict:
    """Profiles ``df``, fills numeric NULL and NaN with column means (integral columns take the
    mean truncated toward zero), removes exact repeats and overwrites ``output_path`` as
    Parquet. Filling comes first, so repeats weigh on the means and rows made equal by the fill
    collapse. Returns the report: row and column counts, NULLs per column, repeats removed
    (filling keeps the row count, so repeats are the input rows minus the rows written)."""
    before = profile.shape(df).crossJoin(
        profile.null_counts(df).select(F.to_json(F.struct("*")).alias("nulls"))).first()
    filled = clean.impute_mean(df, clean.numeric_columns(df))
    sink_file(clean.distinct_rows(filled), output_path)
    written = df.sparkSession.read.parquet(output_path).count()
    report = {
        "row_count": before["row_count"], "column_count": before["column_count"],
        "nulls": before["nulls"], "rows_removed": before["row_count"] - written,
    }
    log.info("mean-fill cleaning: %s", report)
    return report


def clean_staff_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The mean-fill cleaning pipeline, written to Parquet and read back."""
    out = new_job_dir(spark, "clean_staff_mean_fill") + "/cleaned"
    clean_mean_fill(staff(spark, folder), out)
    return spark.read.parquet(out)


def typed_defaults(raw: DataFrame) -> DataFrame:
    """Raw text fields under the declared people schema: numbers read strictly after trimming,
    fixed defaults for missing fields (``id`` stays NULL), repeats dropped, age decade added."""
    typed = raw.select(
        parse_strict(F.col("id"), "bigint").alias("id"),
        F.col("name"),
        parse_strict(F.col("age"), "int").alias("age"),
        parse_strict(F.col("salary"), "double").alias("salary"),
        F.col("department"),
    )
    filled = clean.fill_constants(typed, STAFF_DEFAULTS)
    return clean.distinct_rows(filled).withColumn(
        "age_group", features.fixed_width_bin(F.col("age"), 10))


def clean_staff_typed_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The typed cleaning pipeline, appended to a declared CSV table and read back."""
    raw = read_table(spark, folder, "staff_text").select("id", "name", "age", "salary",
                                                          "department")
    out = new_job_dir(spark, "clean_staff_typed_defaults") + "/people_csv"
    sink_csv_typed(typed_defaults(raw), out, PEOPLE_OUT_SCHEMA)
    return scan_csv_typed(spark, out, PEOPLE_OUT_SCHEMA)


def mixed_fill(df: DataFrame) -> DataFrame:
    """Numbers filled with their exact (fractional) mean, text with ``Unknown``, repeats
    dropped, age decade added."""
    filled = clean.impute_mean(df, ["age", "salary"], keep_type=False)
    filled = filled.fillna("Unknown", subset=["name", "department"])
    return clean.distinct_rows(filled).withColumn(
        "age_group", features.fixed_width_bin(F.col("age"), 10))


def clean_staff_mixed_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed-fill cleaning pipeline, written to Parquet and read back."""
    out = new_job_dir(spark, "clean_staff_mixed_fill") + "/cleaned"
    sink_file(mixed_fill(staff(spark, folder)), out)
    return spark.read.parquet(out)


# --- saving and preparing ----------------------------------------------------------------------

def staff_csv_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The people export saved as CSV files, loaded back and held in memory, no value changed."""
    people = staff(spark, folder)
    path = new_job_dir(spark, "staff_csv_reload") + "/people"
    save_csv(people, path)
    return held(load_csv(spark, path, people.schema))


def prepare_for_models(people: DataFrame, output_path: str) -> dict:
    """Makes a training table of people rows and overwrites ``output_path`` with it.

    Missing ages and salaries take the mean, exact repeats are dropped, and then each row gets its
    age band, the number of its department (0 for the one with the most rows) and its standardised
    age and salary. Returns the report: rows, columns and NULLs before cleaning, repeats removed."""
    spark = people.sparkSession
    shape = profile.shape(people).first()
    nulls = profile.null_counts(people).first().asDict()
    cleaned = f"{new_job_dir(spark, 'prepare_for_models')}/cleaned"
    clean.distinct_rows(clean.impute_mean(people, SCALED)).write.parquet(cleaned)
    rows = spark.read.parquet(cleaned)
    departments = rows.where(F.col("department").isNotNull()).groupBy("department").count()
    index = ranking.numbered(departments, [F.desc("count"), F.asc("department")], "department_index")
    banded = rows.withColumn("age_band", features.labelled_band(F.col("age"), features.AGE_BANDS))
    sink_file(scale.standard(banded.join(index.drop("count"), "department", "left").select(
        *banded.columns, "department_index"), SCALED), output_path)
    report = {"row_count": shape["row_count"], "column_count": shape["column_count"], "nulls": nulls,
              "rows_removed": shape["row_count"] - rows.count()}
    log.info("prepared for models: %s", report)
    return report


def staff_model_ready(spark: SparkSession, folder: str) -> DataFrame:
    """The people export filled, deduplicated, encoded and scaled, as written."""
    out = new_job_dir(spark, "staff_model_ready") + "/prepared"
    prepare_for_models(staff(spark, folder), out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
STAFF_PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, 6 AS column_count FROM staff"

STAFF_DEDUP_REPORT_SQL = """
SELECT count(*) AS rows_in, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff))
       AS rows_removed, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS rows_left
FROM staff
"""

STAFF_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM staff"

STAFF_DROP_INCOMPLETE_SQL = """
SELECT * FROM staff
WHERE person_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL
  AND NOT isnan(salary) AND department IS NOT NULL AND hired_at IS NOT NULL
"""

STAFF_KEEP_REQUIRED_SQL = """
SELECT * FROM staff WHERE person_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
"""

STAFF_FILL_ZERO_SQL = """
SELECT person_id, name, coalesce(age, 0) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary,
       department, hired_at
FROM staff
"""

STAFF_FILL_DEFAULTS_SQL = """
SELECT person_id, coalesce(name, 'Unknown') AS name, coalesce(age, 0) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary,
       coalesce(department, 'Unassigned') AS department, hired_at
FROM staff
"""

STAFF_IMPUTE_MEAN_SQL = """
WITH m AS (SELECT avg(person_id) AS p, avg(age) AS a,
                  avg(salary) FILTER (WHERE NOT isnan(salary)) AS s FROM staff)
SELECT coalesce(person_id, CAST(trunc(m.p) AS BIGINT)) AS person_id, name,
       coalesce(age, CAST(trunc(m.a) AS INTEGER)) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN m.s ELSE salary END AS salary,
       department, hired_at
FROM staff, m
"""

STAFF_AGE_SALARY_BANDS_SQL = """
SELECT person_id, age, salary,
       CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'minor' WHEN age < 65 THEN 'adult'
            ELSE 'senior' END AS age_band,
       CASE WHEN salary IS NULL OR isnan(salary) THEN NULL WHEN salary < 50000 THEN 'Low'
            WHEN salary < 100000 THEN 'Medium' ELSE 'High' END AS salary_band
FROM staff
"""

STAFF_DEPARTMENT_SALARY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM staff),
s AS (SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS sal,
             lower(trim(department, E' \\t\\n\\r\\f\\x0B')) AS dep FROM d)
SELECT dep AS department, count(DISTINCT person_id) AS people, count(*) AS row_count,
       count(sal) AS salaried, avg(sal) AS avg_salary, min(sal) AS min_salary,
       max(sal) AS max_salary
FROM s GROUP BY dep
"""

STAFF_STANDARD_SCALE_SQL = """
WITH v AS (SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS sal FROM staff),
st AS (SELECT avg(age) ma, stddev_samp(age) sa, avg(sal) ms, stddev_samp(sal) ss FROM v)
SELECT person_id, age, salary,
       CASE WHEN age IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END
         AS age_scaled,
       CASE WHEN sal IS NULL THEN NULL WHEN ss = 0 THEN 0.0 ELSE (sal - ms) / ss END
         AS salary_scaled
FROM v, st
"""

STAFF_MINMAX_SCALE_SQL = """
WITH v AS (SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS sal FROM staff),
st AS (SELECT min(age) la, max(age) ha, min(sal) ls, max(sal) hs FROM v)
SELECT person_id, age, salary,
       CASE WHEN age IS NULL THEN NULL WHEN ha = la THEN 0.5
            ELSE (age - la) / CAST(ha - la AS DOUBLE) END AS age_scaled,
       CASE WHEN sal IS NULL THEN NULL WHEN hs = ls THEN 0.5 ELSE (sal - ls) / (hs - ls) END
         AS salary_scaled
FROM v, st
"""

STAFF_ROBUST_SCALE_SQL = """
WITH v AS (SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS sal FROM staff),
st AS (SELECT quantile_cont(age, 0.25) a1, quantile_cont(age, 0.5) a2,
              quantile_cont(age, 0.75) a3, quantile_cont(sal, 0.25) s1,
              quantile_cont(sal, 0.5) s2, quantile_cont(sal, 0.75) s3 FROM v)
SELECT person_id, age, salary,
       CASE WHEN age IS NULL THEN NULL WHEN a3 = a1 THEN 0.0 ELSE (age - a2) / (a3 - a1) END
         AS age_scaled,
       CASE WHEN sal IS NULL THEN NULL WHEN s3 = s1 THEN 0.0 ELSE (sal - s2) / (s3 - s1) END
         AS salary_scaled
FROM v, st
"""

STAFF_IMPUTE_MEDIAN_SQL = """
WITH st AS (SELECT quantile_cont(age, 0.5) a,
                   quantile_cont(salary, 0.5) FILTER (WHERE NOT isnan(salary)) s FROM staff)
SELECT person_id, name, coalesce(age, CAST(trunc(st.a) AS INTEGER)) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN st.s ELSE salary END AS salary,
       department, hired_at
FROM staff, st
"""

STAFF_SALARY_DENSE_RANK_SQL = """
SELECT person_id, department, salary,
       CASE WHEN salary IS NULL OR isnan(salary) THEN NULL ELSE CAST(dense_rank() OVER (
         PARTITION BY department, (salary IS NULL OR isnan(salary)) ORDER BY salary DESC)
         AS INTEGER) END AS salary_rank
FROM staff
"""

STAFF_TEXT_TYPE_ERRORS_SQL = """
WITH t AS (SELECT id, age, salary,
  regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS ti,
  regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS ta,
  regexp_replace(salary, '^\\s+|\\s+$', '', 'g') AS ts FROM staff_text),
r AS (SELECT
  id, age, salary,
  CASE WHEN regexp_full_match(ti, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(ti AS DECIMAL(38,8))) AS BIGINT) END AS ci,
  CASE WHEN regexp_full_match(ta, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(ta AS DECIMAL(38,8))) AS INTEGER) END AS ca,
  CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(ts AS DOUBLE) END AS cs FROM t)
SELECT * FROM (
  SELECT 'id' AS column_name, 'BIGINT' AS target_type, count(id) AS checked,
         count(*) FILTER (WHERE id IS NOT NULL AND ci IS NULL) AS failures FROM r
  UNION ALL
  SELECT 'age', 'INT', count(age), count(*) FILTER (WHERE age IS NOT NULL AND ca IS NULL) FROM r
  UNION ALL
  SELECT 'salary', 'DOUBLE', count(salary),
         count(*) FILTER (WHERE salary IS NOT NULL AND (cs IS NULL OR isinf(cs))) FROM r)
"""

CLEAN_STAFF_MEAN_FILL_SQL = """
WITH m AS (SELECT avg(person_id) AS p, avg(age) AS a,
                  avg(salary) FILTER (WHERE NOT isnan(salary)) AS s FROM staff)
SELECT DISTINCT coalesce(person_id, CAST(trunc(m.p) AS BIGINT)) AS person_id, name,
       coalesce(age, CAST(trunc(m.a) AS INTEGER)) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN m.s ELSE salary END AS salary,
       department, hired_at
FROM staff, m
"""

CLEAN_STAFF_MIXED_FILL_SQL = """
WITH m AS (SELECT avg(age) AS a, avg(salary) FILTER (WHERE NOT isnan(salary)) AS s FROM staff),
f AS (SELECT DISTINCT person_id, coalesce(name, 'Unknown') AS name,
        coalesce(CAST(age AS DOUBLE), m.a) AS age,
        CASE WHEN salary IS NULL OR isnan(salary) THEN m.s ELSE salary END AS salary,
        coalesce(department, 'Unknown') AS department, hired_at FROM staff, m)
SELECT *, CAST(floor(age / 10) AS INTEGER) AS age_group FROM f
"""

STAFF_COLUMN_PROFILE_SQL = """
SELECT 'person_id' AS column_name, count(person_id) AS present,
       count(*) - count(person_id) AS nulls, 0 AS nans, avg(person_id) AS mean,
       stddev_samp(person_id) AS stddev, CAST(min(person_id) AS DOUBLE) AS min_value,
       CAST(max(person_id) AS DOUBLE) AS max_value FROM staff
UNION ALL SELECT 'name', count(name), count(*) - count(name), 0, NULL, NULL, NULL, NULL
FROM staff
UNION ALL SELECT 'age', count(age), count(*) - count(age), 0, avg(age), stddev_samp(age),
       min(age), max(age) FROM staff
UNION ALL SELECT 'salary', count(*) FILTER (WHERE NOT isnan(salary)),
       count(*) - count(salary), count(*) FILTER (WHERE isnan(salary)),
       avg(salary) FILTER (WHERE NOT isnan(salary)),
       stddev_samp(salary) FILTER (WHERE NOT isnan(salary)),
       min(salary) FILTER (WHERE NOT isnan(salary)),
       max(salary) FILTER (WHERE NOT isnan(salary)) FROM staff
UNION ALL SELECT 'department', count(department), count(*) - count(department), 0, NULL, NULL,
       NULL, NULL FROM staff
UNION ALL SELECT 'hired_at', count(hired_at), count(*) - count(hired_at), 0, NULL, NULL, NULL,
       NULL FROM staff
"""

STAFF_IMPUTE_MODE_SQL = """
WITH n AS (SELECT name AS v FROM staff WHERE name IS NOT NULL GROUP BY name
           ORDER BY count(*) DESC, name LIMIT 1),
a AS (SELECT age AS v FROM staff WHERE age IS NOT NULL GROUP BY age
      ORDER BY count(*) DESC, age LIMIT 1),
s AS (SELECT salary AS v FROM staff WHERE salary IS NOT NULL AND NOT isnan(salary)
      GROUP BY salary ORDER BY count(*) DESC, salary LIMIT 1),
d AS (SELECT department AS v FROM staff WHERE department IS NOT NULL GROUP BY department
      ORDER BY count(*) DESC, department LIMIT 1),
h AS (SELECT hired_at AS v FROM staff WHERE hired_at IS NOT NULL GROUP BY hired_at
      ORDER BY count(*) DESC, hired_at LIMIT 1)
SELECT person_id, coalesce(name, (SELECT v FROM n)) AS name,
       coalesce(age, (SELECT v FROM a)) AS age,
       CASE WHEN salary IS NULL OR isnan(salary) THEN (SELECT v FROM s) ELSE salary END
         AS salary,
       coalesce(department, (SELECT v FROM d)) AS department,
       coalesce(hired_at, (SELECT v FROM h)) AS hired_at
FROM staff
"""

_NUMBER_TEXT = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER_TEXT = "'[+-]?[0-9]+'"

STAFF_TEXT_CAST_SQL = f"""
WITH t AS (SELECT *, regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS ta,
                  regexp_replace(salary, '^\\s+|\\s+$', '', 'g') AS ts FROM staff_text)
SELECT source_file, line_no, id, name,
  CASE WHEN regexp_full_match(ta, {_NUMBER_TEXT})
       THEN TRY_CAST(trunc(TRY_CAST(ta AS DECIMAL(38,8))) AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(ts, {_NUMBER_TEXT}) AND NOT isinf(TRY_CAST(ts AS DOUBLE))
       THEN TRY_CAST(ts AS DOUBLE) END AS salary,
  department
FROM t
"""

CLEAN_STAFF_TYPED_DEFAULTS_SQL = f"""
WITH t AS (SELECT regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS ti, name,
                  regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS ta,
                  regexp_replace(salary, '^\\s+|\\s+$', '', 'g') AS ts, department
           FROM staff_text),
p AS (SELECT
  CASE WHEN regexp_full_match(ti, {_INTEGER_TEXT}) THEN TRY_CAST(ti AS BIGINT) END AS id,
  coalesce(name, 'Unknown') AS name,
  coalesce(CASE WHEN regexp_full_match(ta, {_INTEGER_TEXT}) THEN TRY_CAST(ta AS INTEGER) END,
           0) AS age,
  coalesce(CASE WHEN regexp_full_match(ts, {_NUMBER_TEXT}) AND NOT isinf(TRY_CAST(ts AS DOUBLE))
                THEN TRY_CAST(ts AS DOUBLE) END, 0.0) AS salary,
  coalesce(department, 'Unassigned') AS department
  FROM t)
SELECT DISTINCT *, CAST(floor(age / 10) AS INTEGER) AS age_group FROM p
"""

STAFF_CSV_RELOAD_SQL = "SELECT * FROM staff"

STAFF_MODEL_READY_SQL = """
WITH m AS (SELECT avg(age) AS age, avg(salary) FILTER (NOT isnan(salary)) AS salary FROM staff),
d AS (SELECT DISTINCT person_id, name, coalesce(s.age, CAST(trunc(m.age) AS INTEGER)) AS age,
             CASE WHEN s.salary IS NULL OR isnan(s.salary) THEN coalesce(m.salary, s.salary)
                  ELSE s.salary END AS salary, department, hired_at
      FROM staff s, m),
i AS (SELECT department, CAST(row_number() OVER (ORDER BY count(*) DESC, department) - 1 AS INTEGER)
             AS department_index
      FROM d WHERE department IS NOT NULL GROUP BY department),
t AS (SELECT avg(age) AS ma, stddev_samp(age) AS sa, avg(salary) AS ms, stddev_samp(salary) AS ss
      FROM d)
SELECT person_id, name, age, salary, department, hired_at,
       CASE WHEN age < 18 THEN 'minor' WHEN age < 65 THEN 'adult' WHEN age >= 65 THEN 'senior' END
         AS age_band, department_index,
       CASE WHEN sa = 0 THEN 0 ELSE (age - ma) / sa END AS age_scaled,
       CASE WHEN ss = 0 THEN 0 ELSE (salary - ms) / ss END AS salary_scaled
FROM d LEFT JOIN i USING (department), t
"""
