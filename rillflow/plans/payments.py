"""Jobs over payment events and the merchant directory: final statuses, totals, ranking,
joins, top-n, distinct users and per-user spending alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.numbers import trimmed
from rillflow.operators import analytics, ranking, rolling
from rillflow.operators.recent import recent_totals
from rillflow.sources.tables import ARRIVAL_ORDER, read_records, read_table

PAYMENT_ORDER = ARRIVAL_ORDER["payments"]
TOP_N = 100


def payments(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Payment records, each record once (only ``columns`` when given)."""
    return read_records(spark, folder, "payments", columns)


def final_status(records: DataFrame, columns=None) -> DataFrame:
    """The record of each transaction last in arrival order; records without an id drop. With
    ``columns``, only those are shuffled and returned, beside the id and the arrival order.

    Redelivered copies are identical, so the latest record is the same with or without them:
    this runs on the landed rows directly, one partial aggregate and one shuffle."""
    known = records.where(F.col("transaction_id").isNotNull())
    if columns is not None:
        known = known.select(*dict.fromkeys(["transaction_id", *columns, *PAYMENT_ORDER]))
    return analytics.latest_per_key(known, ["transaction_id"], PAYMENT_ORDER)


def normalised_currency(c="currency"):
    """Currency code trimmed and upper-cased."""
    return F.upper(trimmed(F.col(c)))


def payments_final_status(spark: SparkSession, folder: str) -> DataFrame:
    """The last event of each transaction in arrival order."""
    return final_status(read_table(spark, folder, "payments")).select(
        "transaction_id", "ts", "user_id", "amount", "currency", "category", "merchant",
        "status", "partition", "offset", "ingest_ts")


def merchant_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and amount total per merchant code."""
    return payments(spark, folder, ["merchant", "amount"]).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum"))


def payments_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Record count per category."""
    return analytics.group_count(payments(spark, folder, ["category"]), ["category"], "payments")


def payments_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and maximum amount per normalised currency and status."""
    return payments(spark, folder, ["currency", "status", "amount"]).groupBy(
        normalised_currency().alias("currency"), "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum"),
        F.max("amount").alias("amount_max"))


def user_payment_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's amounts as one ascending list.

    Amounts are first counted per (user, amount) on the map side, so a shared account with many
    repeated amounts shuffles one row per distinct amount; the list is then expanded from the
    sorted (amount, count) pairs."""
    p = payments(spark, folder, ["user_id", "amount"])
    pairs = p.groupBy("user_id", "amount").agg(F.count(F.lit(1)).alias("n"))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n").alias("payments"),
        F.sort_array(F.collect_list(
            F.when(F.col("amount").isNotNull(), F.struct("amount", "n")))).alias("pairs"),
    )
    return per_user.select(
        "user_id", F.col("payments").cast("long").alias("payments"),
        F.flatten(F.transform("pairs", lambda s: F.array_repeat(s["amount"], s["n"].cast("int"))))
        .alias("amounts"),
    )


def payments_with_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records joined to the merchant directory."""
    merchants = read_table(spark, folder, "merchants").select(
        "merchant", F.col("display_name").alias("merchant_name"),
        F.col("category").alias("merchant_category"), "country", "risk_tier")
    joined = analytics.join_dimension(payments(spark, folder), merchants, "merchant")
    return joined.select("partition", "offset", "transaction_id", "ts", "user_id", "amount",
                         "currency", "category", "status", "merchant", "merchant_name",
                         "merchant_category", "country", "risk_tier")


def payments_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Row number and rank by amount within each category."""
    p = payments(spark, folder, ["category", "amount"])
    ranked = ranking.row_number_and_rank_desc(p, ["category"], "amount", ["partition", "offset"])
    return ranked.select("partition", "offset", "category", "amount", "row_num", "rank")


def largest_payments(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest payment records with their position."""
    p = payments(spark, folder, ["transaction_id", "user_id", "merchant", "amount", "currency",
                                 "status"]).where(F.col("amount").isNotNull())
    top = analytics.top_n(p, [F.col("amount").desc(), F.col("partition"), F.col("offset")], n)
    return top.select(F.col("position").cast("int"), "partition", "offset", "transaction_id",
                      "user_id", "merchant", "amount", "currency", "status")


def merchant_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per day, merchant country and currency, each transaction once at its
    final status; amounts stay in their own currency."""
    final = final_status(read_table(spark, folder, "payments")).where(
        F.col("status") == "completed")
    merchants = read_table(spark, folder, "merchants").select("merchant", "country")
    joined = analytics.join_dimension(final, merchants, "merchant")
    return joined.groupBy(
        F.to_date("ts").alias("day"), "country", normalised_currency().alias("currency")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))


def payments_distinct_users_approx(spark: SparkSession, folder: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per category and overall in one pass (a HyperLogLog++ sketch
    per group; copies of a record do not change a distinct count, so no deduplication)."""
    p = read_table(spark, folder, "payments")
    rolled = p.rollup("category").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.grouping("category").alias("_g"))
    return rolled.select("category", (F.col("_g") == 1).alias("overall"),
                         F.col("users").cast("long"))


def payment_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Categories numbered from 0 by falling frequency, ties by code point order (the encoding a
    frequency-ordered string indexer uses)."""
    counts = payments(spark, folder, ["category"]).where(F.col("category").isNotNull()).groupBy(
        "category").agg(F.count(F.lit(1)).alias("frequency"))
    return ranking.numbered(counts, [F.desc("frequency"), F.asc("category")], "category_index")


def user_spend_anomalies(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    """Payments far from the same user's last 50 amounts."""
    p = payments(spark, folder, ["ingest_ts", "user_id", "transaction_id", "amount"])
    stats = rolling.rolling_stats(p, "amount", PAYMENT_ORDER, keys=("user_id",))
    z = rolling.zscore(F.col("amount"), F.col("rolling_mean"), F.col("rolling_std"))
    return stats.withColumn("z_score", z).where(
        rolling.anomaly_flag(F.col("window_count"), F.col("rolling_std"), F.col("z_score"),
                             threshold)
    ).select("partition", "offset", "user_id", "transaction_id", "amount", "rolling_mean",
             "rolling_std", "z_score")


def payment_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """For each transaction, the same user's payments in the hour up to it: how many, how much and
    at how many merchants. A transaction counts once, by its last record."""
    columns = ["transaction_id", "user_id", "ts", "amount", "merchant"]
    known = final_status(read_table(spark, folder, "payments"), columns).where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(*columns)
    return recent_totals(known, "user_id", "ts", "amount", "merchant").select(
        "transaction_id", "user_id", "ts", F.col("recent_count").alias("payments_1h"),
        F.col("recent_amount").alias("amount_1h"), F.col("recent_values").alias("merchants_1h"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
PAYMENTS_FINAL_STATUS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE transaction_id IS NOT NULL)
SELECT transaction_id, ts, user_id, amount, currency, category, merchant, status, partition,
       "offset", ingest_ts
FROM p QUALIFY row_number() OVER (PARTITION BY transaction_id
                                  ORDER BY ingest_ts DESC, partition DESC, "offset" DESC) = 1
"""

MERCHANT_AMOUNT_TOTALS_SQL = """
SELECT merchant, count(*) AS payments, sum(amount) AS amount_sum
FROM (SELECT DISTINCT * FROM payments) GROUP BY merchant
"""

PAYMENTS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS payments FROM (SELECT DISTINCT * FROM payments) GROUP BY category
"""

PAYMENTS_CURRENCY_TOTALS_SQL = """
SELECT upper(trim(currency, E' \\t\\n\\r\\f\\x0B')) AS currency, status, count(*) AS payments,
       sum(amount) AS amount_sum, max(amount) AS amount_max
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2
"""

USER_PAYMENT_AMOUNTS_SQL = """
SELECT user_id, count(*) AS payments,
       coalesce(list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)), []::DOUBLE[])
         AS amounts
FROM (SELECT DISTINCT * FROM payments) GROUP BY user_id
"""

PAYMENTS_WITH_MERCHANT_SQL = """
SELECT p.partition, p."offset", p.transaction_id, p.ts, p.user_id, p.amount, p.currency,
       p.category, p.status, p.merchant, m.display_name AS merchant_name,
       m.category AS merchant_category, m.country, m.risk_tier
FROM (SELECT DISTINCT * FROM payments) p JOIN merchants m ON p.merchant = m.merchant
"""

PAYMENTS_RANK_IN_CATEGORY_SQL = """
SELECT partition, "offset", category, amount,
       CAST(row_number() OVER (PARTITION BY category
            ORDER BY amount DESC NULLS LAST, partition, "offset") AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST) AS INTEGER)
         AS rank
FROM (SELECT DISTINCT * FROM payments)
"""

LARGEST_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, partition, "offset") AS INTEGER)
         AS position, partition, "offset", transaction_id, user_id, merchant, amount,
       currency, status
FROM (SELECT DISTINCT * FROM payments) WHERE amount IS NOT NULL
ORDER BY amount DESC, partition, "offset" LIMIT 100
"""

MERCHANT_DAILY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE transaction_id IS NOT NULL),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY ingest_ts DESC, partition DESC, "offset" DESC) = 1)
SELECT CAST(f.ts AS DATE) AS day, m.country,
       upper(trim(f.currency, E' \\t\\n\\r\\f\\x0B')) AS currency,
       count(*) AS payments, sum(f.amount) AS revenue
FROM f JOIN merchants m ON f.merchant = m.merchant
WHERE f.status = 'completed'
GROUP BY 1, 2, 3
"""

PAYMENT_CATEGORY_INDEX_SQL = """
SELECT category, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER)
         AS category_index
FROM (SELECT DISTINCT * FROM payments) WHERE category IS NOT NULL GROUP BY category
"""

USER_SPEND_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM payments),
s AS (
  SELECT partition, "offset", user_id, transaction_id, amount,
         COUNT(amount) OVER w AS n,
         CAST(SUM(CAST(amount AS DECIMAL(24,6))) OVER w AS DOUBLE) / COUNT(amount) OVER w
           AS rolling_mean,
         STDDEV_POP(amount) OVER w AS rolling_std
  FROM r WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ingest_ts, partition, "offset"
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT partition, "offset", user_id, transaction_id, amount, rolling_mean, rolling_std,
       round(abs(amount - rolling_mean) / rolling_std, 9) AS z_score
FROM s WHERE n >= 10 AND rolling_std <> 0
  AND round(abs(amount - rolling_mean) / rolling_std, 9) > 2
"""


def payments_user_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, event-time day and currency (trimmed, upper-cased): completed transactions at
    their final status and their total, the baseline behind per-user spending alerts."""
    final = final_status(read_table(spark, folder, "payments")).where(
        F.col("status") == "completed")
    return final.groupBy("user_id", F.to_date("ts").alias("day"),
                         normalised_currency().alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("spend"))


PAYMENTS_USER_DAILY_SPEND_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE transaction_id IS NOT NULL),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY ingest_ts DESC, partition DESC, "offset" DESC) = 1)
SELECT user_id, CAST(ts AS DATE) AS day,
       upper(trim(currency, E' \\t\\n\\r\\f\\x0B')) AS currency,
       count(*) AS payments, sum(amount) AS spend
FROM f WHERE status = 'completed' GROUP BY 1, 2, 3
"""

PAYMENT_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, user_id, ts, amount, merchant
           FROM payments WHERE transaction_id IS NOT NULL
           ORDER BY transaction_id, ingest_ts DESC, partition DESC, "offset" DESC),
k AS (SELECT * FROM t WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT a.transaction_id, a.user_id, a.ts, count(*) AS payments_1h, sum(b.amount) AS amount_1h,
       count(DISTINCT b.merchant) AS merchants_1h
FROM k a JOIN k b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - INTERVAL 1 HOUR AND a.ts
GROUP BY a.transaction_id, a.user_id, a.ts
"""
