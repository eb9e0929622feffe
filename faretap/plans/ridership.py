"""Rider and ridership analytics over the pooled clean taps.

Every job here is a handful of partial aggregations: map tasks pre-aggregate
before anything is shuffled, so a card or day holding a large share of the
taps costs one row per task and key in the shuffle, not one row per tap.
Windows run only over already aggregated rows (days, weeks, routes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions import tap_date
from faretap.functions.times import week_start
from faretap.plans.common import CLEAN_TAPS_SQL, cleaned
from faretap.plans.reports import measures, report_by_card_type

POOLED = [
    "uuid",
    "waktu_transaksi",
    "tanggal",
    "card_number_var",
    "card_type_var",
    "fare_int",
    "gate_in_boo",
    "free_service_boo",
]


def _pooled(spark: SparkSession, tables_dir: str, source: bool = False) -> DataFrame:
    return cleaned(spark, tables_dir).pooled(POOLED, source=source)


def daily_unique_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct cards and taps per day and card type.

    Two aggregation levels: taps per (day, type, card), then cards and taps
    per (day, type).  Both are partial aggregations, so the hot card costs
    one row per task.
    """
    taps = _pooled(spark, tables_dir).where(F.col("tanggal").isNotNull() & F.col("card_number_var").isNotNull())
    per_card = taps.groupBy("tanggal", F.col("card_type_var").alias("card_type"), "card_number_var").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_card.groupBy("tanggal", "card_type").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("n").alias("taps")
    )


def approx_daily_unique_cards(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per day and card type.

    The sketch has a fixed size per group whatever the number of cards, so
    this is the dashboard figure at any scale; ``taps`` is exact.
    """
    taps = _pooled(spark, tables_dir).where(F.col("tanggal").isNotNull() & F.col("card_number_var").isNotNull())
    return taps.groupBy("tanggal", F.col("card_type_var").alias("card_type")).agg(
        F.approx_count_distinct("card_number_var", rsd).alias("cards_estimate"),
        F.count(F.lit(1)).alias("taps"),
    )


def _card_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    taps = _pooled(spark, tables_dir).where(F.col("card_number_var").isNotNull())
    return taps.groupBy("card_number_var").agg(F.count(F.lit(1)).alias("taps"))


def exact_top_cards(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cards with the most clean taps; ties by card number.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge
    of ``k`` rows per task, never a full sort.
    """
    top = _card_taps(spark, tables_dir).orderBy(F.col("taps").desc(), F.col("card_number_var").asc()).limit(k)
    w = Window.orderBy(F.col("taps").desc(), F.col("card_number_var").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "card_number_var", "taps")


def heavy_hitter_cards(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Cards holding more than ``share`` of all clean taps with a card.

    Counts are exact (partial aggregation per card), and the total is a
    scalar subquery of the same plan, so the threshold needs no driver round
    trip.
    """
    per_card = _card_taps(spark, tables_dir)
    total = per_card.agg(F.sum("taps")).scalar()
    return per_card.where(F.col("taps") > total * F.lit(share)).select(
        "card_number_var", F.col("taps").alias("taps_estimate")
    )


def rolling_7day_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, taps and revenue that day and over the 7 calendar days to it.

    The range frame runs over one row per day, so its single partition holds
    as many rows as there are days.
    """
    taps = _pooled(spark, tables_dir).where(F.col("tanggal").isNotNull())
    daily = taps.groupBy("tanggal").agg(F.count(F.lit(1)).alias("taps"), F.sum("fare_int").alias("total_amount"))
    w = Window.orderBy(F.unix_date("tanggal")).rangeBetween(-6, 0)
    return daily.select(
        "tanggal",
        "taps",
        "total_amount",
        F.sum("taps").over(w).alias("taps_7d"),
        F.sum("total_amount").over(w).alias("amount_7d"),
    )


def ridership_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-type report with subtotals per day and type, per day, and overall."""
    report = report_by_card_type(spark, tables_dir)
    out = report.rollup("tanggal", "card_type", "gate_in_boo").agg(
        F.sum("jumlah_pelanggan").alias("jumlah_pelanggan"),
        F.sum("total_amount").alias("total_amount"),
        (F.grouping("tanggal") + F.grouping("card_type") + F.grouping("gate_in_boo")).cast("int").alias("level"),
    )
    return out.select("tanggal", "card_type", "gate_in_boo", "level", "jumlah_pelanggan", "total_amount")


def free_service_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily free-service taps per source and card type, with fares still charged."""
    taps = _pooled(spark, tables_dir, source=True).where(F.col("free_service_boo") & F.col("tanggal").isNotNull())
    return taps.groupBy("tanggal", "source", F.col("card_type_var").alias("card_type")).agg(
        F.count(F.lit(1)).alias("free_taps"), F.sum("fare_int").alias("charged")
    )


def hourly_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps, customers and revenue per day, hour, source and direction."""
    taps = _pooled(spark, tables_dir, source=True).where(F.col("waktu_transaksi").isNotNull())
    return taps.groupBy(
        "tanggal", F.hour("waktu_transaksi").cast("int").alias("hour"), "source", "gate_in_boo"
    ).agg(F.count(F.lit(1)).alias("taps"), *measures())


def rider_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of cards grouped by the week of their first clean tap.

    Taps shrink first to distinct (card, week) pairs; the cohort of a card is
    its least week.  The join is on the card over these pairs, where the hot
    card has one row per active week.
    """
    taps = _pooled(spark, tables_dir).where(
        F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()
    )
    weeks = taps.select("card_number_var", week_start(tap_date("waktu_transaksi")).alias("week")).distinct()
    cohorts = weeks.groupBy("card_number_var").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "card_number_var").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_cards"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_cards", "cohort_size")


def card_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: first and last clean tap, active days and taps."""
    taps = _pooled(spark, tables_dir).where(F.col("card_number_var").isNotNull())
    per_day = taps.groupBy("card_number_var", tap_date("waktu_transaksi").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("waktu_transaksi").alias("lo"),
        F.max("waktu_transaksi").alias("hi"),
    )
    return per_day.groupBy("card_number_var").agg(
        F.min("lo").alias("first_tap"),
        F.max("hi").alias("last_tap"),
        F.count("d").alias("active_days"),
        F.sum("n").alias("taps"),
    )


# Expected results stated in SQL (DuckDB).
DAILY_UNIQUE_CARDS_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, card_type_var AS card_type, count(DISTINCT card_number_var) AS cards, count(*) AS taps "
    "FROM pooled WHERE tanggal IS NOT NULL AND card_number_var IS NOT NULL GROUP BY ALL"
)
EXACT_TOP_CARDS_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT CAST(row_number() OVER (ORDER BY count(*) DESC, card_number_var) AS INTEGER) AS rank, "
    "card_number_var, count(*) AS taps FROM pooled WHERE card_number_var IS NOT NULL GROUP BY card_number_var "
    "ORDER BY taps DESC, card_number_var LIMIT 20"
)
ROLLING_7DAY_RIDERSHIP_SQL = (
    CLEAN_TAPS_SQL
    + ",\nd AS (SELECT tanggal, count(*) AS taps, CAST(sum(fare_int) AS BIGINT) AS total_amount FROM pooled "
    "WHERE tanggal IS NOT NULL GROUP BY tanggal) SELECT tanggal, taps, total_amount, "
    "CAST(sum(taps) OVER w AS BIGINT) AS taps_7d, CAST(sum(total_amount) OVER w AS BIGINT) AS amount_7d FROM d "
    "WINDOW w AS (ORDER BY tanggal RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)
RIDERSHIP_ROLLUP_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, card_type_var AS card_type, gate_in_boo, "
    "CAST(grouping(tanggal) + grouping(card_type_var) + grouping(gate_in_boo) AS INTEGER) AS level, "
    "count(card_number_var) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount FROM pooled "
    "WHERE tanggal IS NOT NULL GROUP BY ROLLUP (tanggal, card_type_var, gate_in_boo)"
)
FREE_SERVICE_USAGE_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, source, card_type_var AS card_type, count(*) AS free_taps, "
    "CAST(sum(fare_int) AS BIGINT) AS charged FROM pooled WHERE free_service_boo AND tanggal IS NOT NULL GROUP BY ALL"
)
HOURLY_RIDERSHIP_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT tanggal, CAST(hour(waktu_transaksi) AS INTEGER) AS hour, source, gate_in_boo, count(*) AS taps, "
    "count(card_number_var) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount FROM pooled "
    "WHERE waktu_transaksi IS NOT NULL GROUP BY ALL"
)
CARD_FIRST_LAST_SEEN_SQL = (
    CLEAN_TAPS_SQL
    + "\nSELECT card_number_var, min(waktu_transaksi) AS first_tap, max(waktu_transaksi) AS last_tap, "
    "count(DISTINCT CAST(waktu_transaksi AS DATE)) AS active_days, count(*) AS taps FROM pooled "
    "WHERE card_number_var IS NOT NULL GROUP BY ALL"
)
RIDER_COHORT_RETENTION_SQL = (
    CLEAN_TAPS_SQL
    + ",\nw AS (SELECT DISTINCT card_number_var, CAST(date_trunc('week', waktu_transaksi) AS DATE) AS week FROM pooled "
    "WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL), "
    "c AS (SELECT card_number_var, min(week) AS cohort_week FROM w GROUP BY ALL), "
    "s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL) "
    "SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_cards, "
    "any_value(s.cohort_size) AS cohort_size FROM w JOIN c USING (card_number_var) JOIN s USING (cohort_week) "
    "GROUP BY 1, 2"
)
