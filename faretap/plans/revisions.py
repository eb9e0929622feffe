"""How published daily totals changed from run to run as late taps arrived.

A morning's run sees the rows that reached the back office before it.  Which copy
of a tap id is the first one may differ between runs: a copy counts from the
first run that sees it until the first run that also sees an earlier one.  So
every copy adds its figures to a day in one run and may take them off in a
later one, and no tap is repeated per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.operators.cleaning import successful_bus, successful_shelter
from faretap.sources.tables import POS, read_taps

RUN_HOUR = 7


def copies_in_force(taps: DataFrame, first_run: DataFrame) -> DataFrame:
    """``taps`` that count in some run, with ``since`` and ``until``, the runs that begin and end it.

    Runs are named by their day.  ``first_run`` has one row with the day of the
    first run, in which rows without an arrival time are seen too.
    """
    rows = taps.withColumn("since", F.coalesce(F.col("since"), first_run.scalar()))
    # Of the copies that a run sees first, only the earliest can ever count.
    rank = F.row_number().over(Window.partitionBy("uuid", "since").orderBy(POS))
    firsts = rows.withColumn("rank", rank).where("rank = 1")
    earlier = Window.partitionBy("uuid").orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.withColumn("until", F.min("since").over(earlier)).where("until is null or since < until").drop("rank")


def report_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day and run whose published totals differ from the run before."""
    arrival = (F.to_date(F.col("insert_on_dtm") - F.make_dt_interval(hours=F.lit(RUN_HOUR))) + F.expr("INTERVAL 1 DAY")).cast("date")
    columns = ["uuid", "waktu_transaksi", "card_number_var", "card_type_var", "fare_int", "balance_before_int", "balance_after_int", "status_var", "insert_on_dtm", POS]
    raw = {s: read_taps(spark, tables_dir, s) for s in ("bus", "shelter")}
    seen = {s: taps.select(*columns, *(["shelter_name_var"] if s == "shelter" else [])).withColumn("since", arrival) for s, taps in raw.items()}
    first_run = seen["bus"].select("since").union(seen["shelter"].select("since")).agg(F.min("since"))
    clean = successful_bus(copies_in_force(seen["bus"], first_run)).select("tanggal", "since", "until", "card_number_var", "fare_int").union(
        successful_shelter(copies_in_force(seen["shelter"], first_run)).select("tanggal", "since", "until", "card_number_var", "fare_int")
    )
    with_card = F.col("card_number_var").isNotNull().cast("long")
    added = F.struct(F.col("since").alias("run"), with_card.alias("n"), F.col("fare_int").alias("amount"))
    removed = F.struct(F.col("until").alias("run"), (-with_card).alias("n"), (-F.col("fare_int")).alias("amount"))
    changes = clean.where("tanggal is not null").select("tanggal", F.explode(F.array(added, removed)).alias("change")).where("change.run is not null")
    daily = changes.groupBy("tanggal", "change.run").agg(F.sum("change.n").alias("n"), F.sum("change.amount").alias("amount")).where("n != 0 or amount != 0")
    runs = Window.partitionBy("tanggal").orderBy("run")
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "tanggal", (F.col("run").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(RUN_HOUR))).alias("run_time"),
        F.row_number().over(runs).alias("revision"), F.sum("n").over(so_far).alias("jumlah_pelanggan"), F.sum("amount").over(so_far).alias("total_amount"),
    )


# Expected result stated in SQL (DuckDB): every run is worked out anew from the rows that it sees.
REPORT_REVISION_HISTORY_SQL = """
WITH taps AS (
    SELECT 'bus' AS source, row_number() OVER () AS pos, uuid, waktu_transaksi, card_number_var, fare_int, status_var, insert_on_dtm FROM bus_taps
    UNION ALL
    SELECT 'shelter', row_number() OVER (), uuid, waktu_transaksi, card_number_var, fare_int, status_var, insert_on_dtm FROM shelter_taps
),
span AS (
    SELECT min(insert_on_dtm) AS a, max(insert_on_dtm) AS b FROM taps
),
run AS (
    SELECT unnest(generate_series(date_trunc('day', a - INTERVAL 7 HOUR) + INTERVAL 31 HOUR, b + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS run_time FROM span
),
first AS (
    SELECT * FROM run JOIN taps ON insert_on_dtm IS NULL OR insert_on_dtm < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, source, uuid ORDER BY pos) = 1
),
report AS (
    SELECT CAST(waktu_transaksi AS DATE) AS tanggal, run_time, count(card_number_var) AS n, CAST(sum(coalesce(fare_int, 0)) AS BIGINT) AS amount
    FROM first WHERE status_var = 'S' AND waktu_transaksi IS NOT NULL GROUP BY ALL
),
every AS (
    SELECT tanggal, run_time, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT tanggal FROM report) CROSS JOIN run LEFT JOIN report USING (tanggal, run_time)
),
change AS (
    SELECT *, lag(n, 1, 0) OVER w AS old_n, lag(amount, 1, 0) OVER w AS old_amount FROM every WINDOW w AS (PARTITION BY tanggal ORDER BY run_time)
)
SELECT tanggal, run_time, row_number() OVER (PARTITION BY tanggal ORDER BY run_time) AS revision, n AS jumlah_pelanggan, amount AS total_amount
FROM change WHERE n != old_n OR amount != old_amount
"""
