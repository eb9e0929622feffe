"""Streaming jobs over the tap tables read as streams of arriving files.

Each job takes ``(spark, tables_dir)``, runs its stream over everything that
has arrived (``availableNow``; ``files_per_batch`` caps the files of one
micro-batch; ``work`` names the folder of an earlier run to resume) with a checkpoint below a fresh work folder,
and returns what the stream wrote.  Started again on the same checkpoint, a
job resumes where it stopped; a long-running deployment uses the same
functions with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions.times import MICROS_PER_MINUTE, epoch_micros, hours_between
from faretap.operators.cleaning import (
    BUS_DEFAULTS,
    SHELTER_DEFAULTS,
    SUCCESS,
    add_body_numbers,
    type_taps,
)
from faretap.functions import tap_date
from faretap.operators.routes import attach_routes, load_assignments
from faretap.operators.timeline import sessions
from faretap.plans.reports import card_type_report, measures, route_report
from faretap.session import work_dir
from faretap.sources.tables import POS, read_assignments_raw, read_routes
from faretap.streaming.first_arrival import folder_exists, run_first_arrivals, tap_stream, write_batch

SESSION_GAP_US = 30 * MICROS_PER_MINUTE


def clean_first_copies(first: DataFrame, sources: tuple[str, ...] = ("bus", "shelter")) -> DataFrame:
    """Clean rows from first copies: typed flags, bus body numbers (when
    carried), defaults, day, and status exactly 'S'."""
    typed = type_taps(first)

    def defaults(df: DataFrame, values: dict) -> DataFrame:
        return df.fillna({k: v for k, v in values.items() if k in df.columns})

    parts = []
    if "bus" in sources:
        bus = typed.where(F.col("source") == "bus")
        if "no_body_var" in bus.columns:
            bus = add_body_numbers(bus)
        parts.append(defaults(bus, BUS_DEFAULTS))
    if "shelter" in sources:
        parts.append(defaults(typed.where(F.col("source") == "shelter"), SHELTER_DEFAULTS))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    both = both.withColumn("tanggal", tap_date("waktu_transaksi"))
    return both.where(F.col("status_var") == SUCCESS)


# Columns each stream keeps per uuid in its keep-first state: only what the
# job reads, since the state holds one first copy per distinct uuid.
CLEAN_PAYLOAD = ["waktu_transaksi", "card_number_var", "card_type_var", "fare_int", "gate_in_boo", "status_var"]
ROUTE_PAYLOAD = CLEAN_PAYLOAD + ["no_body_var"]
LATE_PAYLOAD = ["waktu_transaksi", "insert_on_dtm"]


def _streams(spark: SparkSession, tables_dir: str, sources=("bus", "shelter"), files: int | None = None) -> list[DataFrame]:
    return [tap_stream(spark, tables_dir, s, files) for s in sources]


def _latest_version(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    """The newest completely written version folder of ``table`` older than ``before``."""
    if not folder_exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        finished = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if finished and name.startswith("version=") and int(name.split("=", 1)[1]) < before:
            versions.append(int(name.split("=", 1)[1]))
    if not versions:
        return None
    return spark.read.parquet(f"{table}/version={max(versions)}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    latest = _latest_version(spark, table, 2**62)
    if latest is None:
        raise FileNotFoundError(f"no version written under {table}")
    return latest


def merge_counts(spark: SparkSession, table: str, delta: DataFrame, keys: list[str], batch_id: int) -> None:
    """Upsert summed measures by key into a new version of ``table``."""
    measures = [c for c in delta.columns if c not in keys]
    prev = _latest_version(spark, table, batch_id)
    combined = delta if prev is None else prev.unionByName(delta)
    merged = combined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")


def stream_clean_taps(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """Clean taps of both sources, written per micro-batch as they are found."""
    work = work or work_dir(spark, "stream-clean")
    out = f"{work}/clean"
    cols = ["source", "uuid", "waktu_transaksi", "card_number_var", "card_type_var", "fare_int", "gate_in_boo", "tanggal"]

    def on_new(first: DataFrame, batch_id: int) -> None:
        write_batch(clean_first_copies(first).select(*cols), out, batch_id)

    run_first_arrivals(spark, _streams(spark, tables_dir, files=files_per_batch), CLEAN_PAYLOAD, work, on_new)
    return spark.read.parquet(out).select(*cols)


def stream_daily_card_type_report(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """The card-type report, upserted by key as taps arrive."""
    work = work or work_dir(spark, "stream-card-type")
    table = f"{work}/by_card_type"
    keys = ["tanggal", "card_type", "gate_in_boo"]

    def on_new(first: DataFrame, batch_id: int) -> None:
        merge_counts(spark, table, card_type_report(clean_first_copies(first)), keys, batch_id)

    run_first_arrivals(spark, _streams(spark, tables_dir, files=files_per_batch), CLEAN_PAYLOAD, work, on_new)
    return read_latest(spark, table).select(*keys, "jumlah_pelanggan", "total_amount")


def stream_route_report_upsert(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """The route report, merged by key as bus taps arrive; lookups read whole."""
    work = work or work_dir(spark, "stream-route")
    table = f"{work}/by_route"
    keys = ["tanggal", "route_code", "route_name", "gate_in_boo"]

    def on_new(first: DataFrame, batch_id: int) -> None:
        assignments = load_assignments(read_assignments_raw(spark, tables_dir))
        routes = read_routes(spark, tables_dir)
        matched = attach_routes(clean_first_copies(first, ("bus",)), assignments, routes).where(
            F.col("route_code").isNotNull() & F.col("tanggal").isNotNull() & F.col("route_name").isNotNull()
        )
        merge_counts(spark, table, route_report(matched), keys, batch_id)

    run_first_arrivals(spark, _streams(spark, tables_dir, ("bus",), files_per_batch), ROUTE_PAYLOAD, work, on_new)
    return read_latest(spark, table).select(*keys, "jumlah_pelanggan", "total_amount")


def stream_late_tap_alerts(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """First arrivals that reached the back office more than a day late."""
    work = work or work_dir(spark, "stream-late")
    out = f"{work}/alerts"

    def on_new(first: DataFrame, batch_id: int) -> None:
        delay = hours_between("waktu_transaksi", "insert_on_dtm")
        late = first.where(delay > 24).select(
            "source", "uuid", "waktu_transaksi", "insert_on_dtm", delay.alias("delay_hours")
        )
        write_batch(late, out, batch_id)

    run_first_arrivals(spark, _streams(spark, tables_dir, files=files_per_batch), LATE_PAYLOAD, work, on_new)
    return spark.read.parquet(out).select("source", "uuid", "waktu_transaksi", "insert_on_dtm", "delay_hours")


def quarantine_reason():
    return (
        F.when(F.col("uuid").isNull(), "no_uuid")
        .when(F.col("waktu_transaksi").isNull(), "no_time")
        .when(~F.coalesce(F.col("status_var").isin("S", "F"), F.lit(False)), "bad_status")
    )


def stream_quarantine_bad_taps(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """Split arriving raw rows into usable rows and a quarantine with a reason.

    Stateless: each micro-batch writes its two outputs to folders named after
    the batch, so a replayed batch replaces exactly its own rows.
    """
    work = work or work_dir(spark, "stream-quarantine")
    usable, quarantine = f"{work}/usable", f"{work}/quarantine"
    streams = _streams(spark, tables_dir, files=files_per_batch)
    stream = streams[0].unionByName(streams[1], allowMissingColumns=True).withColumn("reason", quarantine_reason())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("reason").isNull()).drop("reason", POS), usable, batch_id)
            write_batch(
                batch.where(F.col("reason").isNotNull()).select("source", "uuid", "reason", "status_var"),
                quarantine,
                batch_id,
            )
        finally:
            batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(quarantine).select("source", "uuid", "reason", "status_var")


def stream_hourly_ridership(
    spark: SparkSession,
    tables_dir: str,
    closed_after: str = "1 day",
    window: str = "1 hour",
    files_per_batch: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Hourly clean taps per source and direction, upserted as taps arrive.

    A window counts as ``closed`` once taps of a window ``closed_after`` later
    have arrived.  Taps that arrive later still are added to their window, so
    the counts end up equal to those of the hourly batch report.
    """
    work = work or work_dir(spark, "stream-hourly")
    table = f"{work}/hourly"
    keys = ["window_start", "window_end", "source", "gate_in_boo"]

    def on_new(first: DataFrame, batch_id: int) -> None:
        taps = clean_first_copies(first).where(F.col("waktu_transaksi").isNotNull())
        taps = taps.withColumn("w", F.window("waktu_transaksi", window))
        taps = taps.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
        merge_counts(spark, table, taps.groupBy(*keys).agg(F.count(F.lit(1)).alias("taps"), *measures()), keys, batch_id)

    run_first_arrivals(spark, _streams(spark, tables_dir, files=files_per_batch), CLEAN_PAYLOAD, work, on_new)
    hourly = read_latest(spark, table)
    latest = F.lit(hourly.agg(F.max("window_start")).first()[0]).cast("timestamp_ntz")
    closed = F.col("window_end") + F.expr(f"INTERVAL {closed_after}") <= latest
    return hourly.select(*keys, "taps", "jumlah_pelanggan", "total_amount", closed.alias("closed"))


def stream_card_sessions(
    spark: SparkSession,
    tables_dir: str,
    gap_us: int = SESSION_GAP_US,
    files_per_batch: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Card sessions kept up to date as taps stream in, late taps included.

    Per micro-batch, only sessions of the touched cards that lie within one
    gap of the new taps are rebuilt: their taps (read from the clean-tap
    history, pruned to the affected days) and the new taps are sessionised
    again.  The sessions table is laid out by the day a session starts; the
    batch rewrites only the days whose sessions changed (dynamic partition
    overwrite), so the cost of a batch follows its taps, not the history.
    """
    work = work or work_dir(spark, "stream-sessions")
    taps_dir, table = f"{work}/taps", f"{work}/sessions"
    tap_cols = ["card_number_var", "t_us", "waktu_transaksi", "source", "uuid"]
    day_of = lambda us: F.to_date(F.timestamp_micros(us).cast("timestamp_ntz"))

    def on_new(first: DataFrame, batch_id: int) -> None:
        clean = clean_first_copies(first).where(
            F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull()
        )
        new = clean.select(
            "card_number_var", epoch_micros("waktu_transaksi").alias("t_us"), "waktu_transaksi", "source", "uuid",
            "tanggal",
        )
        new.write.mode("overwrite").partitionBy("tanggal").parquet(f"{taps_dir}/batch_id={batch_id}")
        new = spark.read.parquet(f"{taps_dir}/batch_id={batch_id}")
        span = new.groupBy("card_number_var").agg(F.min("t_us").alias("_lo"), F.max("t_us").alias("_hi"))
        window = span.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        if window["lo"] is None:
            return
        rebuilt_from = new.select(*tap_cols)
        stored = stale = None
        if folder_exists(spark, table):
            # Sessions that may touch the new taps start no later than the last
            # new tap plus a gap; those that end before the first new tap minus
            # a gap cannot.  Days before are pruned by the start-day layout
            # once the earliest affected start is known.
            stored = spark.read.parquet(table)
            near = stored.where(F.col("start_us") <= F.lit(window["hi"] + gap_us)).where(
                F.col("end_us") >= F.lit(window["lo"] - gap_us)
            )
            hit = near.join(span, "card_number_var").where(
                (F.col("end_us") >= F.col("_lo") - gap_us) & (F.col("start_us") <= F.col("_hi") + gap_us)
            ).select("card_number_var", "start_us", "end_us", "session_day")
            bounds = hit.agg(F.min("start_us").alias("lo"), F.max("end_us").alias("hi")).first()
            if bounds["lo"] is not None:
                history = spark.read.parquet(taps_dir).where(
                    (F.col("batch_id") < batch_id)
                    & F.col("tanggal").between(day_of(F.lit(bounds["lo"])), day_of(F.lit(bounds["hi"])))
                )
                old = history.join(hit, "card_number_var").where(
                    F.col("t_us").between(F.col("start_us"), F.col("end_us"))
                ).select(*tap_cols)
                rebuilt_from = rebuilt_from.unionByName(old)
                stale = hit.select("card_number_var", "start_us", "session_day")
        s = sessions(rebuilt_from, ["card_number_var"], "t_us", gap_us, name="start_us")
        rebuilt = s.groupBy("card_number_var", "start_us").agg(
            F.max("t_us").alias("end_us"),
            F.min("waktu_transaksi").alias("session_start"),
            F.max("waktu_transaksi").alias("session_end"),
            F.count(F.lit(1)).alias("taps"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        ).withColumn("session_day", day_of(F.col("start_us")))
        # Days to rewrite: those of stale sessions and of rebuilt sessions.
        days = rebuilt.select("session_day")
        if stale is not None:
            days = days.unionByName(stale.select("session_day"))
        days = days.distinct()
        staged = f"{work}/staged/batch_id={batch_id}"
        if stored is not None:
            # A day is rewritten whole, so its untouched sessions go along.
            keep = stored.join(days, "session_day", "left_semi")
            if stale is not None:
                keep = keep.join(stale, ["card_number_var", "start_us", "session_day"], "left_anti")
            rebuilt = keep.unionByName(rebuilt)
        rebuilt.write.mode("overwrite").parquet(staged)
        (
            spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("session_day").parquet(table)
        )

    run_first_arrivals(spark, _streams(spark, tables_dir, files=files_per_batch), CLEAN_PAYLOAD, work, on_new)
    return spark.read.parquet(table).select("card_number_var", "session_start", "session_end", "taps", "sources")
