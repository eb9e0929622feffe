"""Streams over taps split into several arriving files equal the batch jobs."""

import datetime as dt
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from faretap.plans import reports, ridership, trips
from faretap.plans.common import cleaned
from faretap.streaming import jobs


@pytest.fixture(scope="module")
def split_tables(spark, odd):
    """The odd tables with each tap table split into four files in table order,
    written one after another so that they arrive in name order."""
    folder = tempfile.mkdtemp(prefix="faretap-split-")
    for name in ("bus_assignments", "routes", "shelter_corridors"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name in ("bus_taps", "shelter_taps"):
        raw = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).withColumn("_i", F.col("_metadata.row_index"))
        n = raw.count()
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        for i in range(4):
            part = raw.where((F.col("_i") >= i * n // 4) & (F.col("_i") < (i + 1) * n // 4)).orderBy("_i").drop("_i")
            tmp = os.path.join(folder, f"_tmp_{name}_{i}")
            part.coalesce(1).write.parquet(tmp)
            produced = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
            shutil.move(os.path.join(tmp, produced), os.path.join(folder, f"{name}.parquet", f"part-{i:05d}.parquet"))
            time.sleep(1.1)
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_tables_clean_like_the_single_file(spark, odd, split_tables):
    cols = ["uuid", "waktu_transaksi", "card_number_var", "card_type_var", "fare_int", "gate_in_boo", "tanggal"]
    assert _same(cleaned(spark, split_tables).pooled(cols), cleaned(spark, odd).pooled(cols))


def test_stream_clean_taps(spark, split_tables):
    got = jobs.stream_clean_taps(spark, split_tables, files_per_batch=1)
    want = cleaned(spark, split_tables).pooled(got.columns[1:], source=True).select(*got.columns)
    assert _same(got, want)


def test_stream_reports(spark, split_tables):
    assert _same(
        jobs.stream_daily_card_type_report(spark, split_tables, files_per_batch=1),
        reports.report_by_card_type(spark, split_tables),
    )
    assert _same(
        jobs.stream_route_report_upsert(spark, split_tables, files_per_batch=1),
        reports.report_by_route(spark, split_tables),
    )


def test_stream_sessions_merge_across_batches(spark, split_tables):
    assert _same(jobs.stream_card_sessions(spark, split_tables, files_per_batch=1), trips.card_sessions(spark, split_tables))


def test_stream_quarantine_counts(spark, odd):
    got = jobs.stream_quarantine_bad_taps(spark, odd)
    raw = [spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in ("bus_taps", "shelter_taps")]
    bad = sum(
        r.where(F.col("uuid").isNull() | F.col("waktu_transaksi").isNull() | ~F.coalesce(F.col("status_var").isin("S", "F"), F.lit(False))).count()
        for r in raw
    )
    assert got.count() == bad


def test_streams_resume_without_losing_or_repeating(spark, split_tables):
    """Half the files arrive, the stream stops, the rest arrive, and the stream
    restarts from its checkpoint."""
    arriving = tempfile.mkdtemp(prefix="faretap-arriving-")
    for name in ("bus_assignments", "routes", "shelter_corridors"):
        shutil.copy(os.path.join(split_tables, f"{name}.parquet"), os.path.join(arriving, f"{name}.parquet"))
    parts = {}
    for name in ("bus_taps", "shelter_taps"):
        os.makedirs(os.path.join(arriving, f"{name}.parquet"))
        parts[name] = sorted(os.listdir(os.path.join(split_tables, f"{name}.parquet")))

    def arrive(files):
        # One file of each table at a time, so that arrival follows file names.
        for i in range(files.start, files.stop):
            for name, names in parts.items():
                f = names[i]
                shutil.copy(os.path.join(split_tables, f"{name}.parquet", f), os.path.join(arriving, f"{name}.parquet", f))
            time.sleep(1.1)

    work_clean, work_report = tempfile.mkdtemp(), tempfile.mkdtemp()
    arrive(slice(0, 2))
    jobs.stream_clean_taps(spark, arriving, files_per_batch=1, work=work_clean)
    jobs.stream_daily_card_type_report(spark, arriving, files_per_batch=1, work=work_report)
    arrive(slice(2, 4))
    got = jobs.stream_clean_taps(spark, arriving, files_per_batch=1, work=work_clean)
    want = cleaned(spark, arriving).pooled(got.columns[1:], source=True).select(*got.columns)
    assert _same(got, want)
    report = jobs.stream_daily_card_type_report(spark, arriving, files_per_batch=1, work=work_report)
    assert _same(report, reports.report_by_card_type(spark, arriving))


def test_stream_late_alerts_equal_first_copies_over_a_day_late(spark, split_tables):
    from faretap.functions.times import hours_between
    from faretap.operators.dedup import keep_first
    from faretap.sources.tables import read_taps

    got = jobs.stream_late_tap_alerts(spark, split_tables, files_per_batch=1)
    frames = []
    for source in ("bus", "shelter"):
        first = keep_first(read_taps(spark, split_tables, source))
        delay = hours_between("waktu_transaksi", "insert_on_dtm")
        frames.append(
            first.where(delay > 24).select(
                F.lit(source).alias("source"), "uuid", "waktu_transaksi", "insert_on_dtm", delay.alias("delay_hours")
            )
        )
    assert _same(got, frames[0].unionByName(frames[1]))


def test_stream_sessions_keep_those_of_other_cards(spark, odd):
    """Two made-up cards tap hours apart on one day, each in a file of its own."""
    folder = tempfile.mkdtemp(prefix="faretap-two-cards-")
    schema = spark.read.parquet(os.path.join(odd, "bus_taps.parquet")).schema
    for name in ("bus_assignments", "routes", "shelter_corridors"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    spark.read.parquet(os.path.join(odd, "shelter_taps.parquet")).limit(0).write.parquet(os.path.join(folder, "shelter_taps.parquet"))
    os.makedirs(os.path.join(folder, "bus_taps.parquet"))
    for i, (card, hour) in enumerate([("A", 8), ("B", 12)]):
        known = {"uuid": f"u{i}", "card_number_var": card, "status_var": "S", "waktu_transaksi": dt.datetime(2026, 3, 2, hour)}
        row = spark.createDataFrame([tuple(known.get(f.name) for f in schema)], schema)
        part = os.path.join(folder, f"_part{i}")
        row.coalesce(1).write.parquet(part)
        produced = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        shutil.move(os.path.join(part, produced), os.path.join(folder, "bus_taps.parquet", f"part-{i}.parquet"))
        time.sleep(1.1)
    got = jobs.stream_card_sessions(spark, folder, files_per_batch=1)
    assert sorted(r["card_number_var"] for r in got.collect()) == ["A", "B"]


def test_streamed_hours_equal_the_batch_report(spark, split_tables):
    streamed = jobs.stream_hourly_ridership(spark, split_tables, files_per_batch=2)
    batch = ridership.hourly_ridership(spark, split_tables)
    columns = ["tanggal", "hour", "source", "gate_in_boo", "taps", "jumlah_pelanggan", "total_amount"]
    hours = streamed.withColumn("tanggal", F.to_date("window_start")).withColumn("hour", F.hour("window_start"))
    assert sorted(map(tuple, hours.select(*columns).collect())) == sorted(map(tuple, batch.select(*columns).collect()))
    days = {closed: last for closed, last in streamed.groupBy("closed").agg(F.max("window_end")).collect()}
    assert days[True] < days[False]
