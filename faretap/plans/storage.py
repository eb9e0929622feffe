"""Jobs around the stored outputs: CSV files, schema checks, staging, the daily job.

Each job writes into a fresh folder below the session's checkpoint folder
(``session.work_dir``), which a cluster shares between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.operators.cleaning import type_taps
from faretap.plans.common import cleaned
from faretap.plans.job import run_daily_job
from faretap.plans.reports import card_type_report, reports_of, stack_reports, REPORT_INPUT
from faretap.schemas import ALL_TAP_COLUMNS, REPORT_KEYS, TAP_TYPES
from faretap.session import work_dir
from faretap.sinks.reports import conform_report, read_lines, write_report_csv
from faretap.sources.staging import read_staged, stage_replace
from faretap.sources.tables import read_taps


def sink_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the card-type report as one sorted header CSV; return its lines."""
    report = card_type_report(cleaned(spark, tables_dir).pooled(REPORT_INPUT))
    path = f"{work_dir(spark, 'report-csv')}/output_by_card_type.csv"
    write_report_csv(report, path, REPORT_KEYS["by_card_type"])
    return read_lines(spark, path)


def conform_report_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked reports narrowed to the stored types, after validating every row."""
    return conform_report(stack_reports(reports_of(cleaned(spark, tables_dir))))


def _union_layout(df: DataFrame, source: str) -> DataFrame:
    cols = [F.lit(source).alias("source")]
    for c in ALL_TAP_COLUMNS:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(TAP_TYPES[c]).alias(c))
    return df.select(*cols)


def ingest_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and stage both tap tables; return the staged rows stacked.

    Lookups are exposed by name by ``plans.job.stage_inputs``.
    """
    base = work_dir(spark, "staging")
    frames = []
    for source in ("bus", "shelter"):
        path = f"{base}/{source}"
        stage_replace(type_taps(read_taps(spark, tables_dir, source)), path)
        frames.append(_union_layout(read_staged(spark, path), source))
    return frames[0].unionByName(frames[1])


def daily_fare_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily job in append mode, writing below a fresh work folder."""
    base = work_dir(spark, "daily-job")
    return run_daily_job(
        spark,
        tables_dir,
        staging_dir=f"{base}/staging",
        csv_dir=f"{base}/csv",
        store_dir=f"{base}/tables",
        run_dir=f"{base}/run",
        mode="append",
    )
