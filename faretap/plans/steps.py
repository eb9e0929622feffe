"""Single steps of the daily job, exposed as jobs of their own.

They return the intermediate tables the daily job builds, which is useful
when checking one step of a run or feeding it to another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.functions import tap_date
from faretap.operators.cleaning import BUS_DEFAULTS, SHELTER_DEFAULTS, deduplicated_bus, deduplicated_shelter
from faretap.plans.common import cleaned
from faretap.plans.reports import REPORT_INPUT, card_type_report
from faretap.schemas import REPORT_KEYS
from faretap.sources.tables import read_taps


def union_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bus and shelter taps stacked on their shared report columns."""
    return cleaned(spark, tables_dir).pooled(REPORT_INPUT, source=True)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copies of both sources with defaults filled and the day derived,
    before the status filter."""
    bus = deduplicated_bus(read_taps(spark, tables_dir, "bus")).fillna(BUS_DEFAULTS)
    shelter = deduplicated_shelter(read_taps(spark, tables_dir, "shelter")).fillna(SHELTER_DEFAULTS)
    both = bus.withColumn("source", F.lit("bus")).unionByName(
        shelter.withColumn("source", F.lit("shelter")), allowMissingColumns=True
    )
    return both.withColumn("tanggal", tap_date("waktu_transaksi")).drop("_pos")


def join_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bus taps left-joined to the day's assignments of their bus."""
    c = cleaned(spark, tables_dir)
    a = c.assignments.select("tanggal_realisasi", "bus_body_no", "rute_realisasi")
    return c.bus.join(
        a,
        F.col("tanggal").eqNullSafe(F.col("tanggal_realisasi")) & F.col("no_body_var").eqNullSafe(F.col("bus_body_no")),
        "left",
    ).select("uuid", "tanggal", "no_body_var", "tanggal_realisasi", "bus_body_no", "rute_realisasi")


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card-type report in output order: by day, card type (code point)
    and direction, false first."""
    report = card_type_report(cleaned(spark, tables_dir).pooled(REPORT_INPUT))
    return report.orderBy(*REPORT_KEYS["by_card_type"])
