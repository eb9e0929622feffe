"""Parquet tables of taps and lookups, read with declared columns.

Row order is data: "the first copy of a tap" means the first in arrival
order, which is file name, then position within the file.  Spark has no row
order, so every tap read here carries ``_pos``, a struct of

* ``file``  - the file path (ordering by path orders by file name),
* ``block`` - the start offset of the split within the file (0 for Parquet,
              whose row index is already file-global),
* ``row``   - the row index within the file (Parquet) or a number that grows
              with the position within the split (CSV).

``_pos`` is taken at the scan, before any shuffle, and sorts in table order.
It is internal and is dropped from published results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.schemas import (
    ASSIGNMENT_COLUMNS,
    BUS_COLUMNS,
    CORRIDOR_COLUMNS,
    ROUTE_COLUMNS,
    SHELTER_COLUMNS,
    TAP_TYPES,
)

POS = "_pos"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of files) by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_position() -> Column:
    """``_pos`` of a Parquet row: file path and file-global row index."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("bigint").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    )


def split_position() -> Column:
    """``_pos`` for formats without a row index (CSV, JSON, text).

    Within one split the generated id grows with the position, and splits of
    one file order by their start offset.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select columns by name and cast them to their declared types.

    Flag columns stay as text here; cleaning decides how to read them.
    """
    out = []
    for name in columns:
        if name in ("gate_in_boo", "free_service_boo"):
            out.append(F.col(name).cast("string").alias(name))
        elif name in df.columns:
            out.append(F.col(name).cast(TAP_TYPES[name]).alias(name))
        else:
            out.append(F.lit(None).cast(TAP_TYPES[name]).alias(name))
    return df.select(*out, POS)


def read_taps(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Raw taps of ``source`` ('bus' or 'shelter') in table layout, with ``_pos``."""
    name = {"bus": "bus_taps", "shelter": "shelter_taps"}[source]
    columns = BUS_COLUMNS if source == "bus" else SHELTER_COLUMNS
    raw = read_table(spark, tables_dir, name)
    return _typed(raw.withColumn(POS, parquet_position()), columns)


def read_assignments_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment rows as stored: day text, body number text, route code text."""
    raw = read_table(spark, tables_dir, "bus_assignments")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in ASSIGNMENT_COLUMNS])


def read_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "routes")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in ROUTE_COLUMNS])


def read_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "shelter_corridors")
    return raw.select(
        F.col(CORRIDOR_COLUMNS[0]).cast("string"),
        F.col(CORRIDOR_COLUMNS[1]).cast("int"),
        F.col(CORRIDOR_COLUMNS[2]).cast("string"),
    )


@dataclass
class TapInputs:
    """All inputs of the daily job, as lazy DataFrames."""

    bus: DataFrame
    shelter: DataFrame
    assignments: DataFrame
    routes: DataFrame
    corridors: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> TapInputs:
    return TapInputs(
        bus=read_taps(spark, tables_dir, "bus"),
        shelter=read_taps(spark, tables_dir, "shelter"),
        assignments=read_assignments_raw(spark, tables_dir),
        routes=read_routes(spark, tables_dir),
        corridors=read_corridors(spark, tables_dir),
    )


def with_table_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based table position of each row, from its ``_pos``.

    Rows are counted per split (file and block); a running sum over the
    splits gives each split's offset.  The split table has one row per file
    split, so it is broadcast and the rows themselves are not shuffled.
    """
    splits = df.groupBy(
        F.col(f"{POS}.file").alias("_sf"), F.col(f"{POS}.block").alias("_sb")
    ).agg(F.count(F.lit(1)).alias("_sn"), F.min(f"{POS}.row").alias("_smin"))
    order = Window.orderBy("_sf", "_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_soff", F.coalesce(F.sum("_sn").over(order), F.lit(0)))
    joined = df.join(
        F.broadcast(offsets.select("_sf", "_sb", "_soff", "_smin")),
        (F.col(f"{POS}.file") == F.col("_sf")) & (F.col(f"{POS}.block") == F.col("_sb")),
        "inner",
    )
    return joined.withColumn(
        name, (F.col("_soff") + F.col(f"{POS}.row") - F.col("_smin") + F.lit(1)).cast("bigint")
    ).drop("_sf", "_sb", "_soff", "_smin")
