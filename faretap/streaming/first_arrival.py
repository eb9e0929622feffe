"""Keep-first deduplication on a stream, exactly once.

Taps arrive as files.  A tap's arrival is its micro-batch, then its place in
table order (file name, then row) within the batch.  The file source picks
files by modification time, so files should land in name order; files that
land in the same instant are best read in one micro-batch (no
``maxFilesPerTrigger``), where name order decides.  A streaming aggregation
keeps, per uuid, the first copy by arrival, ``min(struct(batch time, _pos,
...))``, and the batch time it was last seen, in the state store on the JVM
side (RocksDB when configured), so the state is one row per distinct uuid
and never a group of rows.  The batch time is Spark's micro-batch timestamp,
which is recorded in the offset log and therefore the same when a batch is
replayed.

The aggregation runs in update mode: each micro-batch emits the current first
copy of every uuid it touched.  A uuid is new in the batch exactly when its
first copy was seen in this batch, that is when its first and last batch
times are equal.  ``foreachBatch`` writes the batch's updates to a folder
named after the batch id (replacing it) and hands the new first copies to
the job's own step, whose writes are also per batch.  A batch replayed after
a stop therefore writes the same rows again, and nothing is lost or
repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.schemas import BUS_COLUMNS, SHELTER_COLUMNS
from faretap.sources.tables import POS, table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob of its folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/[{name[0]}]{name[1:]}"
    return path


def tap_stream(spark: SparkSession, tables_dir: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw taps of one source as a stream, in arrival order, with ``_pos``."""
    name = {"bus": "bus_taps", "shelter": "shelter_taps"}[source]
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(stream_path(spark, path))
    columns = BUS_COLUMNS if source == "bus" else SHELTER_COLUMNS
    pos = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("bigint").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    )
    return raw.select(*columns, pos.alias(POS)).withColumn("source", F.lit(source))


def first_arrival_updates(stream: DataFrame, payload: list[str], keys: list[str]) -> DataFrame:
    """Per key: the first copy by arrival, and the batch time it was last seen."""
    stream = stream.withColumn("_seen", F.current_timestamp())
    first = F.min(F.struct(F.col("_seen").alias("seen"), F.col(POS), *[F.col(c) for c in payload])).alias("first")
    return stream.groupBy(*keys).agg(first, F.max("_seen").alias("_last"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_first_arrivals(
    spark: SparkSession,
    streams: list[DataFrame],
    payload: list[str],
    work: str,
    on_new: Callable[[DataFrame, int], None],
    trigger_once: bool = True,
    query_name: str | None = None,
    label: str = "bus",
):
    """Run the keep-first stream; call ``on_new(first_copies, batch_id)``.

    ``first_copies`` has ``source``, ``uuid``, ``_pos`` and ``payload``
    columns, one row per uuid seen for the first time in that batch.  The
    query checkpoints to ``work/checkpoint`` and restarts from there.  With
    a single stream, ``label`` names its source.
    """
    payload = [c for c in payload if c not in ("source", "uuid", POS)]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s, allowMissingColumns=True)
    payload = [c for c in payload if c in stream.columns]
    # A single source is keyed by uuid alone; its constant source column is
    # added back to the first copies.
    single = len(streams) == 1
    keys = ["uuid"] if single else ["source", "uuid"]
    updates = first_arrival_updates(stream.drop("source") if single else stream, payload, keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's updates are written once and read back, so the steps
        # below plan against a plain table and the stateful step runs once.
        updates_dir = f"{work}/updates/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(updates_dir)
        written = spark.read.parquet(updates_dir)
        new = written.where(F.col("first.seen") == F.col("_last"))
        source_col = F.lit(label).alias("source") if single else F.col("source")
        rows = new.select(source_col, "uuid", *[F.col(f"first.{c}").alias(c) for c in [POS, *payload]])
        on_new(rows, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one batch; replays rewrite the same rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
