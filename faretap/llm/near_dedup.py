"""Near-duplicate documents by one-permutation MinHash.

Each document is the set of its distinct five-word shingles.  One hash per
shingle fills 256 bins with their smallest value; an empty bin borrows from a
bin that a fixed random sequence of its own finds first.  Documents that
agree in all bins of a band share a bucket.  Within a bucket only linear
numbers of pairs become candidates: every member with the bucket's hubs (a
star each), and every member with the next ones by set size, which catches
chains of cut or extended copies.  Hubs are the members that met most others
in all their buckets, as the original of a group of edited copies does.  Candidates are confirmed on the
full sets, and linked documents form a component.

A bucket of more than a few members that then still holds several components
may hide a link between members that were never compared.  The members of all
such buckets are joined on the rarest shingles of their full sets, which every
linked pair shares, and pairs across components are confirmed like the others.

Documents with equal sets are one class from the start, so thousands of
copies cost one row each and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.arrow_text import mix, shingles, utf8, words_by_document
from faretap.llm.components import connected_components
from faretap.llm.tables import row_key, saved, text_or_empty
from faretap.sources.tables import read_table

BINS = 256
BAND_ROWS = 6
BANDS = BINS // BAND_ROWS
PERCENT = 85
#: Members of a bucket that are put in order of size within one task.
ORDERED = 20_000
NEIGHBOURS = 2
#: Centres of stars in each bucket.
HUBS = 3


@lru_cache(maxsize=64)
def _probes(turn: int) -> np.ndarray:
    """For each bin, the next 64 bins that it asks for a value."""
    cells = np.arange(BINS * 64, dtype=np.uint64).reshape(BINS, 64)
    return (mix(cells + np.uint64(1 + turn * BINS * 64)) % np.uint64(BINS)).astype(np.int64)


def signature(found: np.ndarray) -> np.ndarray:
    """The 256 bin values of a sorted, non-empty set of shingle hashes."""
    bins = (found >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = found[first], True
    empty, turn = np.flatnonzero(~filled), 0
    while len(empty):
        asked = _probes(turn)[empty]
        answers = filled[asked]
        done = answers.any(axis=1)
        values[empty[done]] = values[asked[done, answers[done].argmax(axis=1)]]
        empty, turn = empty[~done], turn + 1
    return values


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature."""
    rows = signature(found)[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key


def set_key(found: np.ndarray) -> int | None:
    """A key that equal sets share; null for the empty set."""
    return int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).view(np.int64)) if len(found) else None


def _smallest_with_neighbour(percent: int) -> int:
    """Sets smaller than this only link with equal sets."""
    return -(-percent // (100 - percent)) if percent < 100 else 1 << 62


def _profiles(percent: int):
    least = _smallest_with_neighbour(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for words in words_by_document(*utf8(batch.column("text"))):
                found = shingles(words)
                sizes.append(len(found))
                sets.append(set_key(found))
                keys.append(band_keys(found).view(np.int64) if len(found) >= least else None)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "doc", "n_shingles", "set_key", "bands"],
            )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the texts that have the key asked for (another row may share the id)."""
    for batch in batches:
        sets = [shingles(words) for words in words_by_document(*utf8(batch.column("text")))]
        asked = [(k, s.view(np.int64)) for k, s in zip(batch.column("set_key").to_pylist(), sets) if set_key(s) == k]
        yield pa.record_batch(
            [pa.array([k for k, _ in asked], pa.int64()), pa.array([s for _, s in asked], pa.list_(pa.int64()))],
            names=["set_key", "found"],
        )


def bucket_members(classes: DataFrame) -> DataFrame:
    """bucket, set_key, n_shingles and the bucket's ``count``, for buckets of two and more."""
    members = classes.where("bands is not null").select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    return members.join(members.groupBy("bucket").count().where("count > 1"), "bucket")


def candidate_pairs(members: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of set keys worth comparing, linear in the members of each bucket."""
    central = members.groupBy("set_key").agg(F.sum("count").alias("met"))
    ranked = members.join(central, "set_key").select("bucket", "set_key", "n_shingles", "met")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "set_key"))
    hubs = ranked.withColumn("rank", rank).where(F.col("rank") <= HUBS)
    hubs = hubs.groupBy("bucket").agg(F.collect_list(F.struct("set_key", "n_shingles")).alias("hubs"))
    parts = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("count") / ORDERED))
    order = Window.partitionBy("bucket", parts).orderBy("n_shingles", "set_key")
    near = [F.lag(F.struct("set_key", "n_shingles"), k).over(order) for k in range(1, NEIGHBOURS + 1)]
    partners = members.withColumn("near", F.array(*near)).join(hubs, "bucket")
    pairs = partners.select("set_key", "n_shingles", F.explode(F.concat("hubs", "near")).alias("other"))
    small, large = F.least("n_shingles", "other.n_shingles"), F.greatest("n_shingles", "other.n_shingles")
    return (
        pairs.where((F.col("set_key") != F.col("other.set_key")) & (small * 100 >= large * percent))
        .select(F.least("set_key", "other.set_key").alias("a"), F.greatest("set_key", "other.set_key").alias("b"))
        .distinct()
    )


def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """set_key and root of the members of buckets where two components may hold a pair never compared."""
    rooted = members.where(F.col("count") > HUBS + 1).join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    rooted = rooted.select("bucket", "set_key", F.coalesce("root", "set_key").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rooted.join(mixed, "bucket", "left_semi").select("set_key", "root").distinct()


def pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of (set_key, root, found) with different roots, among them all that link.

    With shingles in one order for all sets, rarest first, a linked pair
    shares one of the first n - m + 1, where n is the size of a set and m the
    least number of shingles in common.  For the smaller set, m follows from
    a partner of equal size; for the larger, from its own size alone.  Once
    both sizes are known, m is exact, and so is the most that a pair can have in
    common: what it shares so far and the shorter rest after that.
    """
    held = sets.select("set_key", "root", F.size("found").cast("long").alias("n"), F.explode("found").alias("shingle"))
    order = Window.partitionBy("set_key").orderBy("holders", "shingle")
    placed = held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle").withColumn("place", F.row_number().over(order))
    placed = placed.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-6) + 1) & (F.col("holders") > 1))
    short = F.col("place") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent) - 1e-6) + 1
    placed = saved(placed.select("shingle", "set_key", "root", "n", "place", short.alias("short")), "near-rarest")
    small, large = placed.where("short").alias("small"), placed.alias("large")
    fits = (F.col("small.n") <= F.col("large.n")) & (F.col("small.n") * 100 >= F.col("large.n") * percent)
    least = F.ceil((F.col("small.n") + F.col("large.n")) * percent / (100 + percent) - 1e-6)
    rests = F.least(F.col("small.n") - F.col("small.place"), F.col("large.n") - F.col("large.place"))
    fits &= (F.col("small.root") != F.col("large.root")) & (rests + 1 >= least)
    met = small.join(large, (F.col("small.shingle") == F.col("large.shingle")) & fits)
    shared = met.groupBy(F.col("small.set_key").alias("a"), F.col("large.set_key").alias("b")).agg(
        F.count("*").alias("shared"), F.min(rests).alias("rest"), F.first(least).alias("least")
    )
    return shared.where(F.col("shared") + F.col("rest") >= F.col("least")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    both = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("found").alias("left")), "a").join(
        sets.select(F.col("set_key").alias("b"), F.col("found").alias("right")), "b"
    )
    common = F.size(F.array_intersect("left", "right"))
    return both.where(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, doc, group: one row per row of ``docs``.

    Documents are linked when 100 times their common shingles reach
    ``percent`` times all their shingles.  ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks the document that bears it.
    A null, empty or blank text has no shingles, stands alone and is kept.
    Rows that repeat a doc_id stay separate rows of one component when their
    texts match.  A null doc_id is never the smallest unless all are null.
    ``doc`` is the row's key of doc_id and text, and ``group`` a key of its
    component; neither is ever null, and components that share an id differ.
    Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("doc"), text_or_empty().alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc long, n_shingles long, set_key long, bands array<long>"
    profiles = saved(texts.mapInArrow(_profiles(percent), schema), "near-profiles")
    classes = profiles.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("lowest"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    members = saved(bucket_members(classes), "near-members")
    pairs = saved(candidate_pairs(members, percent), "near-pairs")

    def full_sets(wanted: DataFrame) -> DataFrame:
        place = F.xxhash64("doc_id")
        chosen = profiles.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.min(place).alias("place"))
        found = texts.select(place.alias("place"), "text").join(chosen.hint("shuffle_hash"), "place").select("set_key", "text")
        return saved(found.mapInArrow(_full_sets, "set_key long, found array<long>").dropDuplicates(["set_key"]), "near-sets")

    links = saved(confirmed(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()), percent), "near-links")
    roots = connected_components(links)
    open_sets = saved(unsettled(members, roots), "near-unsettled")
    if not open_sets.isEmpty():
        sets = full_sets(open_sets)
        more = saved(confirmed(pairs_across(sets.join(open_sets, "set_key"), percent), sets, percent), "near-links")
        if not more.isEmpty():
            roots = connected_components(links.union(more))
    groups = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "lowest", F.coalesce("root", "set_key").alias("root")
    )
    lowest = groups.groupBy("root").agg(F.min("lowest").alias("component"))
    named = groups.join(lowest, "root").select("set_key", "root", "component")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return profiles.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "doc", F.coalesce("root", "doc").alias("group"),
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: the groups without their keys."""
    return near_duplicate_groups(docs, percent).drop("doc", "group")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
