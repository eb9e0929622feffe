"""Secrets in document texts, with a ledger of what was scanned.

A text is known by the SHA-256 of its content.  The ledger holds one row per
content and rule version with the spans found; a run scans only the pairs
that it lacks, once per distinct content however many documents carry it, and
findings are joined back to every document.  A changed rule has a new version
and is scanned again; the other rules are not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.tables import saved, text_or_empty
from faretap.sources.tables import read_table

#: Kind, pattern, the group that must be long enough, and its least length.
RULES = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1),
    ("url", r"(?a)://[^\s/:@]++:([^\s/:@]++)@", 1, 4),
]
BASE = ("assign", "access", "hex")
LEDGER = "blob string, rule string, kind string, spans array<struct<start:int,end:int>>"


def rule_version(rule: tuple[str, str, int, int]) -> str:
    return hashlib.sha256(repr(rule).encode()).hexdigest()[:16]


def find_spans(text: str, rule: tuple[str, str, int, int]) -> list[tuple[int, int]]:
    """Non-overlapping spans from the left, in code points; matches that are too short go."""
    _, pattern, group, least = rule
    return [m.span() for m in re.finditer(pattern, text) if m.end(group) - m.start(group) >= least]


def scan_unseen(docs: DataFrame, versions: DataFrame, ledger: DataFrame | None, rules=RULES) -> DataFrame:
    """New ledger rows for the contents and rule versions that ``ledger`` lacks.

    ``versions`` has the content key ``blob`` and ``place``, a hash of the id,
    of every row of ``docs``.  One document is read for each content.
    """
    by_version = {rule_version(rule): rule for rule in rules}
    every = F.array(*map(F.lit, by_version))
    blobs = versions.groupBy("blob").agg(F.min("place").alias("place"))
    if ledger is None:
        due = blobs.withColumn("rules", every)
    else:
        done = ledger.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        missing = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
        due = blobs.join(done, "blob", "left").select("blob", "place", missing.alias("rules")).where(F.size("rules") > 0)
    place, text = F.xxhash64("doc_id"), text_or_empty()
    texts = docs.select(place.alias("place"), text.alias("text"))
    texts = texts.join(due.hint("shuffle_hash"), "place").where(F.sha2("text", 256) == F.col("blob"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blob, text, due in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "rules"))):
                for version in due:
                    spans = find_spans(text, by_version[version])
                    rows.append({"blob": blob, "rule": version, "kind": by_version[version][0], "spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    arrow_schema = pa.schema([("blob", pa.string()), ("rule", pa.string()), ("kind", pa.string()), ("spans", pa.list_(span))])
    return texts.select("blob", "text", "rules").mapInArrow(scan, LEDGER)


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> tuple[DataFrame, DataFrame]:
    """(findings, ledger): the spans of every row of ``docs``, and the ledger with this run's rows added.

    Findings have doc_id, blob and ``found``, an array of (start, rank, kind,
    end) in order, where rank is the rule's place in ``rules``.  A null text
    counts as empty.  Rows that repeat each get their findings.
    """
    versions = saved(docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("blob"), F.xxhash64("doc_id").alias("place")), "blob-versions")
    new = saved(scan_unseen(docs, versions, ledger, rules), "blob-ledger").dropDuplicates(["blob", "rule"])
    whole = new if ledger is None else ledger.unionByName(new)
    current = F.array(*[F.lit(rule_version(rule)) for rule in rules])
    spans = whole.where(F.size("spans") > 0).select(
        "blob", "kind", F.array_position(current, F.col("rule")).alias("rank"), F.explode("spans").alias("span")
    )
    found = spans.where("rank > 0").groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("span.start", "rank", "kind", "span.end"))).alias("found")
    )
    return versions.join(found, "blob", "left").select("doc_id", "blob", "found"), whole


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    findings, _ = scan_documents(read_table(spark, tables_dir, "documents"))

    def count(kind: str):
        return F.coalesce(F.size(F.filter("found", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    found = F.when(F.col("found").isNotNull(), F.col("found"))
    base = F.filter(found, lambda s: s["kind"].isin(*BASE))
    return findings.select("doc_id", *[count(k) for k in BASE], F.sha2(joined(base), 256).alias("base_sha256"), joined(found).alias("spans"))
