"""From raw documents to a training mix.

Five stages, each stored before the next one reads it: documents without a
recognisable language go; lines that many sites share are cut; one document
of each group of near-duplicates stays; documents with passages of the
benchmark go; and sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm import decontamination, language_id, line_dedup, near_dedup, source_mixing
from faretap.llm.tables import row_key, saved, text_or_empty
from faretap.sources.tables import read_table

#: Below this probability of its best language a text counts as none of the learned ones.
LEAST_CERTAIN = 0.4
#: Texts that have this percentage of their shingles in common are near-duplicates.
SIMILAR = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that resemble no language of the corpus."""
    guess = language_id.language_guesser(spark, language_id.train(docs))
    guessed = docs.select(F.struct("*").alias("row"), guess(text_or_empty()).alias("guess"))
    known = (F.col("guess.lang_pred") != language_id.UNKNOWN) & (F.col("guess.score") >= LEAST_CERTAIN)
    return guessed.where(known).select("row.*")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts; every document stays."""
    return line_dedup.drop_boilerplate(docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of rows that repeat id and text, one.

    Rows are told apart by id and text, so different texts with the same id or none all stay.
    """
    members = near_dedup.near_duplicate_groups(docs, percent=SIMILAR).groupBy("group", "doc").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "doc", "copies")).alias("first")
    kept = saved(members.groupBy("group").agg(first).select("first.doc", "first.copies"), "kept-documents")
    packed = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"))
    chosen = packed.join(kept, "doc", "left_semi")
    repeated = not kept.where("copies > 1").isEmpty()
    return (chosen.dropDuplicates(["doc"]) if repeated else chosen).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    held = saved(found.where("contaminated").select("doc").distinct(), "contaminated")
    packed = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"))
    return packed.join(held, "doc", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that large sources weigh less, in random order."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
