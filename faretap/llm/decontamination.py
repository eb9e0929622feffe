"""Benchmark passages in training text, by a positional inverted index.

The index stores, for the terms that the test items need, every position at
which a training document holds them, with the words around it.  A phrase is
looked up from its two rarest terms: the postings of the rarest give places
where the phrase would have to lie, and only those survive at which the
second term's postings, moved by its offset in the phrase, agree.  What is
left is compared word by word.  If the two terms are there but a few words
off, the document holds a near match (``n_near``).

Only DataFrame operations run here, and no step gathers a document's or a
term's postings in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.tables import ascii_lower, broadcast_if_small, row_key, saved, text_or_empty
from faretap.sources.tables import read_table

PHRASE_WORDS = 10
#: How many words the second term may be off its place in a near match.
SLACK = 5
#: What is no letter a-z, digit or character beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, as an array."""
    return F.array_remove(F.split(ascii_lower(text), BREAK), "")


def item_phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(item_id, phrase, terms): every run of ``size`` words; a shorter item is one phrase."""
    words = items.select("item_id", words_of(text_or_empty()).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    runs = words.select("item_id", "words", F.explode(starts).alias("start"))
    runs = runs.select("item_id", F.slice("words", F.col("start"), size).alias("terms"))
    return runs.select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct()


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often the corpus holds each of ``terms``."""
    words = texts.select(F.explode(words_of(F.col("text"))).alias("term"))
    return words.join(broadcast_if_small(terms), "term").groupBy("term").count()


def rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its two rarest terms and their offsets; phrases with an absent term go.

    A phrase of one word has it twice.
    """
    placed = phrases.select("phrase", "terms").distinct().select("phrase", "terms", F.posexplode("terms").alias("offset", "term"))
    order = Window.partitionBy("phrase")
    ranked = (
        placed.join(counts, "term", "left")
        .withColumn("rank", F.row_number().over(order.orderBy(F.col("count").asc_nulls_first(), "offset")))
        .where("rank <= 2")
        .groupBy("phrase")
        .agg(
            F.first("terms").alias("terms"),
            F.count_if(F.col("count").isNull()).alias("absent"),
            F.min_by(F.struct("term", "offset"), "rank").alias("rare"),
            F.max_by(F.struct("term", "offset"), "rank").alias("next"),
        )
    )
    return ranked.where("absent = 0").drop("absent")


def build_index(texts: DataFrame, terms: DataFrame, reach: int = PHRASE_WORDS) -> DataFrame:
    """Postings (doc, term, position, around) of ``terms``, stored as a table.

    The empty term stands at the end of every text, so that the index also
    knows each text's number of words.  ``around`` has up to ``reach`` - 1
    words on either side, the first of them at position ``begins``.
    """
    listed = terms.union(terms.sparkSession.createDataFrame([("",)], "term string"))
    words = texts.select("doc", F.array_append(words_of(F.col("text")), "").alias("words"))
    postings = words.select("doc", "words", F.posexplode("words").alias("position", "term")).join(broadcast_if_small(listed), "term")
    begins = F.greatest(F.col("position") - (reach - 1), F.lit(0))
    around = F.when(F.col("term") != "", F.slice("words", begins + 1, F.col("position") + reach - begins))
    return saved(postings.select("doc", "term", "position", begins.alias("begins"), around.alias("around")), "index-postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = SLACK) -> DataFrame:
    """(doc, phrase, start, length, exact) of exact and near matches of ``phrases`` with their rarest terms."""
    width = 2 * slack + 1
    wanted = index.join(broadcast_if_small(phrases), index.term == F.col("rare.term")).select(
        "doc", "phrase", "terms", "begins", "around",
        (F.col("position") - F.col("rare.offset")).alias("start"),
        F.col("next.term").alias("term"),
        (F.col("position") - F.col("rare.offset") + F.col("next.offset")).alias("expected"),
    )

    def cell(place: Column) -> Column:
        return F.floor(place / width)

    near = F.array_distinct(F.array(cell(F.col("expected") - slack), cell(F.col("expected") + slack)))
    wanted = wanted.withColumn("cell", F.explode(near))
    second = index.where("term != ''").select("doc", "term", "position", cell(F.col("position")).alias("cell"))
    met = wanted.join(second, ["doc", "term", "cell"]).where(F.abs(F.col("position") - F.col("expected")) <= slack)
    held = F.slice("around", F.greatest(F.col("start") - F.col("begins"), F.lit(0)) + 1, F.size("terms"))
    exact = (F.col("position") == F.col("expected")) & (F.col("start") >= 0) & (held == F.col("terms"))
    return met.select("doc", "phrase", "start", F.size("terms").alias("length"), exact.alias("exact")).distinct()


def _words_covered(exact: DataFrame) -> DataFrame:
    """How many words of each document lie in at least one match."""
    order = Window.partitionBy("doc").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    before = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(end - F.greatest("start", before), F.lit(0))
    return exact.select("doc", new.alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """One row per row of ``docs``: what it holds of the test items.

    doc_id, n_words, n_hit (words inside a phrase of an item), n_items,
    items_sha256 (of the item ids as sorted text, comma-joined), contaminated,
    n_near (items of which only near matches were found), and doc, the key of
    the row.  A null or empty text has no words and an item without words has
    no phrases.  An item without an id marks words but is not counted.
    Repeated rows each get a row.  Other columns are not read.
    """
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("doc"), text_or_empty().alias("text"))
    phrases = saved(item_phrases(items, size), "item-phrases")
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    counts = saved(term_counts(texts, saved(terms, "item-terms")), "term-counts")
    rare = saved(rarest_terms(phrases, counts), "rare-terms")
    needed = saved(rare.select(F.explode(F.array("rare.term", "next.term")).alias("term")).distinct(), "needed-terms")
    index = build_index(texts, needed, size)
    matches = saved(find_phrases(index, rare), "phrase-matches")
    named = matches.select("doc", "phrase", "exact").distinct().join(phrases.select("phrase", "item_id"), "phrase")
    by_item = named.groupBy("doc", "item_id").agg(F.max("exact").alias("exact"))
    name = F.col("item_id").cast("string")
    held = by_item.groupBy("doc").agg(
        F.collect_set(F.when(F.col("exact"), name)).alias("items"), F.count_if(~F.col("exact")).alias("n_near")
    )
    ids = docs.select("doc_id", row_key("doc_id", "text").alias("doc")).distinct()
    lengths = index.where("term = ''").select("doc", F.col("position").cast("long").alias("n_words"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return (
        lengths.join(ids, "doc")
        .join(_words_covered(matches.where("exact").select("doc", "start", "length").distinct()), "doc", "left")
        .join(held, "doc", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(found).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.sort_array(found), ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "doc",
        )
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document holds of the benchmark's items."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("doc")
