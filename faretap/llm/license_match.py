"""License texts in documents, by an exact set-similarity join with license templates.

A document is cut into overlapping blocks of words.  A template is found in a
block that holds at least ``THRESHOLD`` of its distinct words.  All terms of the
templates are put in one order, rarest in the corpus first.  A block that
reaches the threshold shares one of the template's first terms in that order
(prefix), has enough terms (length), and from the shared term on both have
enough terms left (positions); the pairs that pass are compared in full.

A short phrase must stand word by word.  Its words are found by the same join,
as a template that a block must hold whole, and then looked up in the block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.decontamination import words_of
from faretap.llm.tables import saved, text_or_empty
from faretap.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False


#: The phrases by which most documents name their license.
NAMES = [
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
]
#: Other phrases, and sentences of the licenses' own notices, in lower case without punctuation.
TEMPLATES = NAMES + [
    Template("cc", "creative commons", True),
    Template("cc", "cc by", True),
    Template("mpl", "mozilla public license", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Share of a template's distinct words that a block must hold.
THRESHOLD = 0.8


def needed(template: Template, threshold: float) -> int:
    """How many distinct words of the template a block must hold."""
    terms = len(set(template.text.split()))
    return terms if template.phrase else math.ceil(terms * threshold - 1e-9)


def global_order(words: DataFrame, templates: Sequence[Template]) -> list[str]:
    """All terms of the templates, the rarest in the corpus first."""
    terms = sorted({term for t in templates for term in t.text.split()})
    held = words.select(F.explode(F.filter("words", lambda w: w.isin(terms))).alias("term"))
    counts = {r["term"]: r["count"] for r in held.groupBy("term").count().collect()}
    return sorted(terms, key=lambda term: (counts.get(term, 0), term))


def find_templates(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """(rows, matches): each row of ``docs`` under a number of its own, and what was found in it.

    Rows have row, doc_id and n_words.  Matches have row, template (place in
    ``templates``), containment (share of the template's distinct words) and
    start: for a phrase, the word at which it stands, once for every place;
    else the first word of the block.  A null or empty text has no words.  Rows
    that repeat are searched each.  Only doc_id and text are read.
    """
    words = docs.select("doc_id", words_of(text_or_empty()).alias("words"))
    order = global_order(words, templates)
    half = math.ceil(1.25 * max(len(t.text.split()) for t in templates))
    rows = []
    for i, t in enumerate(templates):
        ranks = sorted(order.index(term) + 1 for term in set(t.text.split()))
        least = needed(t, threshold)
        rows += [(rank, place, i, ranks, least, t.text.split() if t.phrase else None) for place, rank in enumerate(ranks[: len(ranks) - least + 1])]
    schema = "rank int, at int, template int, ranks array<int>, least int, phrase array<string>"
    prefixes = docs.sparkSession.createDataFrame(rows, schema)
    leading = sorted({order[r[0] - 1] for r in rows})
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(leading), F.floor(i / half).cast("int"))), lambda cell: cell.isNotNull())
    cells = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda c: F.array(F.greatest(c - 1, F.lit(0)), c))))
    blocks = F.transform(cells, lambda c: F.struct((c * half).alias("begin"), F.slice("words", c * half + 1, 2 * half).alias("words")))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(text_or_empty()).alias("words"))
    cut = saved(numbered.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), blocks.alias("blocks")), "license-blocks")

    ordered = F.array(*map(F.lit, order))
    known = F.filter(F.transform("block.words", lambda w: F.array_position(ordered, w).cast("int")), lambda r: r > 0)
    sets = cut.select("row", F.explode("blocks").alias("block")).withColumn("held", F.sort_array(F.array_distinct(known)))
    probes = sets.select("row", "block", "held", F.posexplode("held").alias("place", "rank"))
    rest = F.least(F.size("ranks") - F.col("at"), F.size("held") - F.col("place"))
    # The prefixes are a few rows for each template.
    met = probes.join(F.broadcast(prefixes), "rank").where((F.size("held") >= F.col("least")) & (rest >= F.col("least")))
    # Of the terms that a pair shares, only the first one stands for it.
    first = F.array_min(F.array_intersect("held", "ranks")) == F.col("rank")
    common = F.size(F.array_intersect("held", "ranks"))
    alike = met.where(first & (common >= F.col("least"))).withColumn("containment", common / F.size("ranks"))

    # A place belongs to the block whose first half holds its first word.
    tries = F.sequence(F.lit(1), F.lit(half))
    places = F.filter(tries, lambda s: F.slice("block.words", s, F.size("phrase")) == F.col("phrase"))
    starts = F.when(F.col("phrase").isNull(), F.array(F.lit(1))).otherwise(places)
    found = alike.select("row", "template", "containment", "block.begin", F.explode(starts).alias("start"))
    matches = found.select("row", "template", "containment", (F.col("begin") + F.col("start") - 1).cast("long").alias("start"))
    return cut.select("row", "doc_id", "n_words"), matches


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    rows, matches = find_templates(read_table(spark, tables_dir, "documents"))
    label = F.get(F.array(*[F.lit(t.label) for t in TEMPLATES]), F.col("template"))
    named = F.col("template") < len(NAMES)
    figures = matches.groupBy("row").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("start"))).alias("first_word"),
        F.max(F.when(named, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(named, label))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(label)), ",").alias("labels"),
        F.max("containment").alias("score"),
    )
    return rows.join(figures, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
