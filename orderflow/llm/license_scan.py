"""Licence notices in documents, by an exact set-similarity join with templates.

A text block is a window of words; every stretch of up to ``STEP`` words lies in one.
A template matches a block that contains enough of its distinct words. The join finds
all such pairs without comparing each block with each template:

* the templates' words are ordered by how many documents have them;
* a block must have one of a template's few rarest words (prefix filter),
* enough template words in all (length filter),
* and enough of those that come after the shared one in that order (positional filter).

All of it is column expressions, joins and aggregates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK, STEP = 32, 16

#: Phrases whose words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual notices: label and text.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2.0"),
    ("public-domain", "this work has been released into the public domain"),
]
#: Percent of a notice's distinct words that a block must contain.
CONTAINMENT = 85


def words_of(text: Column) -> Column:
    """Lower-cased words; what is neither an ASCII letter or digit nor beyond ASCII separates them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def possible_pairs(documents: DataFrame, templates: list[tuple[str, str, int]]) -> DataFrame:
    """Pairs of a block and a template that pass all filters, so that only they need counting.

    A pair may come once for each of the template's rarest words that the block has.
    """
    sets = [(label, text, percent, sorted(set(re.split(NOT_WORD, text.lower())) - {""})) for label, text, percent in templates]
    vocabulary = sorted({w for *_, words in sets for w in words})
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    found = words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in found.collect()}  # at most one row per template word
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}

    rows, prefixes = [], set()
    for label, text, percent, own in sets:
        own = sorted(own, key=rank.__getitem__)
        need = -(-percent * len(own) // 100)
        for word in own[: len(own) - need + 1]:
            prefixes.add(word)
            rows.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(text).alias("template"),
                                 _strings(own).alias("own"), F.lit(need).alias("need")))
    index = documents.sparkSession.range(1).select(F.inline(F.array(*rows)))

    rare = _strings(sorted(prefixes))
    blocks = words.filter(F.arrays_overlap("words", rare)).select(
        "doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))).alias("block"))
    blocks = blocks.select("doc_id", "block", F.array_intersect(_strings(order), F.slice("words", F.col("block") + 1, F.lit(BLOCK))).alias("have"))
    keys = blocks.select("*", F.explode(F.array_intersect("have", rare)).alias("word"))
    # ``have`` is in the common order. From the first shared word on, the block must have ``need`` words left;
    # the template has, because only such words are in its index. This includes the length filter.
    left = F.size("have") - F.array_position("have", F.col("word")) + 1
    return keys.join(F.broadcast(index), "word").filter(left >= F.col("need"))


def matching_blocks(documents: DataFrame, templates: list[tuple[str, str, int]]) -> DataFrame:
    """Join text blocks with the templates (label, text, percent) that they contain.

    Returns doc_id, label, template, block (its first word's number) and containment
    (the share of the template's distinct words), one row per pair.
    """
    pairs = possible_pairs(documents, templates)
    shared = F.size(F.array_intersect("have", "own"))
    return pairs.filter(shared >= F.col("need")).groupBy("doc_id", "label", "template", "block").agg(
        F.max(shared / F.size("own")).alias("containment"))


def _places(words: Column, phrase: str) -> Column:
    """The numbers of the words at which a phrase starts."""
    first, *rest = phrase.split()

    def here(x: Column, i: Column) -> Column:
        ok = x == first
        for k, word in enumerate(rest, 1):
            ok = ok & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return ok

    marked = F.transform(words, lambda x, i: F.when(here(x, i), i.cast("bigint")))
    return F.filter(marked, lambda x: x.isNotNull())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Label the licence notices in each document.

    Returns doc_id, n_words, n_base (places of a phrase of ``PHRASES``), first_word
    and last_word (their first and last starts), base_labels, labels (also those of
    ``NOTICES``) and score, the best containment. Null text has no words. Rows with
    the same doc_id share the labels found in any of them. Columns other than doc_id
    and text are ignored.
    """
    templates = [(label, phrase, 100) for phrase, label in PHRASES.items()] + [(label, text, CONTAINMENT) for label, text in NOTICES]
    found = matching_blocks(documents, templates).groupBy("doc_id").agg(
        F.collect_set("template").alias("templates"),
        F.collect_set(F.when(~F.col("template").isin(*PHRASES), F.col("label"))).alias("notices"),
        F.max("containment").alias("best"),
    )
    docs = documents.select("doc_id", words_of(F.col("text")).alias("words"), F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    docs = docs.select("doc_id", "n_words", F.when(F.arrays_overlap("words", _strings([p.split()[0] for p in PHRASES])), F.col("words")).alias("words"))
    right = found.withColumnRenamed("doc_id", "found_id")
    both = docs.join(right, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    for k, phrase in enumerate(PHRASES):  # exact places, only where the join found the phrase's words
        has = F.array_contains("templates", phrase)
        both = both.withColumn(f"at{k}", F.when(has, _places(F.col("words"), phrase)))
    none = F.array().cast("array<bigint>")
    places = F.concat(*(F.coalesce(f"at{k}", none) for k in range(len(PHRASES))))
    base = F.array_compact(F.array(*(F.when(F.size(F.coalesce(f"at{k}", none)) > 0, F.lit(label)) for k, label in enumerate(PHRASES.values()))))
    both = both.select("doc_id", "n_words", places.alias("places"), base.alias("base"), "notices", "best")
    labels = F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))
    return both.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(labels) > 0, F.col("best")).otherwise(F.lit(0.0)).alias("score"),
    )
