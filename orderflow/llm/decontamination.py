"""Benchmark items that occur in training documents.

The benchmark's items form an inverted index with BM25 weights, each divided by the
item's score against itself, so that a full copy scores 1. Every passage of every
document is a query, and all items above the threshold are retrieved, not a top few.

Most passages never get a score: as in block-max WAND, the best weight that each of
their words has anywhere, and then in each block of items, bounds what they can reach.
A retrieved item counts as leaked only if the document also has most word n-grams of
its question and of its answer (the last sentence).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.sketch import SLOTS, slot_of
from orderflow.llm.words import NOT_WORD, chunks_of_words, ngram_hashes

#: The share of an item's own score, and of its n-grams, that make a leak.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.6
NGRAM = 4
#: Passages begin every STEP words and overlap, so that each item fits into one.
STEP = 32
#: An index holds so many items; a larger benchmark is searched for in turns.
ITEMS, ITEM_BLOCK = 500, 16
_K1, _B = 1.2, 0.75

LEAKS = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


@dataclass
class Index:
    """``weight[term, item]``, its maximum in each block of items, and each item's n-grams."""

    items: list
    terms: np.ndarray
    slots: np.ndarray
    weight: np.ndarray
    block_max: np.ndarray
    best: np.ndarray
    span: int
    ngrams: list[tuple[np.ndarray, np.ndarray]]


def _hashes(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and distinct n-gram hashes of each text."""
    out = []
    for words in chunks_of_words(pa.array(texts, pa.string()), NOT_WORD):
        grams, begins = ngram_hashes(words, NGRAM)
        out += [(words.hash[words.first[k] : words.first[k + 1]], np.unique(grams[begins[k] : begins[k + 1]])) for k in range(len(begins) - 1)]
    return out


def _question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer. A text that can't be cut into two halves of NGRAM words is both."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n", text) if p]
    for k in range(len(parts) - 1, 0, -1):
        halves = "\n".join(parts[:k]), "\n".join(parts[k:])
        if min(len(half.split()) for half in halves) >= NGRAM:
            return halves
    return text, text


def build_index(items: list[tuple[int, str]]) -> Index | None:
    """Index (item_id, text) pairs; items without a word are left out."""
    pairs = [(i, text, h) for (i, text), (h, _) in zip(items, _hashes([t for _, t in items])) if len(h)]
    if not pairs:
        return None
    terms, columns = np.unique(np.concatenate([h for *_, h in pairs]), return_inverse=True)
    sizes = np.array([len(h) for *_, h in pairs])
    owner = np.repeat(np.arange(len(pairs)), sizes)
    tf = np.zeros((len(terms), len(pairs)), np.float32)
    np.add.at(tf, (columns, owner), 1)
    n, df = len(pairs), (tf > 0).sum(axis=1, keepdims=True)
    weight = np.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * sizes / sizes.mean()))
    weight = (weight / weight.sum(axis=0)).astype(np.float32)
    starts = np.arange(0, n, ITEM_BLOCK)
    block_max = np.maximum.reduceat(weight, starts, axis=1)
    slots = np.zeros(SLOTS, bool)
    slots[slot_of(terms)] = True
    halves = [_hashes(list(_question_and_answer(text))) for _, text, _ in pairs]
    return Index([i for i, *_ in pairs], terms, slots, weight, block_max, block_max.max(axis=1),
                 -(-int(sizes.max()) // STEP) + 1, [(q[1], a[1]) for q, a in halves])


def _retrieve(index: Index, words) -> dict[tuple[int, int], float]:
    """The best score of each (text, item) with a passage above the threshold."""
    n = len(words.hash)
    spots = np.flatnonzero(index.slots[slot_of(words.hash)])
    term = np.minimum(np.searchsorted(index.terms, words.hash[spots]), len(index.terms) - 1)
    real = index.terms[term] == words.hash[spots]
    spots, term = spots[real], term[real]
    if not len(spots):
        return {}
    text = np.searchsorted(words.first, spots, "right") - 1
    # Strips of STEP words, counted within each text; a passage is ``span`` strips.
    strips = -(-np.diff(words.first) // STEP)
    base = np.concatenate([[0], np.cumsum(strips)])
    strip = base[text] + (spots - words.first[text]) // STEP
    bound = np.bincount(strip, index.best[term], minlength=base[-1] + index.span)
    total = np.concatenate([[0], np.cumsum(bound)])
    possible = np.flatnonzero(total[index.span :] - total[: -index.span] >= LEAST_SCORE - 1e-4)
    edges = np.searchsorted(strip, np.arange(base[-1] + index.span + 1))
    owner = np.searchsorted(base, np.arange(base[-1] + 1), "right") - 1
    found: dict[tuple[int, int], float] = {}
    for p in possible[possible < base[-1]]:
        k = owner[p]
        own = np.unique(term[edges[p] : edges[min(p + index.span, base[k + 1])]])
        for b in np.flatnonzero(index.block_max[own].sum(axis=0) >= LEAST_SCORE):
            scores = index.weight[own, b * ITEM_BLOCK : (b + 1) * ITEM_BLOCK].sum(axis=0)
            for j in np.flatnonzero(scores >= LEAST_SCORE):
                key = (int(k), int(b * ITEM_BLOCK + j))
                found[key] = max(found.get(key, 0.0), float(scores[j]))
    return found


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids, rows = batch["doc_id"], []
            for words in chunks_of_words(batch["text"], NOT_WORD):
                found = _retrieve(index, words)
                if not found:
                    continue
                grams, begins = ngram_hashes(words, NGRAM)
                for (k, item), score in sorted(found.items()):
                    own = grams[begins[k] : begins[k + 1]]
                    question, answer = (float(np.isin(half, own).mean()) if len(half) else 1.0 for half in index.ngrams[item])
                    if min(question, answer) >= LEAST_OVERLAP:
                        rows.append((ids[words.rows.start + k].as_py(), index.items[item], min(score, 1.0), question, answer))
            if rows:
                kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in LEAKS.split(", ")])

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All (document, benchmark item) pairs where the document holds the item.

    The case of A-Z, punctuation and white space are ignored. Null or empty texts match nothing.
    Repeated rows are reported each. Only doc_id and text, and item_id and text, are used.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna(subset=["text"]).distinct()
    turns = -(-items.count() // ITEMS) or 1
    found = None
    for turn in range(turns):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        index = build_index(sorted(((r.item_id, r.text) for r in part.collect()), key=str))
        if index:
            leaks = documents.select("doc_id", "text").mapInArrow(_search(spark.sparkContext.broadcast(index)), LEAKS)
            found = leaks if found is None else found.union(leaks)
    return found if found is not None else spark.createDataFrame([], LEAKS)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = find_leaks(documents, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")
