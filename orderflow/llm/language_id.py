"""Language identification by the nearest of several centroids per language.

A text is a vector of letter trigram counts, damped, weighted by inverse document
frequency and scaled to length 1. Each language has a few centroids, found by
clustering, so that its different kinds of text need not share one. The language of
the centroid with the largest cosine wins. A text farther from it than nearly all
texts of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.samples import held_out, labelled_sample
from orderflow.llm.words import chunks_of_words

SLOTS = 2048
CENTROIDS = 4
UNKNOWN = "und"
#: The share of a language's own texts that may lie beyond its rejection distance.
REJECTED = 0.005

_FOLD = np.full(256, 32, np.uint8)  # letters in lower case, bytes beyond ASCII as they are, all else a space
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Damped trigram counts, a row per text; all zero for a text without a letter."""
    for words in chunks_of_words(texts):
        n = len(words.offset) - 1
        raw = words.data
        folded = _FOLD[raw].astype(np.uint32)
        row = np.repeat(np.arange(n), np.diff(words.offset))
        counts = np.zeros(n * SLOTS)
        if len(raw) > 2:
            code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
            good = (row[:-2] == row[2:]) & (folded[1:-1] != 32)
            slot = (code[good] * np.uint32(2654435761)) >> np.uint32(21)
            counts = np.bincount(row[:-2][good] * SLOTS + slot, minlength=n * SLOTS)
        found = np.log1p(counts.reshape(n, SLOTS)).astype(np.float32)
        letters = np.bincount(row[(folded > 32) & (folded < 128)], minlength=n) > 0
        for k in np.flatnonzero(~letters):  # perhaps letters beyond ASCII
            if not any(map(str.isalpha, raw[words.offset[k] : words.offset[k + 1]].tobytes().decode("utf-8", "replace"))):
                found[k] = -1
        yield words.rows, found


@dataclass
class Centroids:
    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.maximum(counts, 0) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_centroids(sample: DataFrame) -> Centroids | None:
    """Cluster the texts of each label of a bounded sample (doc_id, text, label)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, counts in trigram_counts(batch["text"]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.array([c.astype(np.float16).tobytes() for c in counts], pa.binary())],
                    ["doc_id", "label", "counts"])

    rows = sorted(sample.mapInArrow(counted, "doc_id bigint, label string, counts binary").collect())
    rows = [r for r in rows if np.frombuffer(r.counts, np.float16)[0] >= 0]
    if not rows:
        return None
    counts = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]).astype(np.float32)
    labels = np.array([r.label for r in rows])
    model = Centroids(np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1, np.zeros((0, SLOTS), np.float32), [], np.zeros(0))
    x = model.vectors(counts)
    centres, least = [], []
    for language in sorted(set(labels)):
        own = x[labels == language]
        found = _clusters(own, min(CENTROIDS, len(own)))
        centres.append(found)
        least += [float(np.quantile((own @ found.T).max(axis=1), REJECTED))] * len(found)
        model.languages += [str(language)] * len(found)
    model.centres, model.least = np.concatenate(centres), np.array(least)
    return model


def _clusters(x: np.ndarray, k: int) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[nearest == j].sum(axis=0) if (nearest == j).any() else centres[j] for j in range(k)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language from its text.

    Learns from ``documents``' own text and non-null ``lang``, leaving out the
    held-out documents. Returns one row per row: doc_id, held_out, lang_pred, score
    (the cosine) and rejected. Null text and text without a letter give ``und``, as
    does a table from which nothing can be learned.
    """
    model = fit_centroids(labelled_sample(documents, documents, "lang"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for rows, counts in trigram_counts(batch["text"]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                known = counts[:, 0] >= 0
                if m is None:
                    known[:], best, score, far = False, np.zeros(len(known), int), np.zeros(len(known)), np.zeros(len(known), bool)
                else:
                    cosine = m.vectors(counts) @ m.centres.T
                    best = cosine.argmax(axis=1)
                    score = np.clip(np.where(known, cosine.max(axis=1), 0), 0, 1).astype(float)
                    far = score < m.least[best]
                names = [m.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(far | ~known)],
                    ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    texts = documents.select("doc_id", "text", held_out(documents["doc_id"]).alias("held_out"))
    return texts.mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean")
