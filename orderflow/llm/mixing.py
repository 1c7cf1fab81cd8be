"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier, fitted on a table of labelled documents, gives each document a probability
for every domain. Each document then gets a rate, how often it should be seen in an
epoch. The rates are the least-squares solution, with none below zero, for which the
expected tokens of every domain meet its target.

Projected gradient steps find them. A step needs only one sum per domain over the
corpus, and a document's rate follows from its probabilities and the earlier sums. So
nothing that grows with the corpus reaches the driver or is rewritten between steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.samples import held_out
from orderflow.llm.words import NOT_WORD, Words, chunks_of_words
from orderflow.session import stored

SLOT_BITS = 18
#: The classifier is fitted on at most so many labelled documents, whatever the corpus holds.
SAMPLE = 20_000
#: It uses the words that tell domains apart best.
FEATURES = 300
PENALTY = 1e-4
STEPS, TOLERANCE = 25, 0.01
#: Rates that differ from 1 by no more than this count as 1.
NEAR_ONE = 0.05

#: Domains of the labelled table, and the share of its present tokens that each should keep.
CLEAN, LOW_QUALITY, TOXIC = "clean", "low_quality", "toxic"
TARGETS = {CLEAN: 1.0, LOW_QUALITY: 0.25, TOXIC: 0.0}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity marks; rows without both are passed over."""
    domain = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, LOW_QUALITY).otherwise(CLEAN)
    return labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", domain.alias("domain"))


def _slots(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _shape(words: Words) -> np.ndarray:
    """Per text: the shares of bytes that are symbols and capitals, and of words that repeat the one before."""
    n = len(words.offset) - 1
    row = np.repeat(np.arange(n), np.diff(words.offset))
    size = np.maximum(np.diff(words.offset), 1)
    symbols = NOT_WORD[words.data] & (words.data > 32) & ~((words.data > 64) & (words.data < 91))
    capitals = (words.data > 64) & (words.data < 91)
    again = np.zeros(len(words.hash), bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    counted = np.concatenate([[0], np.cumsum(again)])[words.first]
    return np.stack([np.bincount(row[symbols], minlength=n) / size, np.bincount(row[capitals], minlength=n) / size,
                     np.diff(counted) / np.maximum(np.diff(words.first), 1)], axis=1) * 5


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in chunks_of_words(batch["text"], NOT_WORD):
            slots, shape = _slots(words), _shape(words)
            part = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
            own = [np.unique(slots[words.first[k] : words.first[k + 1]]).astype("<u4").tobytes() for k in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["domain"], pa.array(own, pa.binary()), pa.array(list(shape), pa.list_(pa.float64()))],
                                             ["doc_id", "domain", "slots", "shape"])


class DomainClassifier:
    """Softmax regression on the presence of telling words and on a text's shape."""

    def __init__(self, rows: list, domains: list[str]) -> None:
        self.domains, n = domains, len(rows)
        truth = np.array([[float(r.domain == d) for d in domains] for r in rows]).reshape(n, len(domains))
        slots = [np.frombuffer(r.slots, "<u4") for r in rows]
        everywhere = np.concatenate([*slots, np.zeros(0, np.uint32)])
        owner = np.repeat(np.arange(n), [len(own) for own in slots]).astype(int)
        expected = np.bincount(everywhere, minlength=1 << SLOT_BITS) / max(n, 1)
        surprise = np.zeros(1 << SLOT_BITS)
        for k in range(len(domains)):
            size = max(truth[:, k].sum(), 1)
            seen = np.bincount(everywhere, truth[owner, k], minlength=1 << SLOT_BITS)
            surprise = np.maximum(surprise, np.abs(seen - expected * size) / np.sqrt(expected * size + 1))
        chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
        self.feature = np.full(1 << SLOT_BITS, -1)
        self.feature[chosen] = np.arange(FEATURES)
        found = self.feature[everywhere]
        present = np.zeros((n, FEATURES))
        present[owner[found >= 0], found[found >= 0]] = 1
        x = np.hstack([present, np.array([r.shape for r in rows]).reshape(n, 3), np.ones((n, 1))])
        self.weights = np.zeros((FEATURES + 4, len(domains)))
        # Adam: telling words are rare, so each weight needs a step size of its own.
        drift, size = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for k in range(1, 601 if n else 1):
            slope = x.T @ (self._softmax(x @ self.weights) - truth) / n + PENALTY * self.weights
            drift = 0.9 * drift + 0.1 * slope
            size = 0.99 * size + 0.01 * slope**2
            self.weights -= 0.05 * drift / (1 - 0.9**k) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def posteriors(self, words: Words) -> np.ndarray:
        n = len(words.first) - 1
        feature = self.feature[_slots(words)]
        text = np.repeat(np.arange(n), np.diff(words.first))
        found = feature >= 0
        x = np.bincount(text[found] * FEATURES + feature[found], minlength=n * FEATURES).reshape(n, FEATURES) > 0
        return self._softmax(np.hstack([x, _shape(words), np.ones((n, 1))]) @ self.weights)


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DomainClassifier:
    """Fit on at most ``SAMPLE`` labelled documents, chosen by a hash of the id."""
    known = labelled.select(F.col("doc_id").alias("labelled_id"), "domain").filter(~held_out(F.col("labelled_id")))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "domain").limit(SAMPLE)
    texts = documents.select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["labelled_id"]).select("doc_id", "text", "domain")
    rows = sample.mapInArrow(_sampled, "doc_id bigint, domain string, slots binary, shape array<double>").collect()
    return DomainClassifier(sorted(rows, key=lambda r: (r.doc_id, r.domain)), domains)


def _rates(probabilities: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    rate = np.ones(len(probabilities))
    for step in steps:
        rate = np.maximum(rate - probabilities @ step, 0)
    return rate


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Give each document a rate so that expected domain totals meet their targets.

    ``labelled`` has (doc_id, domain); ``targets`` maps each domain to the share of its
    present tokens wanted. Tokens are words here. Returns one row per row: doc_id,
    n_tokens, posteriors (in the order of ``targets``) and rate. Texts without a word,
    or null, have no tokens and still get a rate. Without labelled rows all domains are
    equally likely everywhere.
    """
    domains = list(targets)
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(fit_domains(documents, labelled, domains))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in chunks_of_words(batch["text"], NOT_WORD):
                ids = batch["doc_id"].slice(words.rows.start, words.rows.stop - words.rows.start)
                found = model.value.posteriors(words)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.first)), pa.array(list(found), pa.list_(pa.float64()))],
                                                 ["doc_id", "n_tokens", "posteriors"])

    parts = stored(documents.select("doc_id", "text").mapInArrow(classify, "doc_id bigint, n_tokens bigint, posteriors array<double>"), "domains")
    steps: list[np.ndarray] = []

    def rated(table: DataFrame) -> DataFrame:
        """A copy of the steps so far, because later ones are still to come."""
        now = list(steps)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p = np.array(batch["posteriors"].flatten()).reshape(-1, len(domains))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(p, now))], [*batch.schema.names, "rate"])

        return table.mapInArrow(run, "doc_id bigint, n_tokens bigint, posteriors array<double>, rate double")

    def totals() -> np.ndarray:
        sums = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[k]) for k in range(len(domains))]
        return np.array([x or 0.0 for x in rated(parts).agg(*sums).first()])

    present = now = totals()
    wanted = present * np.array(list(targets.values()))
    for _ in range(STEPS):
        step = (now - wanted) / np.maximum(present, 1e-9)
        if np.abs(step).max() < TOLERANCE:
            break
        steps.append(step)
        now = totals()
    return rated(parts)


def mixed_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The corpus at its rates: each document as often as its rate says, on average.

    A rate of 2.3 gives two copies, and a third one to three documents in ten. A hash of
    the doc_id picks them, so the same ones are picked each time. Rates close to 1 give
    one copy, so that no document of a domain kept whole is lost by chance. Rows with the
    same doc_id are kept as often as the highest of their rates.
    """
    rates = document_rates(documents, labelled, targets).groupBy(F.col("doc_id").alias("rated_id")).agg(F.max("rate").alias("rate_of_id"))
    both = documents.join(rates, documents["doc_id"].eqNullSafe(rates["rated_id"]))
    rate = F.when(F.abs(F.col("rate_of_id") - 1) <= NEAR_ONE, 1.0).otherwise(F.col("rate_of_id"))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "rated_id"), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    repeated = both.withColumn("copy_of_id", F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.drop("rated_id", "rate_of_id", "copy_of_id")
