"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted on at most so many labelled documents, whatever the corpus holds.
SAMPLE = 6000


def held_out(doc_id: Column) -> Column:
    """Every document whose id's CRC-32 leaves 2 when divided by 4 is kept out of all fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> DataFrame:
    """Texts with a label: (doc_id, text, label), at most ``size``, chosen by a hash of the id.

    Rows of ``labels`` with a null id or label are passed over, and so are held-out ones.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label")).dropna()
    chosen = known.filter(~held_out(F.col("labelled_id"))).orderBy(F.xxhash64("labelled_id"), "label").limit(size)
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["labelled_id"]).select("doc_id", "text", "label")
