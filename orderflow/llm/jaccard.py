"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Documents are rows and n-grams columns of a sparse 0/1 matrix; the product with
its own transpose holds the overlap of every two documents. Only entries that can
reach the threshold are ever formed:

1. Equal rows are one node, found by a hash of the whole set.
2. Columns are ordered from rare to frequent, by counts over all documents. Two
   sets that reach the threshold share a column among the first few of each, so
   only this block of the matrix is multiplied at first. Set sizes, and how many
   columns come before the shared one, bound the overlap and discard most pairs.
3. Each row has a short sketch: whether an even or odd number of its columns falls
   into each slot, with about as many slots as columns. Where two sketches differ, so
   do the rows. This bounds the overlap from above and discards nearly all unlike pairs.
4. The overlap of surviving pairs is accumulated over all their columns.

A column shared by thousands of near copies would still give millions of entries.
It is first multiplied with its most typical document alone. What that links is one
component; then only pairs across components are formed. No link that would join
two components is missed, and pairs inside one are not needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.sketch import Counter, counts_of, slot_of, total_counts
from orderflow.llm.words import chunks_of_words, mixed, ngram_hashes
from orderflow.session import stored

PROFILE = "doc_id bigint, n_shingles bigint, node bigint, sketch array<bigint>, block int, counts binary"
ENTRY = "shingle bigint, node bigint, size int, before int, typical int"


def _sets(texts: pa.Array, words_per_shingle: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Each text's row, its distinct n-grams in ascending order, and the hash that names the set."""
    for words in chunks_of_words(texts):
        hashes, first = ngram_hashes(words, words_per_shingle)
        for k in range(len(first) - 1):
            own = np.unique(hashes[first[k] : first[k + 1]])
            node = int(mixed(mixed(own).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0].view(np.int64))
            yield words.rows.start + k, own, node


def _sketch(own: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of the n-grams falls into it.

    The number of slots is a power of two, so a sketch's halves, taken together, are the next smaller one.
    """
    slots = max(64, 1 << (len(own) - 1).bit_length())
    counts = np.bincount((own & np.uint64(slots - 1)).view(np.int64), minlength=slots)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _profile(n: int):
    """Per document its set's size, name and sketch, and at the end the task's n-gram counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            sketches: list[np.ndarray | None] = [None] * batch.num_rows
            for row, own, node in _sets(batch["text"], n):
                sizes[row], nodes[row], sketches[row] = len(own), node, _sketch(own) if len(own) else None
                counter.add(own)
            sketch = pa.array(sketches, pa.list_(pa.int64()))
            none = (pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary()))
            yield _batch(PROFILE, batch["doc_id"], pa.array(sizes), pa.array(nodes, mask=sizes == 0), sketch, *none)
        blocks, counts = counter.blocks()
        blank = pa.nulls(len(blocks), pa.int64())
        yield _batch(PROFILE, blank, blank, blank, pa.nulls(len(blocks), pa.list_(pa.int64())), blocks, counts)

    return run


def _batch(schema: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [c.split()[0] for c in schema.split(", ")])


def _rare_entries(n: int, percent: int, counts):
    """The matrix entries in each set's rarest columns: as many as any similar set must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A coarse logarithm orders columns as well as the counts do, and sorts faster.
        level = np.minimum(np.log2(counts.value.astype(float) + 1) * 1500, 65535).astype(np.uint16)
        done: set[int] = set()
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(5)]
            for _, own, node in _sets(batch["text"], n):
                if not len(own) or node in done:
                    continue
                done.add(node)
                levels = level[slot_of(own)]
                take = len(own) - (percent * len(own) + 99) // 100 + 1
                order = np.argsort(levels, kind="stable")[:take]
                found[0].append(own[order].view(np.int64))
                for k, value in ((1, node), (2, len(own)), (4, int(levels.mean(dtype=float)))):
                    found[k].append(np.full(take, value, np.int64))
                found[3].append(np.arange(take))
            if found[0]:
                one = [np.concatenate(x) for x in found]
                yield _batch(ENTRY, *(pa.array(x, pa.int64() if k < 2 else pa.int32()) for k, x in enumerate(one)))

    return run


def _whole_rows(n: int, wanted):
    """The full sets of the wanted nodes (and a few others that fall into the same slots)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            nodes, sets = [], []
            for _, own, node in _sets(batch["text"], n):
                name = np.array([node], np.int64).view(np.uint64)
                if len(own) and node not in done and wanted.value[slot_of(name)[0]]:
                    done.add(node)
                    nodes.append(node)
                    sets.append(own.view(np.int64))
            yield _batch("node bigint, shingles array<bigint>", pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64())))

    return run


def _can_reach(percent: int, overlap: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b with this overlap reach the Jaccard threshold."""
    return overlap * (100 + percent) >= (a.cast("bigint") + b) * percent


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow their sets to reach the threshold: all that do, and few others."""
    both = pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
    a_longer = F.size("sketch_a") > F.size("sketch_b")
    both = both.withColumns({"long": F.when(a_longer, F.col("sketch_a")).otherwise(F.col("sketch_b")),
                             "short": F.when(a_longer, F.col("sketch_b")).otherwise(F.col("sketch_a"))})
    length = F.size("short")
    halved = F.zip_with(F.slice("long", 1, length), F.slice("long", length + 1, length), lambda x, y: x.bitwiseXOR(y))
    other = F.when(F.size("long") == length, F.col("long")).when(F.size("long") == 2 * length, halved)
    differing = F.zip_with("short", other, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    # Sets of very different sizes are not judged here.
    differ = F.coalesce(F.aggregate(differing, F.lit(0), lambda total, bits: total + bits), F.lit(0))
    most = F.floor((F.col("size_a") + F.col("size_b") - differ) / 2)
    return both.filter(_can_reach(percent, most, F.col("size_a"), F.col("size_b"))).select("a", "b")


def _linked(texts: DataFrame, sketches: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold, by their full overlap."""
    spark = texts.sparkSession
    pairs = stored(_alike(pairs, sketches, percent), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = spark.sparkContext.broadcast(counts_of(ends, "node") > 0)
    sets = texts.select("text").mapInArrow(_whole_rows(n, wanted), "node bigint, shingles array<bigint>")
    # Not stored: both joins below reuse this one shuffle of the sets.
    sets = sets.join(ends, "node", "left_semi").groupBy("node").agg(F.any_value("shingles").alias("s"))
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    overlap = F.size(F.array_intersect("sa", "sb"))
    return stored(both.filter(_can_reach(percent, overlap, F.size("sa"), F.size("sb"))).select("a", "b"), "links")


def similar_documents(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Lower-cases A-Z and takes words between ASCII white space. A text with fewer
    words than ``words_per_shingle`` has one n-gram of them all; one without words,
    or null, has none and is linked with nothing. Returns one row per row of
    ``documents``: doc_id, n_shingles and component_id, the smallest doc_id that
    chains of links reach. Repeated rows each get a row. Columns other than
    doc_id and text are ignored. Null ids stay null and name no component unless
    all its ids are null.
    """
    spark, n = documents.sparkSession, words_per_shingle
    texts = documents.select("doc_id", "text")
    profile = stored(texts.mapInArrow(_profile(n), PROFILE), "profile")
    counts = spark.sparkContext.broadcast(total_counts(profile.filter("block is not null")))
    docs = profile.filter("block is null").select("doc_id", "n_shingles", "node")
    sketches = profile.filter("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    sketches = stored(sketches, "sketches")

    column = Window.partitionBy("shingle")
    entries = texts.select("text").mapInArrow(_rare_entries(n, percent, counts), ENTRY)
    entries = entries.withColumns({
        "least": F.min("node").over(column), "most": F.max("node").over(column),
        "hub": F.max(F.struct("typical", "node", "size", "before")).over(column),
    }).filter("least < most").drop("least", "most")
    entries = stored(entries, "entries")

    def possible(size: str, before: str) -> Column:
        rest = F.least(F.col("size") - F.col("before"), F.col(size) - F.col(before))
        return _can_reach(percent, rest, F.col("size"), F.col(size))

    spokes = entries.filter(F.col("node") != F.col("hub.node")).filter(possible("hub.size", "hub.before"))
    links = _linked(texts, sketches, spokes.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), n, percent)

    groups = connected_components(links)
    labelled = entries.drop("hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.withColumns({
        "least": F.min("component").over(column), "most": F.max("component").over(column),
        "main": F.max_by("component", F.struct("typical", "node")).over(column),
    }).filter("least < most").drop("least", "most")
    labelled = stored(labelled, "labelled")
    other = labelled.select(*(F.col(c).alias(f"other_{c}") for c in ("node", "size", "before", "component", "main")), "shingle")
    apart = (F.col("component") != F.col("other_component")) & possible("other_size", "other_before")
    once = (F.col("other_component") == F.col("other_main")) | (F.col("node") < F.col("other_node"))
    left = labelled.filter("component <> main").alias("l")
    across = left.join(other.alias("o"), (F.col("l.shingle") == F.col("o.shingle")) & apart & once)
    across = across.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    links = links.union(_linked(texts, sketches, across, n, percent))

    groups = connected_components(links)
    nodes = docs.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(nodes.join(first, "component").select("node", "component_id"), "classes")
    return docs.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
