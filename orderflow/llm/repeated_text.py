"""Passages that an earlier document already has.

Lines, cut further at sentence ends, are the units. Their words, without case and
punctuation, give a digest. Digests are grouped over the whole corpus; the occurrence
in the lowest doc_id (and there the first) stays, and all others are repeats. Since
short stock sentences recur in clean text too, repeats are removed only where a run of
them adds up to a passage. A passage may begin or end inside a sentence: repeats are
extended word by word for as long as the text around them equals the text around the
occurrence that stays. Such an extension ends within the next sentence, so only these
sentences are compared, and only where they could make a run long enough. Positions
refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.words import NOT_WORD, Words, byte_class, chunks_of_words, mixed
from orderflow.session import stored

#: The fewest words that a removed passage has.
LEAST_WORDS = 30
#: ``at`` is the number of a unit's first word; ``before`` and ``after`` are hashes of the words around it,
#: and ``n_before`` and ``n_after`` count the words of the units around it.
UNITS = ("doc_id bigint, unit int, begin int, length int, n_words int, at int, n_before int, n_after int, "
         "before int, after int, digest bigint")
#: The words that lead away from a place between two units, and where a passage ends that takes in so many of them.
AROUND = "doc_id bigint, point int, side int, words array<int>, places array<int>"
_ENDS = byte_class(b".!?\n")
_ODD = 0x9E3779B97F4A7C15


def _unit_starts(w: Words) -> np.ndarray:
    """The words that begin a text, or follow the end of a line or sentence."""
    marks = np.concatenate([[0], np.cumsum(_ENDS[w.data])])
    new = np.ones(len(w.hash), bool)
    new[1:] = marks[w.start[1:]] > marks[w.end[:-1]]
    new[w.first[w.first < len(new)]] = True
    return np.flatnonzero(new)


def _chars(w: Words) -> np.ndarray:
    """How many characters come before each byte."""
    return np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(33)).astype(np.int32)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in chunks_of_words(batch["text"], NOT_WORD):
            n = len(w.hash)
            if not n:
                continue
            chars, first = _chars(w), _unit_starts(w)
            size = np.diff(np.append(first, n))
            place = np.arange(n) - np.repeat(first, size)
            powers = np.multiply.accumulate(np.full(size.max(), _ODD, np.uint64))
            digest = mixed(np.add.reduceat(w.hash * powers[place], first) + size.astype(np.uint64))
            own = np.searchsorted(w.first, first, "right") - 1
            # A unit reaches to the next one's first word, and the last one to the text's end.
            begin = np.where(first == w.first[own], w.offset[own], w.start[first])
            end = np.append(begin[1:], len(w.data))
            last = np.append(own[1:] != own[:-1], True)
            end[last] = w.offset[own[last] + 1]
            order = np.arange(len(first)) - np.searchsorted(own, own)
            ids = batch["doc_id"].take(pa.array(own + w.rows.start))
            columns = [order, chars[begin] - chars[w.offset[own]], chars[end] - chars[begin], size, first - w.first[own]]
            opening, short = first == w.first[own], _short(w.hash)
            columns += [np.where(opening, 0, np.roll(size, 1)), np.where(last, 0, np.roll(size, -1))]
            around = [pa.array(short[first - 1], mask=opening), pa.array(short[(first + size) % n], mask=last)]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c.astype(np.int32)) for c in columns), *around, pa.array(digest.view(np.int64))], [c.split()[0] for c in UNITS.split(", ")])


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the unit before or after each asked point of a text, nearest first."""
    for batch in batches:
        asked, ids = batch["points"], batch["doc_id"]
        for w in chunks_of_words(batch["text"], NOT_WORD):
            rows, chars, starts, short = [], _chars(w), _unit_starts(w), _short(w.hash)
            edges = np.append(starts, len(short))
            for k in range(len(w.first) - 1):
                begin, end, zero = w.first[k], w.first[k + 1], chars[w.offset[k]]
                # A passage reaches to the next word, or to the text's own beginning or end.
                place = np.concatenate([[0], chars[w.start[begin + 1 : end]] - zero, [chars[w.offset[k + 1]] - zero]])
                for p in asked[w.rows.start + k].as_py():
                    at = begin + p["point"]
                    near = at if p["side"] > 0 else at - 1
                    if not begin <= near < end or short[near] != p["word"]:  # another text with the same doc_id
                        continue
                    unit = np.searchsorted(starts, near, "right") - 1
                    if p["side"] > 0:
                        words, places = short[at : edges[unit + 1]], place[p["point"] + 1 : edges[unit + 1] - begin + 1]
                    else:
                        words, places = short[edges[unit] : at][::-1], place[edges[unit] - begin : p["point"]][::-1]
                    rows.append((ids[w.rows.start + k].as_py(), p["point"], p["side"], words, places))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "point", "side", "words", "places"])


def _runs(spans: DataFrame, begin: str, end: str) -> DataFrame:
    """Number the runs of each document: spans that touch or overlap."""
    own = Window.partitionBy("doc_id").orderBy(begin, end)
    reached = F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1))
    new = spans.withColumn("new", F.coalesce(F.col(begin) > reached, F.lit(True)).cast("int"))
    return new.withColumn("run", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0))).drop("new")


def _promising(repeats: DataFrame, least_words: int) -> DataFrame:
    """Repeats whose run has enough words if every open end takes in the whole unit beside it.

    Successive repeats form a block, whatever texts keep them. A repeat is open on a side
    if the next word is the same in both texts, but the next units are not. The text that
    keeps it may then share words beyond the block too: ``left`` and ``right`` tell how many at most.
    """
    own = Window.partitionBy("doc_id").orderBy("unit")
    block = Window.partitionBy("doc_id", "block")

    def reach(neighbour, step: int, word: str, beyond: str):
        follows = [neighbour(c).over(own) == F.col(c) + d for c, d in (("unit", step), ("kept.doc_id", 0), ("kept.unit", step))]
        closed = F.coalesce(follows[0] & follows[1] & follows[2], F.lit(False))
        return F.when(~closed & (F.col(word) == F.col(f"kept.{word}")), F.col(beyond)).otherwise(0)

    ends = repeats.withColumn("block", F.col("unit") - F.dense_rank().over(own)).withColumns({
        "first": F.min(F.struct("at", F.col("before").alias("word"), F.col("n_before").alias("n"))).over(block),
        "last": F.max(F.struct((F.col("at") + F.col("n_words")).alias("at"), F.col("after").alias("word"), F.col("n_after").alias("n"))).over(block)})
    ends = ends.withColumns({"left": reach(F.lag, -1, "before", "first.n"), "right": reach(F.lead, 1, "after", "last.n")})
    ends = ends.withColumns({"from": F.when(F.col("left") > 0, F.col("first.at") - F.col("left")).otherwise(F.col("at")),
                             "upto": F.when(F.col("right") > 0, F.col("last.at") + F.col("right")).otherwise(F.col("at") + F.col("n_words"))})
    run = Window.partitionBy("doc_id", "run")
    most = _runs(ends, "from", "upto").withColumn("most", F.max("upto").over(run) - F.min("from").over(run))
    return most.filter(F.col("most") >= least_words).select("doc_id", "begin", "length", "n_words", "at", "first", "last", "left", "right", "kept")


def _extensions(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """The words beside blocks of repeats that are the same in a text that keeps one of them, as spans."""
    def end(side: int, edge: str, reach: str):
        there = F.col("kept.at") + F.col(f"{edge}.at") - F.col("at")
        return F.struct(F.lit(side).alias("side"), F.col(f"{edge}.at").alias("point"), there.alias("kept_point"),
                        F.col(f"{edge}.word").alias("word"), F.col(reach).alias("reach"))

    ends = repeats.select("doc_id", F.col("kept.doc_id").alias("kept_in"), F.explode(F.array(end(-1, "first", "left"), end(1, "last", "right"))).alias("e"))
    ends = ends.select("doc_id", "kept_in", "e.*").filter("reach > 0").distinct()
    points = ends.select("doc_id", "point", "side", "word").union(ends.select("kept_in", "kept_point", "side", "word")).distinct()
    points = points.groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_list(F.struct("point", "side", "word")).alias("points"))
    asked = texts.join(points, F.col("doc_id").eqNullSafe(F.col("asked_id"))).select("doc_id", "text", "points")
    around = stored(asked.mapInArrow(_around, AROUND), "around")
    kept = around.select(F.col("doc_id").alias("k_id"), F.col("point").alias("k_point"), F.col("side").alias("k_side"), F.col("words").alias("k_words"))
    own = around.select(F.col("doc_id").alias("o_id"), F.col("point").alias("o_point"), F.col("side").alias("o_side"), "words", "places")
    both = ends.join(own, F.col("doc_id").eqNullSafe(F.col("o_id")) & (F.col("point") == F.col("o_point")) & (F.col("side") == F.col("o_side")))
    both = both.join(kept, F.col("kept_in").eqNullSafe(F.col("k_id")) & (F.col("kept_point") == F.col("k_point")) & (F.col("side") == F.col("k_side")))
    differ = F.array_position(F.zip_with("words", "k_words", lambda a, b: a.eqNullSafe(b)), False)
    same = both.withColumn("same", F.when(differ > 0, differ - 1).otherwise(F.size("words")).cast("int")).filter("same > 0")
    place, back = F.element_at("places", F.col("same")), F.col("side") < 0
    return same.select(
        "doc_id", place.alias("begin"), place.alias("end"), F.when(back, F.col("point") - F.col("same")).otherwise(F.col("point")).alias("at"),
        F.when(back, F.col("point")).otherwise(F.col("point") + F.col("same")).alias("to"), "kept_in")


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the passages to remove: (doc_id, begin, length, n_words, kept_in).

    ``begin`` counts characters from 0, and ``kept_in`` is the lowest doc_id that keeps
    part of the passage. Null and empty texts have none. doc_id should be unique: rows
    that share one count as one document, whose equal units are then one occurrence.
    """
    texts = documents.select("doc_id", "text")
    units = stored(texts.mapInArrow(_units, UNITS), "units")
    firsts = units.groupBy("digest", "n_words").agg(
        F.min(F.struct("doc_id", "unit", "at", "before", "after")).alias("kept"), F.max(F.struct("doc_id", "unit")).alias("last"))
    firsts = stored(firsts.filter(F.struct("kept.doc_id", "kept.unit") != F.col("last")).drop("last"), "repeated")
    repeats = units.join(firsts, ["digest", "n_words"]).filter(F.struct("doc_id", "unit") != F.struct("kept.doc_id", "kept.unit"))
    repeats = stored(_promising(repeats.drop("digest"), least_words), "repeats")
    whole = repeats.select("doc_id", "begin", (F.col("begin") + F.col("length")).alias("end"), "at", (F.col("at") + F.col("n_words")).alias("to"),
                           F.col("kept.doc_id").alias("kept_in"))
    runs = _runs(whole.union(_extensions(texts, repeats)), "at", "to").groupBy("doc_id", "run").agg(
        F.min("begin").alias("begin"), (F.max("end") - F.min("begin")).cast("bigint").alias("length"),
        (F.max("to") - F.min("at")).cast("bigint").alias("n_words"), F.min("kept_in").alias("kept_in"))
    return runs.filter(F.col("n_words") >= least_words).drop("run")


def removal_report(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document that loses text: doc_id, n_passages, n_words and its passages in order."""
    return repeated_passages(documents, least_words).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_passages"), F.sum("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.struct("begin", "length", "kept_in"))).alias("passages"))


def without_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``; other columns stay, whatever their names."""
    report = removal_report(documents, least_words).select(F.col("doc_id").alias("cut_id"), F.col("passages").alias("cut_passages"))
    both = documents.join(report, documents["doc_id"].eqNullSafe(report["cut_id"]), "left")
    none = F.array().cast("array<struct<begin:int,length:bigint,kept_in:bigint>>")
    text, cuts = documents["text"], F.coalesce(report["cut_passages"], none)
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(cuts, lambda c: c["begin"] + c["length"]))
    starts = F.concat(F.transform(cuts, lambda c: c["begin"].cast("bigint")), F.array(F.length(text).cast("bigint")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    left = F.when(F.size(cuts) > 0, F.array_join(pieces, "")).otherwise(text).alias("text")
    return both.select(*(left if c == "text" else documents[f"`{c}`"] for c in documents.columns))
