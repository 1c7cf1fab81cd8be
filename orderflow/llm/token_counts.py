"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree. Its leaves are short stretches of text, cut where
both sides encode independently; inner nodes hold sums, and the root the document's
count. An edit re-encodes the leaves that it touches, plus a neighbour where the edit
has spoilt the border between them, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.encoding import BORDER, WordEncoder, word_encoder
from orderflow.session import stored

#: The fewest characters in a leaf, except for a text's last.
LEAF = 400
TEXTS_AT_ONCE = 128

#: What a corpus must not reveal: mail addresses, IP addresses, long numbers and keys.
PRIVATE = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w|\b\d{1,3}(?:\.\d{1,3}){3}\b|\b\d{13,19}\b|\b[0-9a-f]{32,64}\b")
REPLACEMENT = "[removed]"


def leaf_texts(text: str) -> list[str]:
    """Cut a text at the first border after every LEAF characters."""
    leaves, at = [], 0
    while at < len(text):
        found = BORDER.search(text, at + LEAF)
        end = found.start() if found else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves or [""]


def sum_tree(counts: np.ndarray) -> np.ndarray:
    """A heap of sums: the root at 1, the leaves in the last half."""
    half = 1 << max(len(counts) - 1, 0).bit_length()
    tree = np.zeros(2 * half, np.int64)
    tree[half : half + len(counts)] = counts
    for k in range(half - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return tree


def edit_tree(encoder: WordEncoder, text: str, widths: list[int], tree: np.ndarray, edits: list[tuple[int, int, str]]) -> int:
    """Apply (begin, end, new text) edits, which don't overlap, to the tree of ``text``.

    Changes ``tree`` in place and returns how many characters were encoded.
    """
    ends = np.cumsum(widths)
    leaves = [text[e - w : e] for e, w in zip(ends, widths)]
    changed = set()
    for begin, end, new in sorted(edits, reverse=True):
        lo, hi = (min(int(np.searchsorted(ends, x, "right")), len(leaves) - 1) for x in (begin, max(end - 1, begin)))
        tail = leaves[hi][end - (ends[hi] - widths[hi]) :] if hi > lo else leaves[lo][end - (ends[lo] - widths[lo]) :]
        leaves[lo] = leaves[lo][: begin - (ends[lo] - widths[lo])] + new + tail
        leaves[lo + 1 : hi + 1] = [""] * (hi - lo)
        changed.update(range(lo, hi + 1))
    # Where an edit has spoilt the border between two leaves, the first takes in the second.
    last, touched = None, False
    for k, leaf in enumerate(leaves):
        touched |= k in changed
        if leaf and last is not None and touched and not BORDER.search(leaves[last][-1] + leaf[0]):
            leaves[last], leaves[k] = leaves[last] + leaf, ""
            changed |= {last, k}
        elif leaf:
            last, touched = k, k in changed
    order = sorted(changed)
    half = len(tree) // 2
    _, counts = encoder.encode([leaves[k] for k in order])
    for k, count in zip(order, counts):
        up, more = half + k, count - tree[half + k]
        while up:
            tree[up] += more
            up //= 2
    return sum(len(leaves[k]) for k in order)


def private_spans(text: str) -> list[tuple[int, int, str]]:
    """Edits that replace private data. Only words with a digit or an @ are looked at closely."""
    edits, at = [], 0
    while found := _CLUE.search(text, at):
        begin = at + re.search(r"\S*$", text[at : found.start()]).start()
        at = _GAP.search(text, found.end()).start()
        edits += [(begin + m.start(), begin + m.end(), REPLACEMENT) for m in PRIVATE.finditer(text[begin:at])]
    return edits


_CLUE, _GAP = re.compile(r"[@0-9]"), re.compile(r"\s|$")


def count_trees(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Build every document's tree: (doc_id, version, widths, tree). Null text counts as empty.

    ``version`` is a hash of the text, so a tree is never used for another text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                leaves = [leaf_texts(t or "") for t in part["text"].to_pylist()]
                _, counts = encoder.encode([leaf for own in leaves for leaf in own])
                ends = np.cumsum([len(own) for own in leaves])
                trees = [sum_tree(counts[e - len(own) : e]) for e, own in zip(ends, leaves)]
                widths = pa.array([[len(leaf) for leaf in own] for own in leaves], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["version"], widths, pa.array(trees, pa.list_(pa.int64()))], TREE_COLUMNS)

    return _versions(documents).mapInArrow(run, "doc_id bigint, version bigint, widths array<int>, tree array<bigint>")


TREE_COLUMNS = ["doc_id", "version", "widths", "tree"]


def _versions(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.xxhash64("text").alias("version"))


def private_data_edits(documents: DataFrame) -> DataFrame:
    """The edits that take private data out: (doc_id, version, text, edits), for documents that have any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))
        for batch in batches:
            edits = [[dict(zip(("begin", "end", "new"), e)) for e in private_spans(t or "")] for t in batch["text"].to_pylist()]
            some = pa.array([bool(e) for e in edits])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], [*batch.schema.names, "edits"]).filter(some)

    return _versions(documents).mapInArrow(run, "doc_id bigint, text string, version bigint, edits array<struct<begin:int,end:int,new:string>>")


def recount(trees: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Update the trees of edited documents: (doc_id, version, tree, n_edits, n_encoded_chars).

    ``edits`` brings the text that it changes, so texts without edits are not read here.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = trees.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tree = np.array(row["tree"])
                encoded = edit_tree(encoder, row["text"] or "", row["widths"], tree, [(e["begin"], e["end"], e["new"]) for e in row["edits"]])
                out.append((row["doc_id"], row["version"], tree, len(row["edits"]), encoded))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "version", "tree", "n_edits", "n_encoded_chars"])

    both = _joined(edits, trees.dropDuplicates(["doc_id", "version"]), "inner")
    return both.select("doc_id", "version", "text", "widths", "tree", "edits").mapInArrow(
        run, "doc_id bigint, version bigint, tree array<bigint>, n_edits int, n_encoded_chars bigint")


def _joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.withColumnsRenamed({"doc_id": "right_id", "version": "right_version"})
    same = (F.col("version") == F.col("right_version")) & F.col("doc_id").eqNullSafe(F.col("right_id"))
    return left.join(right, same, how).drop("right_id", "right_version")


def counts_after_redaction(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts before and after private data is taken out.

    Returns one row per row of ``documents``: doc_id, n_tokens, n_edits,
    n_edited_tokens, and n_encoded_chars, how much text the edits made the tokenizer
    read again. Null text counts as empty. Other columns are ignored.
    """
    trees = stored(count_trees(documents, tokenizer_file), "trees")
    edited = recount(trees, private_data_edits(documents), tokenizer_file).dropDuplicates(["doc_id", "version"])
    edited = edited.select("doc_id", "version", F.get("tree", F.lit(1)).alias("after"), "n_edits", "n_encoded_chars")
    before = trees.select("doc_id", "version", F.get("tree", F.lit(1)).alias("n_tokens"))
    return _joined(before, edited, "left").select(
        "doc_id", "n_tokens", F.coalesce("n_edits", F.lit(0)).alias("n_edits"), F.coalesce("after", "n_tokens").alias("n_edited_tokens"),
        F.coalesce("n_encoded_chars", F.lit(0).cast("bigint")).alias("n_encoded_chars"))
