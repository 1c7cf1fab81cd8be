"""The prefix trie of conversations: which openings they share, and what sharing saves.

Each task puts its conversations into a z-fast trie of its own and hands on the nodes, already
summed up. Spark adds the nodes of all tasks together by the digest of their turns. A prefix
shared by a third of all conversations is thus one row per task, not one per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import stored

ROOT = bytes(16)
FULL = 200_000  # turns after which a task hands its trie on and starts another
BATCH = 10_000
PARTS = "prefix binary, parent binary, depth long, size long, conv_id long, n_convs long, ends boolean"


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, turn, role, text).

    An opening is a sequence of first turns; the empty one is the root. Returns:

    - ``conv_id`` and ``depth``: the smallest conversation that starts so, and the number of turns;
    - ``parent_conv_id``: the same of the opening without its last turn, null for the root;
    - ``n_convs``, ``n_children``: conversations that start so, and openings with one turn more;
    - ``n_leaves``: longest openings among it and all that continue it;
    - ``saved_tokens``: bytes of text that needn't be stored or computed again, in it and below,
      as all conversations but one find each last turn already there;
    - ``ends_sha256``: a digest of the conversations that end here, in ascending order.

    Turns are ordered by ``turn``, nulls first, equal ones by content. A null role or text counts
    as empty, but a row with neither only says that the conversation exists, so it may have no turns.
    Rows without a conv_id are left out, repeated rows are turns of their own, an empty table gives
    no nodes, and other columns are ignored. One task holds the digests of a whole conversation,
    about 100 bytes a turn.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.when(F.col("role").isNotNull() | F.col("text").isNotNull(),
               F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    parts = stored(ordered.select("conv_id", "digest", "size").mapInArrow(_partial_tries, PARTS), "conversations")
    nodes = parts.filter("not ends").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("depth").alias("depth"),
        F.max("parent").alias("parent"), F.max("size").alias("size"),
    )
    nodes = stored(nodes.join(_end_digests(parts.filter("ends")), "prefix", "left"), "conversations")
    above = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return _subtree_sums(stored(nodes.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    ), "conversations"))


class _Node:
    """A compacted node: the openings from depth ``top`` on that only one turn can follow, down to the next fork or end."""

    __slots__ = ("top", "edge", "sizes", "children", "n", "least")

    def __init__(self, top: int, edge: list[bytes], sizes: list[int], n: int, least: int | None):
        self.top, self.edge, self.sizes, self.n, self.least = top, edge, sizes, n, least
        self.children: dict[bytes, _Node] = {}

    @property
    def end(self) -> int:
        return self.top + len(self.edge) - 1

    def handle(self) -> bytes:
        return self.edge[_fattest(self.top - 1, self.end) - self.top]


def _fattest(a: int, b: int) -> int:
    """The number in (a, b] that the highest power of two divides."""
    return b & -(1 << ((a ^ b).bit_length() - 1))


class _Trie:
    """A z-fast trie over sequences of prefix digests.

    ``handles`` finds a compacted node by the digest at the two-fattest depth of its edge, so
    a sequence of n turns reaches the node where it leaves the trie in about log n look-ups.
    """

    def __init__(self) -> None:
        self.root = _Node(0, [ROOT], [0], 0, None)
        self.handles: dict[bytes, _Node] = {}
        self.size = 0

    def exit_node(self, path: list[bytes]) -> _Node:
        """The node on whose edge, or at whose end, ``path`` leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = _fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.end >= len(path) or found.edge[-1] != path[found.end]:
                return found
            else:
                node, low = found, found.end
        return node.children.get(path[node.end + 1], node) if node.end + 1 < len(path) else node

    def insert(self, path: list[bytes], sizes: list[int], conv_id: int) -> None:
        node = self.exit_node(path)
        shared = next((k for k, (a, b) in enumerate(zip(node.edge, path[node.top :])) if a != b), min(len(node.edge), len(path) - node.top))
        if shared < len(node.edge):
            self._split(node, shared)
        if node.end + 1 < len(path):
            leaf = _Node(node.end + 1, path[node.end + 1 :], sizes[node.end + 1 :], 0, None)
            node.children[leaf.edge[0]] = leaf
            self.handles[leaf.handle()] = leaf
            self.size += len(leaf.edge)
            node = leaf
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)

    def _split(self, node: _Node, at: int) -> None:
        """Keep the first ``at`` openings in ``node`` and move the others to a child."""
        lower = _Node(node.top + at, node.edge[at:], node.sizes[at:], node.n, node.least)
        lower.children = node.children
        node.edge, node.sizes, node.n, node.least, node.children = node.edge[:at], node.sizes[:at], 0, None, {lower.edge[0]: lower}
        self.handles[lower.handle()] = lower
        self.handles[node.handle()] = node

    def rows(self) -> Iterator[tuple]:
        """Expand every edge into its openings, with the conversations counted up from the leaves."""
        order = [(self.root, b"")]
        for node, _ in order:
            order.extend((child, node.edge[-1]) for child in node.children.values())
        for node, above in reversed(order):
            for child in node.children.values():
                node.n += child.n
                node.least = child.least if node.least is None else min(node.least, child.least)
            for k, prefix in enumerate(node.edge):
                yield prefix, node.edge[k - 1] if k else above, node.top + k, node.sizes[k], node.least, node.n, False


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """Each conversation's prefix digests and text sizes, from rows sorted by conversation."""
    now, path, sizes = None, [ROOT], [0]
    for batch in batches:
        for conv_id, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != now:
                if now is not None:
                    yield now, path, sizes
                now, path, sizes = conv_id, [ROOT], [0]
            if digest is not None:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                sizes.append(size)
    if now is not None:
        yield now, path, sizes


def _partial_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert conversations batch by batch; hand on where each ends, and a trie's nodes once it is full."""
    schema = pa.schema([("prefix", pa.binary()), ("parent", pa.binary()), *[(name, pa.int64()) for name in ("depth", "size", "conv_id", "n_convs")], ("ends", pa.bool_())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def expanded(trie: _Trie) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in trie.rows():
            rows.append(row)
            if len(rows) == BATCH:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    trie, ends = _Trie(), []
    for conv_id, path, sizes in _conversations(batches):
        trie.insert(path, sizes, conv_id)
        ends.append((path[-1], None, len(path) - 1, 0, conv_id, 1, True))
        if len(ends) == BATCH:
            yield packed(ends)
            ends = []
        if trie.size >= FULL:
            yield from expanded(trie)
            trie = _Trie()
    if ends:
        yield packed(ends)
    if trie.root.n or trie.root.children:
        yield from expanded(trie)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each prefix, as numbers joined by commas.

    The digest depends on their order, so one task reads all ids of a prefix, sorted by
    Spark; it keeps none of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for prefix, conv_id in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
                if prefix != now:
                    if now is not None:
                        done.append((now, running.hexdigest()))
                    now, running = prefix, hashlib.sha256(str(conv_id).encode())
                else:
                    running.update(f",{conv_id}".encode())
            yield _digest_rows(done)
        if now is not None:
            yield _digest_rows([(now, running.hexdigest())])

    ordered = ends.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return ordered.mapInArrow(digest, "prefix binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch({
        "prefix": pa.array([row[0] for row in rows], pa.binary()), "ends_sha256": pa.array([row[1] for row in rows], pa.string()),
    })


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up savings and leaves below each node.

    All nodes with one ``conv_id`` form a path down the tree, as the smallest conversation of an
    opening is also that of one of its continuations. Sums over whole paths are passed up by doubling
    steps, so their number is the logarithm of the tree's height in paths. Within a path they
    are running sums.
    """
    paths = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.min("depth").alias("top"), F.max("depth").alias("last"), F.min_by("parent_conv_id", "depth").alias("up"),
    )
    forks = paths.filter("up is not null").select(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("last"), F.lit(True).alias("forked")).distinct()
    paths = stored(paths.join(forks, ["conv_id", "last"], "left").select(
        "conv_id", "top", "up", "saved", F.when(F.col("forked"), 0).otherwise(1).alias("leaves"),
    ), "paths")
    totals = _passed_up(paths.select("conv_id", "up", "saved", "leaves"))
    attached = (
        paths.filter("up is not null").select("conv_id", "up", "top").join(totals, "conv_id")
        .groupBy(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("depth"))
        .agg(F.count(F.lit(1)).alias("forks"), F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
    )
    path = Window.partitionBy("conv_id")
    below = path.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    deepest = F.col("depth") == F.max("depth").over(path)
    forks, more_saved, more_leaves = (F.coalesce(name, F.lit(0)) for name in ("forks", "more_saved", "more_leaves"))
    return (
        nodes.join(attached, ["conv_id", "depth"], "left")
        .withColumn("n_children", forks + F.when(deepest, 0).otherwise(1))
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.sum(more_leaves + F.when(F.col("n_children") == 0, 1).otherwise(0)).over(below).alias("n_leaves"),
            F.sum(F.col("saved") + more_saved).over(below).alias("saved_tokens"), "ends_sha256",
        )
    )


def _passed_up(totals: DataFrame) -> DataFrame:
    """Each path's sums including all paths below it.

    After k rounds a path's sums reach 2^k - 1 steps down, and ``up`` lies 2^k steps above it.
    """
    while not totals.filter("up is not null").isEmpty():
        given = totals.filter("up is not null").groupBy(F.col("up").alias("conv_id")).agg(F.sum("saved").alias("s"), F.sum("leaves").alias("l"))
        further = totals.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        totals = stored(
            totals.join(given, "conv_id", "left").join(further, "up", "left").select(
                "conv_id", F.col("next").alias("up"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
                (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            ), "paths")
    return totals.select("conv_id", "saved", "leaves")
