"""Prefix nodes beside a plain count of all openings. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from orderflow.llm import conversation_trie
from orderflow.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string, size string, prefix string"


def _plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [other for other in members if other[: len(path)] == path]
        forked = {other[:-1] for other in members if other}
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        rows.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(other) == len(path) + 1 for other in below), sum(other not in forked for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda row: row[:2])


def _nodes(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(4)
    return sorted((tuple(row) for row in prefix_nodes(table).collect()), key=lambda row: row[:2])


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(8)
    out = {k: [("user" if d % 2 else "bot", rng.choice(["hi", "é?", "", "more words"])) for d in range(rng.randint(0, 9))] for k in range(-5, 140)}
    same = [("user", f"step {d}") for d in range(40)]
    out |= {k: same for k in range(200, 260)}
    return out | {k: [*same[: k - 300], ("user", "leaves here")] for k in range(300, 341)}


def _rows(conversations: dict) -> list[tuple]:
    rows = [(c, d, *turn) for c, turns in conversations.items() for d, turn in enumerate(turns)]
    return rows + [(c, None, None, None) for c in conversations]


def test_equals_a_plain_count_of_all_openings(spark, conversations):
    assert _nodes(spark, _rows(conversations)) == _plain_nodes(conversations)


def test_full_tries_are_handed_on(conversations, monkeypatch):
    def rows(full):
        monkeypatch.setattr(conversation_trie, "FULL", full)
        paths = []
        for conv_id, turns in sorted(conversations.items()):
            paths.append((conv_id, None, 0))
            paths += [(conv_id, hashlib.md5(repr(turn).encode()).digest(), 1) for turn in turns]
        batch = pa.record_batch([list(column) for column in zip(*paths)], names=["conv_id", "digest", "size"])
        counts: dict = {}
        for out in conversation_trie._partial_tries(iter([batch.slice(0, 100), batch.slice(100)])):
            for row in out.to_pylist():
                key = row["prefix"], row["depth"], row["ends"] and row["conv_id"]
                counts[key] = counts.get(key, 0) + row["n_convs"]
        return counts

    assert rows(7) == rows(10**6)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (2, None, None, None),
        (None, 1, "user", "x"), (3, 2, "b", "2"), (3, None, "a", "1"),
    ]
    expected = {1: [("", "a"), ("user", ""), ("user", "")], 2: [], 3: [("a", "1"), ("b", "2")]}
    assert _nodes(spark, rows) == _plain_nodes(expected)


def test_no_conversations_give_no_nodes(spark):
    assert _nodes(spark, []) == []
