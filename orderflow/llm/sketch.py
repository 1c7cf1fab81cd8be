"""Fixed-size counts of 64-bit hashes over a whole table.

The table has ``SLOTS`` counters whatever the input's size, so it is safe to
broadcast. Each task counts its own rows; the counters are then added up in
blocks, so that no task or driver ever holds more than one set of them per
reducer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOTS = 1 << 20
BLOCK = 1 << 12
SCHEMA = "block int, counts binary"


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 20)).astype(np.int64)


class Counter:
    """Counts hashes within one task, buffering them to count many at a time."""

    def __init__(self) -> None:
        self.counts = np.zeros(SLOTS, np.uint32)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, hashes: np.ndarray) -> None:
        self.waiting.append(slot_of(hashes))
        self.size += len(hashes)
        if self.size > SLOTS:
            self._flush()

    def _flush(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=SLOTS).astype(np.uint32)
        self.waiting, self.size = [], 0

    def blocks(self) -> tuple[pa.Array, pa.Array]:
        self._flush()
        parts = self.counts.reshape(-1, BLOCK)
        used = np.flatnonzero(parts.any(axis=1))
        return pa.array(used, pa.int32()), pa.array([parts[k].tobytes() for k in used], pa.binary())


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            part = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
            total[block] = total[block] + part if block in total else part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
        ["block", "counts"],
    )


def total_counts(blocks: DataFrame) -> np.ndarray:
    """Add up the blocks of all tasks; returns ``SLOTS`` counters."""
    out = np.zeros((SLOTS // BLOCK, BLOCK), np.uint64)
    for row in blocks.select("block", "counts").repartition("block").mapInArrow(_summed, SCHEMA).collect():
        out[row.block] += np.frombuffer(row.counts, np.uint64)
    return out.reshape(-1)


def counts_of(df: DataFrame, column: str) -> np.ndarray:
    """Count the 64-bit hashes in a column of a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            counter.add(batch[0].to_numpy(zero_copy_only=False).view(np.uint64))
        yield pa.RecordBatch.from_arrays(list(counter.blocks()), ["block", "counts"])

    return total_counts(df.select(column).mapInArrow(count, SCHEMA))
