"""Token ids of a corpus in compact, self-contained files.

A file is a Parquet table of shards. A shard holds whole documents, in doc_id order,
as one run of ids cut into blocks of ``BLOCK`` ids. Each block is coded on its own by
a range coder and has a checksum, so a damaged block spoils nothing else. The shard's
header lists how frequent each id is in it.

The coder mixes three predictions of the next id: the id that last followed the two
before it, the id that last followed the one before it, and the frequencies. How far
the first two are trusted depends on how often in a row they have just been right.
These predictions start afresh with each block. All blocks of a shard are coded side
by side, one NumPy step per position, so Python's cost per id is small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.encoding import word_encoder

BLOCK = 1024
SHARD_IDS = 1 << 22
TEXTS_AT_ONCE = 256
SHARDS = (
    "part int, shard int, n_ids bigint, header binary, doc_ids array<bigint>, lengths array<bigint>, "
    "checksums array<bigint>, blocks array<binary>"
)

_MODE_BITS, _ID_BITS = 10, 17
_U = np.uint64
#: The coder's range stays between these, so that its sums fit into 64 bits with a carry.
_LEAST, _MOST = _U(1 << 32), _U(1 << 56)
_RUNS = np.arange(64)
#: How much of the range an order gets after so many right predictions in a row.
_TRUST = {1: np.clip(360 * (_RUNS + 0.25) / (_RUNS + 1.5), 16, 480).astype(np.uint64),
          2: np.clip(500 * (_RUNS + 0.4) / (_RUNS + 1.2), 16, 480).astype(np.uint64)}


class _Context:
    """Per block: the id that last followed each context, and its right guesses in a row in the lowest bits."""

    def __init__(self, order: int, blocks: int) -> None:
        self.trust, self.bits = _TRUST[order], 7 + order
        self.table = np.zeros(blocks << self.bits, np.uint32)
        self.base = np.arange(blocks) << self.bits

    def look_up(self, context: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        slot = (context * np.uint32(2654435761)) >> np.uint32(32 - self.bits)
        self.at = self.base[:n] + slot
        entry = self.table[self.at]
        self.guess, self.run = entry >> np.uint32(6), entry & np.uint32(63)
        return self.guess, self.trust[self.run]

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        self.table[self.at] = (ids << np.uint32(6)) + np.minimum(self.run + np.uint32(1), np.uint32(63)) * right


class _Frequencies:
    """An order-0 model: each id of the shard has a part of ``1 << _ID_BITS`` slots."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray) -> None:
        self.ids, self.slots = ids, slots
        self.starts = np.concatenate([[0], np.cumsum(slots)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray) -> _Frequencies:
        counts = np.bincount(ids)
        used = np.flatnonzero(counts)
        total = 1 << _ID_BITS
        if len(used) > total // 2:
            raise ValueError(f"a shard has {len(used)} different ids; the format holds {total // 2}")
        slots = 1 + counts[used] * (total - len(used)) // counts.sum()
        slots[np.argmax(slots)] += total - slots.sum()
        return cls(used.astype(np.uint32), slots.astype(np.uint64))

    def header(self) -> bytes:
        return zlib.compress(np.concatenate([self.ids, self.slots.astype(np.uint32)]).astype("<u4").tobytes())

    @classmethod
    def read(cls, header: bytes) -> _Frequencies:
        both = np.frombuffer(zlib.decompress(header), "<u4").reshape(2, -1)
        return cls(both[0], both[1].astype(np.uint64))


def _modes(two: _Context, one: _Context, last: np.ndarray, before: np.ndarray, n: int):
    """Both guesses, and the parts of the range for the second-order and the first-order guess."""
    guess2, trust2 = two.look_up(last * np.uint32(40503) ^ before, n)
    guess1, trust1 = one.look_up(last, n)
    return guess2, guess1, trust2, trust1


def encode_blocks(ids: np.ndarray, frequencies: _Frequencies) -> list[bytes]:
    """Code a run of ids as blocks of ``BLOCK`` ids, the last one shorter."""
    blocks = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK)[:, :steps].T)
    tail = len(ids) - (blocks - 1) * BLOCK
    place = np.zeros(int(frequencies.ids[-1]) + 1, np.int64)
    place[frequencies.ids] = np.arange(len(frequencies.ids))
    one, two = _Context(1, blocks), _Context(2, blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, _MOST)
    digits = np.zeros((blocks, steps + 8), np.uint32)  # 24 bits each, and room for a carry
    filled = np.zeros(blocks, np.int64)
    last = before = np.zeros(blocks, np.uint32)
    whole = _U(1 << _ID_BITS)
    for t in range(steps):
        n = blocks if t < tail else blocks - 1  # only the last block can end early
        x = columns[t, :n]
        guess2, guess1, part2, part1 = _modes(two, one, last[:n], before[:n], n)
        hit2, hit1 = guess2 == x, guess1 == x
        hit = hit2 | hit1
        both = part2 + part1
        unit = width[:n] >> _U(_MODE_BITS)
        at = low[:n] + unit * np.where(hit, part2 * ~hit2, both)
        unit = (unit * np.where(hit2, part2, np.where(hit, part1, _U(1 << _MODE_BITS) - both))) >> _U(_ID_BITS)
        k = place[x]
        at += unit * (frequencies.starts[k] * ~hit)
        size = unit * np.where(hit, whole, frequencies.slots[k])
        full = np.flatnonzero(size < _LEAST)
        if len(full):
            out = at[full]
            digits[full, filled[full]] = out >> _U(32)
            filled[full] += 1
            at[full] = (out & _U(0xFFFFFFFF)) << _U(24)
            size[full] <<= _U(24)
        low[:n], width[:n] = at, size
        two.learn(x, hit2)
        one.learn(x, hit1)
        before, last = last, x
    return _payloads(digits, filled, low)


def _payloads(digits: np.ndarray, filled: np.ndarray, low: np.ndarray) -> list[bytes]:
    digits[np.arange(len(digits)), filled] = low >> _U(32)
    filled = filled + 1
    for k in range(digits.shape[1] - 1, 0, -1):
        digits[:, k - 1] += digits[:, k] >> 24
    body = np.ascontiguousarray((digits & 0xFFFFFF).astype(">u4")).view(np.uint8).reshape(*digits.shape, 4)[:, :, 1:]
    ends = low.astype(np.uint32).astype(">u4")
    return [body[k, : filled[k]].tobytes() + ends[k : k + 1].tobytes() for k in range(len(digits))]


def decode_blocks(payloads: list[bytes], total: int, frequencies: _Frequencies) -> np.ndarray:
    """The ids of a shard's blocks, ``total`` in all."""
    blocks, steps = len(payloads), min(BLOCK, total)
    tail = total - (blocks - 1) * BLOCK
    longest = max(map(len, payloads)) + 3
    raw = np.zeros((blocks, 7 + 3 * -(-longest // 3)), np.uint8)
    for k, payload in enumerate(payloads):
        raw[k, : len(payload)] = np.frombuffer(payload, np.uint8)
    code = np.zeros(blocks, np.uint64)
    for k in range(7):
        code = code << _U(8) | raw[:, k]
    triple = raw[:, 7:].reshape(blocks, -1, 3).astype(np.uint32)
    digits = triple[:, :, 0] << 16 | triple[:, :, 1] << 8 | triple[:, :, 2]
    owner = np.repeat(np.arange(len(frequencies.ids)), frequencies.slots.astype(np.int64))
    one, two = _Context(1, blocks), _Context(2, blocks)
    width, read = np.full(blocks, _MOST), np.zeros(blocks, np.int64)
    last = before = np.zeros(blocks, np.uint32)
    columns = np.zeros((steps, blocks), np.uint32)
    top_mode, top_slot, whole = _U((1 << _MODE_BITS) - 1), _U((1 << _ID_BITS) - 1), _U(1 << _ID_BITS)
    for t in range(steps):
        n = blocks if t < tail else blocks - 1
        guess2, guess1, part2, part1 = _modes(two, one, last[:n], before[:n], n)
        both = part2 + part1
        unit = width[:n] >> _U(_MODE_BITS)
        mode = np.minimum(code[:n] // unit, top_mode)
        hit2, hit = mode < part2, mode < both
        value = code[:n] - unit * np.where(hit, part2 * ~hit2, both)
        unit = (unit * np.where(hit2, part2, np.where(hit, part1, _U(1 << _MODE_BITS) - both))) >> _U(_ID_BITS)
        k = owner[np.minimum(value // unit, top_slot).view(np.int64)]
        x = np.where(hit2, guess2, np.where(hit, guess1, frequencies.ids[k]))
        value -= unit * (frequencies.starts[k] * ~hit)
        size = unit * np.where(hit, whole, frequencies.slots[k])
        more = np.flatnonzero(size < _LEAST)
        if len(more):
            value[more] = value[more] << _U(24) | digits[more, read[more]]
            read[more] += 1
            size[more] <<= _U(24)
        code[:n], width[:n] = value, size
        two.learn(x, guess2 == x)
        one.learn(x, guess1 == x)
        before, last = last, x
        columns[t, :n] = x
    out = np.zeros((blocks, BLOCK), np.uint32)
    out[:, :steps] = columns.T
    return out.reshape(-1)[:total]


def _shard(part: int, number: int, docs: list[tuple[list, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids = np.concatenate([d[2] for d in docs])
    frequencies = _Frequencies.of(ids)
    checksums = [zlib.crc32(ids[k : k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)]
    row = {
        "part": part, "shard": number, "n_ids": len(ids), "header": frequencies.header(),
        "doc_ids": [i for d in docs for i in d[0]], "lengths": np.concatenate([d[1] for d in docs]),
        "checksums": checksums, "blocks": encode_blocks(ids, frequencies),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _encoder(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        part, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(at, TEXTS_AT_ONCE)
                ids, lengths = encoder.encode(piece["text"].to_pylist())
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                waiting.append((piece["doc_id"].to_pylist(), lengths + 1, ids))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield _shard(part, number, waiting)
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield _shard(part, number, waiting)

    return run


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode whole texts and write them as token files, in ascending doc_id order.

    A null or empty text has only the end id. Rows with a null doc_id come first;
    repeated rows are all written. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoder(definition, end_id), SHARDS).write.parquet(path)


class DamagedBlock(ValueError):
    """A block whose ids do not have the checksum that was written with them."""


def shard_ids(shard: dict) -> np.ndarray:
    """Decode one shard and compare every block with its checksum."""
    ids = decode_blocks(shard["blocks"], shard["n_ids"], _Frequencies.read(shard["header"]))
    for k, checksum in enumerate(shard["checksums"]):
        if zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK].astype("<u4").tobytes()) != checksum:
            raise DamagedBlock(f"part {shard['part']}, shard {shard['shard']}, block {k}")
    return ids


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            shard = batch.slice(k, 1).to_pylist()[0]
            raw = shard_ids(shard).astype("<u4").tobytes()
            ends = np.cumsum(shard["lengths"])
            starts = ends - shard["lengths"]
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)]
            n = len(sums)
            columns = [pa.array([shard["part"]] * n, pa.int32()), pa.array([shard["shard"]] * n, pa.int32()),
                       pa.array(shard["doc_ids"], pa.int64()), pa.array(starts), pa.array(shard["lengths"], pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its first position in the corpus, its length and its ids' CRC-32."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One small row per shard gives where each begins: parts are summed first, so no task sees them all.
    sizes = shards.select("part", "shard", "n_ids")
    parts, at = [], 0
    for row in sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        parts.append((row.part, at))
        at += row.n
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    begins = spark.createDataFrame(parts, "part int, part_start bigint")
    begins = sizes.join(F.broadcast(begins), "part").select("part", "shard", (F.col("part_start") + inside).alias("shard_start"))
    docs = shards.mapInArrow(_digests, "part int, shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(begins, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )
