"""Word positions and hashes of many texts at once, on Arrow's own buffers.

A task sees its texts as one run of UTF-8 bytes. Word starts, word hashes and
word n-grams of the whole run come from a few NumPy passes over those bytes, with
no Python object per word. Texts are never cut: a chunk always holds whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: ASCII white space, and everything in ASCII that is neither a letter nor a digit.
WHITE_SPACE = byte_class(b" \t\n\v\f\r")
NOT_WORD = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of a chunk of texts, in order.

    ``first[k]:first[k + 1]`` are the words of text ``k``; ``start`` and ``end``
    are byte positions in ``data``, and ``offset[k]`` is where text ``k`` begins.
    """

    rows: slice
    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def chunks_of_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """Lower-case A-Z, cut at the separators and hash each word. Null texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    everything = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield _words(slice(at, to), everything[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], separators)
        at = to


def _words(rows: slice, raw: np.ndarray, offset: np.ndarray, separators: np.ndarray) -> Words:
    data = _LOWER[raw]
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)  # is there a word boundary before this byte?
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        cuts = offset[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        glued = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # two texts that meet without a separator
    else:
        edge[0], glued = False, np.zeros(0, np.int64)
    marks = np.flatnonzero(edge)
    if len(glued):
        marks = np.sort(np.concatenate([marks, glued, glued]))
    start, end = marks[::2], marks[1::2]
    up, down = _powers(max(CHUNK_BYTES, 1 << int(max(len(data), 1) - 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    value = (total[end] - total[start]) * down[start]
    return Words(rows, raw, offset, start, end, mixed(value), np.searchsorted(start, offset))


def _factors(n: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, 2 * k + 3, 1 << 64) for k in range(n)], np.uint64)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n consecutive words of each text; a text with fewer words has one n-gram of them all.

    Returns the hashes and, as ``first`` for words, where each text's begin.
    """
    h, first = words.hash, words.first
    counts = np.diff(first)
    size = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(size)])
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    whole = np.zeros(len(h), np.uint64)
    factors = _factors(n)
    for k in range(n):
        whole += padded[k : k + len(h)] * factors[k]
    take = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], size)
    out = whole[take] if len(h) else np.zeros(0, np.uint64)
    for k in np.flatnonzero((counts > 0) & (counts < n)):
        out[begins[k]] = (h[first[k] : first[k + 1]] * factors[: counts[k]]).sum(dtype=np.uint64) + np.uint64(counts[k])
    return mixed(out), begins
