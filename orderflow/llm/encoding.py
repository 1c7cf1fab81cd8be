"""Token ids of many texts, encoding each distinct word only once per worker.

Byte-level BPE never merges a non-space character with white space after it. So a text
can be cut before its white space and each piece encoded on its own, with the same ids
as the whole. Of a longer run of white space only the last character goes its own way;
the rest is one piece, which matters from three characters on, or two at a text's end.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A border where both sides encode on their own.
BORDER = re.compile(r"(?<=\S)(?=[ \n])")
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
_PLAIN = re.compile(r"[ \n]\S+")
MOST_WORDS = 1_200_000


class _Numbered(dict):
    """Numbers new keys in the order in which they are first asked for, and lists them in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        self.new.append(key)
        return n


class WordEncoder:
    """Encodes texts through a cache of pieces, which is emptied when it grows too large."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # A token such as an end mark, when written out, ends the text before it.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        # Tokens that begin with a space or a line break, as byte-level vocabularies spell these.
        self.spaced[[i for token, i in vocabulary.items() if token[0] in "\u0120\u010a"]] = True
        self._forget()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.pieces, self.known = _Numbered(), 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.used = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        if len(self.pieces) > MOST_WORDS:
            self._forget()
        number, parts, counts = self.pieces.__getitem__, [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if text:
                pieces = self._cut(text)
                counts[k] = len(pieces)
                parts.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        if not parts:
            return np.zeros(0, np.uint32), counts
        self._learn()
        at = np.concatenate(parts)
        begin = self.begin[at]
        size = self.begin[at + 1] - begin
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])

    def _cut(self, text: str) -> list[str]:
        # Most pieces begin with a space, which their key leaves out, or with a line break.
        # The key of any other piece, such as a text's first, is the piece after a space.
        if _LONG_GAP.search(text) or any(mark in text for mark in self.marks):
            return [p[1:] if _PLAIN.fullmatch(p) and p[0] == " " else " " + p for p in BORDER.split(text)]
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = " " + pieces[0]
        return pieces

    def _learn(self) -> None:
        if self.known == len(self.pieces):
            return
        new = [key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key for key in self.pieces.new]
        plain = np.fromiter((_PLAIN.fullmatch(p) is not None for p in new), bool, len(new))
        sizes = np.zeros(len(new), np.int64)
        # Plain words are encoded in long runs, in which each starts with its only token that begins so.
        words = [p for p, yes in zip(new, plain) if yes]
        runs = self._ids(["".join(words[k : k + 500]) for k in range(0, len(words), 500)])
        run = np.concatenate(runs) if runs else np.zeros(0, np.uint32)
        at = np.append(np.flatnonzero(self.spaced[run]), len(run))
        others = self._ids([p for p, yes in zip(new, plain) if not yes])
        sizes[plain] = np.diff(at)
        sizes[~plain] = [len(x) for x in others]
        flat = np.zeros(int(sizes.sum()), np.uint32)
        from_run = np.repeat(plain, sizes)
        flat[from_run] = run
        if others:
            flat[~from_run] = np.concatenate(others)
        self.ids = _room(self.ids, self.used + len(flat))
        self.begin = _room(self.begin, len(self.pieces) + 1)
        self.ids[self.used : self.used + len(flat)] = flat
        self.begin[self.known + 1 : len(self.pieces) + 1] = self.used + np.cumsum(sizes)
        self.used, self.known, self.pieces.new = self.used + len(flat), len(self.pieces), []


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file).

    Spark gives a task one core, so the tokenizer gets no threads unless the environment says so.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
