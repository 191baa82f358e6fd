"""Token ids of whitespace-delimited words, each distinct word encoded once per Python worker.

Serves tokenizers that never join characters across ASCII white space, as BPE
vocabularies with word ends do.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

#: Letters and marks for which the split below agrees with the tokenizer's own;
#: words with other characters go through the whole tokenizer.
PLAIN = regex.compile(r"[!-~¡-ſΑ-Ωα-ωА-я]+")
#: Words that a worker keeps before it starts afresh.
MOST_WORDS = 700_000
#: Parts of words that a worker keeps; they recur in many words, so they outlast these.
MOST_PIECES = 500_000


def appended(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``values`` with ``more`` after its first ``used``, in a larger array where it has no room left."""
    while used + len(more) > len(values):
        values = np.concatenate([values, np.empty_like(values)])
    values[used:used + len(more)] = more
    return values


class PieceTable(dict):
    """Maps the parts that words are split into to rows; ``first`` and ``count`` locate a row's ids in ``flat``."""

    def __init__(self, encoder: Tokenizer, ends: np.ndarray):
        super().__init__()
        self.encoder, self.ends = encoder, ends
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[str] = []
        self.flat, self.used = np.empty(1 << 16, np.uint32), 0
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = row = len(self)
        return row

    def rows(self, pieces: list[str]) -> np.ndarray:
        """The rows of ``pieces``; new ones are encoded together, a thousand at a time."""
        if len(self) > MOST_PIECES:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        for at in range(0, len(self.new), 1000):
            part = self.new[at:at + 1000]
            ids = np.array(self.encoder.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            stops = np.flatnonzero(self.ends[ids]) + 1  # pieces end with a token that ends a word
            count, row = np.diff(stops, prepend=0), len(self) - len(self.new) + at
            self.flat = appended(self.flat, self.used, ids)
            self.first = appended(self.first, row, self.used + stops - count)
            self.count = appended(self.count, row, count)
            self.used += len(ids)
        self.new = []
        return rows


class WordTable(dict):
    """Maps a word (bytes) to its row.

    ``first[row]`` and ``count[row]`` locate its ids in ``flat``; ``code[row]``
    is a hash of its bytes, the same in every worker.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        spec["truncation"] = spec["padding"] = None
        self.whole = Tokenizer.from_str(json.dumps(spec))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        spec["normalizer"] = None
        spec["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, spec["pre_tokenizer"]["pretokenizers"][1]]}
        encoder = Tokenizer.from_str(json.dumps(spec))
        names = self.whole.get_vocab(with_added_tokens=True)
        self.token = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.token[i] = name.encode()
        self.pieces = PieceTable(encoder, np.array([t.endswith(b"</w>") for t in self.token]))
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[bytes] = []
        self.flat = np.empty(1 << 16, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int64)
        self.code = np.zeros(1 << 16, np.uint64)
        self.words: list[bytes] = []
        self.used = 0

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row

    def rows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of ``texts`` in order, and the number of words of each text."""
        if len(self) > MOST_WORDS:
            self.clear()
        words = [t.split() for t in texts]
        n = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, int(n.sum()))
        self._encode_new()
        return rows, n

    def _encode_new(self) -> None:
        """Give the words met since the last call their ids, all in a few calls of the tokenizer."""
        if not self.new:
            return
        start, texts = len(self) - len(self.new), [w.decode("utf-8", "replace") for w in self.new]
        while len(self) > len(self.first):
            self.first, self.count, self.code = (np.concatenate([a, np.zeros_like(a)])
                                                 for a in (self.first, self.count, self.code))
        self.code[start:len(self)] = list(map(zlib.crc32, self.new))
        self.words += self.new
        self.new = []
        plain = np.array([PLAIN.fullmatch(t) is not None and "<|" not in t for t in texts])
        if plain.any():
            joined = self.whole.normalizer.normalize_str(" ".join([t for t, ok in zip(texts, plain.tolist()) if ok]))
            pieces, n_pieces = [], []
            for word in joined.split(" "):
                if word.isalpha():
                    pieces.append(word)
                    n_pieces.append(1)
                elif word[:-1].isalpha():  # letters and one other character
                    pieces += word[:-1], word[-1]
                    n_pieces.append(2)
                else:
                    found = self.split.findall(word)
                    pieces += found
                    n_pieces.append(len(found))
            rows = self.pieces.rows(pieces)
            after = np.concatenate([[0], np.cumsum(self.pieces.count[rows])])[np.cumsum(n_pieces)]
            self._keep(start + np.flatnonzero(plain), np.diff(after, prepend=0), take_runs(self.pieces.flat, self.pieces.first[rows], self.pieces.count[rows]))
        if not plain.all():
            odd = [e.ids for e in self.whole.encode_batch([t for t, ok in zip(texts, plain.tolist()) if not ok], add_special_tokens=False)]
            self._keep(start + np.flatnonzero(~plain), np.array(list(map(len, odd))), np.array(list(chain.from_iterable(odd)), np.uint32))

    def _keep(self, rows: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        """Store the ``ids`` of the words in ``rows``, one after the other."""
        self.flat = appended(self.flat, self.used, ids)
        self.count[rows] = count
        self.first[rows] = self.used + np.cumsum(count) - count
        self.used += len(ids)

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words in ``rows``, one after the other."""
        return take_runs(self.flat, self.first[rows], self.count[rows])


def take_runs(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``values[first[0]:first[0]+count[0]]``, then the next run, joined."""
    at = np.repeat(first - (np.cumsum(count) - count), count)
    return values[at + np.arange(len(at))]


@functools.lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """The worker's table for the tokenizer file at ``path``."""
    return WordTable(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
