"""Encodes texts with a byte-pair tokenizer and decodes them again.

The tokenizer never merges across white space, so each stretch without any is
encoded once and remembered.  A very long stretch is encoded as a tree: pieces
are encoded side by side, then joined two by two.  A join encodes a window
around the cut anew and widens it until it agrees with both sides, which makes
the result the same as encoding the stretch in one go.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters without white space that are encoded in one go.
PIECE = 4096
_REMEMBERED = 250_000  # words; twice as many may be held

Token = tuple[int, int, int]  # start, end, id


class Codec:
    """A tokenizer whose splitting parts text at ASCII white space and whose
    decoder joins tokens with spaces, as one without a decoder does."""

    def __init__(self, definition: str, piece: int = PIECE):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError("a tokenizer with a decoder is not supported")
        self.piece = piece
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.older: dict[bytes, tuple[bytes, bytes]] = {}
        self.names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def _encode(self, texts: list[str], offsets: list[int]) -> list[list[Token]]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[(a + at, b + at, i) for (a, b), i in zip(e.offsets, e.ids, strict=True)] for e, at in zip(found, offsets, strict=True)]

    def encode_long(self, text: str) -> list[int]:
        """Ids of a text of any length."""
        cuts = [*range(0, len(text), self.piece), len(text)]
        level = self._encode([text[a:b] for a, b in zip(cuts, cuts[1:])], cuts[:-1])
        while len(level) > 1:
            pairs = range(0, len(level) - 1, 2)
            joined = [self._join(text, level[i], level[i + 1], *cuts[i : i + 3]) for i in pairs]
            level = joined + level[len(level) - len(level) % 2 :]
            cuts = cuts[::2] + ([cuts[-1]] if len(cuts) % 2 == 0 else [])
        return [t[2] for t in level[0]]

    def _join(self, text: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
        width = 64
        while True:
            a, b = max(start, cut - width), min(end, cut + width)
            window = self._encode([text[a:b]], [a])[0]
            before = (0, 0) if a == start else _meet(left, window, a, cut)
            after = (len(right), len(window)) if b == end else _meet(right, window, cut, b)
            if before and after and before[1] <= after[1]:
                return left[: before[0]] + window[before[1] : after[1]] + right[after[0] :]
            width *= 2

    def remember(self, words: set[bytes]) -> None:
        """Encodes the words that aren't known yet.  Words that haven't been
        asked for in a while are forgotten."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.known, self.older = {}, self.known
            new = list(words)
        fresh = []
        for word in new:
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                fresh.append(word.decode())
        short = [t for t in fresh if len(t) <= self.piece]
        for at in range(0, len(short), 256):
            self._keep_short(short[at : at + 256])
        for text in fresh:
            if len(text) > self.piece:
                self._keep(text, self.encode_long(text))

    def _keep_short(self, texts: list[str]) -> None:
        """Encodes words as one text with a line each, and takes it apart."""
        e = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in texts])
        parts = np.searchsorted(np.array([a for a, _ in e.offsets], np.int64), ends, "left").tolist()
        at, ids = 0, e.ids
        for text, to in zip(texts, parts, strict=True):
            self._keep(text, ids[at:to])
            at = to

    def _keep(self, text: str, ids: list[int]) -> None:
        self.known[text.encode()] = struct.pack(f"<{len(ids)}I", *ids), " ".join([self.names[i] for i in ids]).encode()

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit integers, and the decoded text."""
        words = text.split()
        at, ids, decoded = 0, [], []
        while at < len(words):  # a bounded number of words is remembered at once
            some = words[at : at + _REMEMBERED // 4]
            self.remember(set(some))
            found = [self.known[w] for w in some]
            ids += [f[0] for f in found]
            decoded += [f[1] for f in found if f[1]]
            at += len(some)
        return b"".join(ids), b" ".join(decoded)


def _meet(side: list[Token], window: list[Token], low: int, high: int) -> tuple[int, int] | None:
    """Where two encodings of overlapping text agree on two whole neighbouring
    tokens between ``low`` and ``high``: the places after the first of them.

    Every pair of neighbours then stands in one of the two encodings, which is
    what makes a sequence of tokens the encoding of its text.
    """
    places = {t: i for i, t in enumerate(side) if low <= t[0] and t[1] <= high}
    for j in range(len(window) - 1):
        one, two = window[j], window[j + 1]
        i = places.get(one)
        apart = one[1] <= two[0] and (j == 0 or window[j - 1][1] <= one[0]) and (j + 2 == len(window) or two[1] <= window[j + 2][0])
        if i is not None and apart and i + 1 < len(side) and side[i + 1] == two and two[1] <= high:
            return i + 1, j + 1
    return None


@functools.lru_cache(1)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _coded(docs: DataFrame, tokenizer: str, columns: str, result) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        codec = _codec(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                coded = [codec.encode((t.as_py() or "").encode()) for t in some["text"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *result(coded)], names=[c.split()[0] for c in columns.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, columns)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``ids`` of every whole text.

    ``tokenizer`` is the path of a definition file, read where this is called.
    A null text has no tokens; repeated rows give repeated results; other
    columns are ignored; an empty table gives an empty result.
    """

    def result(coded: list[tuple[bytes, bytes]]) -> list[pa.Array]:
        sizes = np.array([len(ids) // 4 for ids, _ in coded], np.int64)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        values = pa.array(np.frombuffer(b"".join(ids for ids, _ in coded), "<i4"))
        return [pa.array(sizes), pa.ListArray.from_arrays(offsets, values)]

    return _coded(docs, tokenizer, "doc_id long, n_tokens long, ids array<int>", result)


def digest_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every whole text, to
    compare encodings by; rows as in ``encode_texts``."""

    def result(coded: list[tuple[bytes, bytes]]) -> list[pa.Array]:
        digest = lambda i: pa.array([hashlib.sha256(c[i]).hexdigest() for c in coded], pa.string())
        return [pa.array([len(ids) // 4 for ids, _ in coded], pa.int64()), digest(0), digest(1)]

    return _coded(docs, tokenizer, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", result)
