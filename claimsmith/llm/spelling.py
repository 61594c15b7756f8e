"""Finds the usual form of rare spellings.

Words that are one edit apart are found by making the edits of each word: all
its deletions, and replacements by later letters.  (An insertion is a deletion
seen from the other word.)  Made-up words are looked up in Bloom filters, one
for each word length, which every task holds.  Few pass that aren't words; what
passes is joined with the words themselves, which leaves true neighbours only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.llm.hashing import mix
from claimsmith.llm.terms import count_terms

# The letters a-z and U+00C0 to U+00FF; the latter take the bytes C3 80 to C3 BF.
WORD = rb"(?:[a-zA-Z]+|\xC3[\x80-\xBF])+"
_LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)

#: Bytes that the filters may take together.  Where the words outgrow that,
#: more that isn't a word passes and goes on to the join.
FILTER_BYTES = 32 << 20
_LANES, _BITS_A_WORD = 8, 16
_AT_ONCE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and letters (a row for each word) of the words of each length."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        step = max(1, _AT_ONCE // int(n))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            letters = np.frombuffer("".join([texts[i] for i in some]).encode("utf-32-le"), "<u4")
            yield some, letters.reshape(len(some), n).astype(np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and a second hash for its bits."""
    spread = mix(hashes.copy())
    return (spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), mix(spread)


def _bit(bits: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((bits >> np.uint64(6 * lane)) & np.uint64(63))


class Filters:
    """A Bloom filter for each word length.  A word sets one bit in each of the
    eight 64-bit lanes of one block, so a look-up reads one piece of memory."""

    def __init__(self, sizes: dict[int, int], limit: int = FILTER_BYTES):
        a_block = _LANES * 64 // _BITS_A_WORD
        most = max(1, limit // (8 * _LANES)) / max(1, sum(-(-n // a_block) for n in sizes.values()))
        self.first, self.blocks, at = {}, {}, 0
        for length, n in sorted(sizes.items()):
            self.first[length], self.blocks[length] = at, max(1, int(-(-n // a_block) * min(1.0, most)))
            at += self.blocks[length]
        self.lanes = np.zeros((_LANES, at), np.uint64)

    def rows_of(self, words: DataFrame) -> DataFrame:
        """The filters' blocks that aren't empty: ``block`` and its lanes."""
        first, blocks = self.first, self.blocks
        lanes = [f"lane{i}" for i in range(_LANES)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in _by_length(batch["term"]):
                    n = letters.shape[1]
                    block, bits = _places(letters @ _powers(n), blocks[n])
                    columns = [block.astype(np.int64) + first[n], *[_bit(bits, i).view(np.int64) for i in range(_LANES)]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", *lanes])

        set_bits = words.select("term").mapInArrow(run, ", ".join(f"{c} long" for c in ("block", *lanes)))
        return set_bits.groupBy("block").agg(*[F.bit_or(c).alias(c) for c in lanes])

    def fill(self, rows: pa.Table) -> None:
        at = rows["block"].to_numpy()
        for i in range(_LANES):
            self.lanes[i, at] = rows[f"lane{i}"].to_numpy().view(np.uint64)

    def find(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be words of this length."""
        if length not in self.blocks:
            return np.zeros(0, np.int64)
        block, bits = _places(hashes, self.blocks[length])
        block = block.astype(np.int64) + self.first[length]
        left = np.arange(len(hashes))
        for i in range(_LANES):
            left = left[self.lanes[i][block[left]] & _bit(bits[left], i) != 0]
        return left


def _possible_neighbours(words: DataFrame, filters: Filters) -> DataFrame:
    """``term``, ``n`` and ``other``: an edit that may be a word."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def edits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray | None]]:
        """Words, place and new letter (none: deleted) of edits that pass."""
        held, n = shared.value, letters.shape[1]
        powers = _powers(n)
        whole = letters @ powers
        before = np.zeros(len(letters), np.uint64)
        for i in range(n):
            own, after = letters[:, i], before + letters[:, i] * powers[i]
            # Of equal letters in a row, deleting any gives the same word.
            rows = np.arange(len(letters)) if i == 0 else np.flatnonzero(own != letters[:, i - 1])
            found = held.find(n - 1, before[rows] + (whole[rows] - after[rows]) * _UNBASE)
            yield rows[found], i, None
            for at in range(0, len(letters), step := max(1, _AT_ONCE // len(_LETTERS))):
                r, a = np.nonzero(own[at : at + step, None] < _LETTERS[None, :])
                r += at
                found = held.find(n, whole[r] + (_LETTERS[a] - own[r]) * powers[i])
                yield r[found], i, _LETTERS[a[found]]
            before = after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["term"].to_pylist()
            for rows, letters in _by_length(batch["term"]):
                for found, i, new in edits(letters):
                    if len(found):
                        own = rows[found]
                        letter = [""] * len(own) if new is None else map(chr, new.tolist())
                        other = [texts[r][:i] + c + texts[r][i + 1 :] for r, c in zip(own, letter)]
                        taken = batch.take(pa.array(own))
                        yield pa.RecordBatch.from_arrays([taken["term"], taken["n"], pa.array(other, pa.string())], names=["term", "n", "other"])

    # The edits take far longer than reading the words, so these are dealt out.
    return words.select("term", "n").repartition("term").mapInArrow(run, "term string, n long, other string")


def _follow(forms: DataFrame) -> DataFrame:
    """``term`` and the last word that its forms lead to.  Every round doubles
    the steps; a form is several times as common as its word, so they are few."""
    reached = forms.select("term", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("term").alias("root"), F.col("root").alias("further"))
        moved = materialize(reached.join(ahead, "root", "left"))
        reached = moved.select("term", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return reached


def group_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of ``docs`` (``text``; other columns are ignored), each with
    its usual form.

    Words are runs of a-z, A-Z and U+00C0 to U+00FF, A-Z lower-cased, with
    ``least_length`` letters and ``least_count`` occurrences or more.  Two are
    near if one letter inserted, deleted or replaced makes one the other.  The
    form of a word is its most frequent near word (of equally frequent ones the
    first in code-point order), if that occurs ``times`` as often or more.

    Returns ``word``, ``form`` (or null), ``root`` (where forms lead in the end,
    or the word), ``n``, ``n_near`` and the form's count ``form_n`` (or null).
    Null texts have no words, repeated rows count again, words of any length are
    kept, and an empty table gives an empty result.
    """
    counted = count_terms(docs, WORD).where((F.length("term") >= least_length) & (F.col("n") >= least_count))
    words = materialize(counted.select("term", "n"))
    sizes = {r.length: r["count"] for r in words.groupBy(F.length("term").alias("length")).count().toLocalIterator()}
    filters = Filters(sizes)
    filters.fill(filters.rows_of(words).toArrow())

    others = words.select(F.col("term").alias("other"), F.col("n").alias("other_n"))
    pairs = materialize(_possible_neighbours(words, filters).join(others, "other"))
    back = pairs.select(F.col("other").alias("term"), F.col("other_n").alias("n"), F.col("term").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = pairs.select("term", "n", "other", "other_n").unionByName(back).groupBy("term", "n").agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best")
    )
    usual = -F.col("best.less") >= times * F.col("n")
    near = materialize(near.select("term", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _follow(near.where("form IS NOT NULL"))
    return words.join(near, "term", "left").join(roots, "term", "left").select(
        F.col("term").alias("word"), "form", F.coalesce("root", "term").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
