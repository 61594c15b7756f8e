"""Hashes of words and of runs of words or bytes, computed for whole Arrow
batches at a time with numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tab, line feed, vertical tab, form feed, carriage return and space part words.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << (8 * i)) - 1 for i in range(9)], np.uint64)
_LONG_WORD = 512

#: Text bytes that are hashed in one go; numpy needs about 100 bytes for each.
PART_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    return h


#: A random-looking value for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Part:
    """Consecutive texts of a column, as one run of bytes.

    ``first`` is the row of the first text, ``ends`` holds where each text
    ends in ``data``, which has eight spare bytes behind the last text.
    """

    def __init__(self, first: int, data: np.ndarray, ends: np.ndarray):
        self.first, self.data, self.ends = first, data, ends
        self.starts = np.concatenate(([0], ends[:-1]))

    def __len__(self) -> int:
        return len(self.ends)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def parts(column: pa.Array, limit: int = PART_BYTES) -> Iterator[Part]:
    """Cuts a text column (null counts as empty) into parts of about
    ``limit`` bytes; a text that is longer is a part of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        own = np.zeros(offsets[to] - offsets[at] + 8, np.uint8)
        own[:-8] = data[offsets[at] : offsets[to]]
        yield Part(at, own, offsets[at + 1 : to + 1] - offsets[at])
        at = to


class Words:
    """The words of a part: where they start and end in its bytes, a 64-bit
    hash of each, and how many words lie before each text's end."""

    def __init__(self, part: Part, lower: bool = False):
        data = part.data[:-8]
        space = np.ones(len(data) + 1, bool)
        space[:-1] = _IS_SPACE[data]
        first = ~space[:-1]
        first[1:] &= space[:-2]
        last = ~space[:-1] & space[1:]
        inner = part.ends[(part.ends > 0) & (part.ends < len(data))]
        first[inner] = ~space[inner]
        last[inner - 1] = ~space[inner - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text_ends = np.searchsorted(self.starts, part.ends, "left")
        self.text_starts = np.concatenate(([0], self.text_ends[:-1])).astype(np.int64)
        source = part.data
        if lower:
            source = source.copy()
            source[(source >= 65) & (source <= 90)] += 32
        self.hashes = _hash_strings(source, self.starts, self.ends - self.starts)


def _hash_strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reads each string in steps of eight bytes; the few very long ones are
    hashed one by one."""
    out = mix(lengths.astype(np.uint64) + np.uint64(_BASE))
    eight = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    live = np.flatnonzero(lengths <= _LONG_WORD)
    done = 0
    while len(live):
        left = lengths[live] - done
        out[live] = mix(out[live] ^ (eight[starts[live] + done] & _LOW_BYTES[np.minimum(left, 8)]))
        live = live[left > 8]
        done += 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        own = data[starts[i] : starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little")
    return out


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, made once
    for the longest input so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                values = np.full(size, factor, np.uint64)
                values[0] = 1
                setattr(cls, name, np.multiply.accumulate(values))
        return cls.up, cls.down


class Prefixes:
    """Polynomial prefix hashes: the hash of any run of units in one step."""

    def __init__(self, units: np.ndarray):
        self.up, self.down = _Powers.upto(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[: len(units)], out=self.sums[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the units from ``start`` up to ``end``, ends exclusive."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` units."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


class WindowRuns:
    """Runs of consecutive windows that share their least gram.

    A window is ``length`` consecutive units of one text, a gram ``gram`` of
    them.  Of the grams in a window, the one with the least hash (the first
    of equal ones) is the same wherever the window occurs, and neighbouring
    windows mostly share it.  So a run stands for all its windows: equal
    windows always lie in runs with equal ``keys``, at the same distance from
    the gram at ``grams``.  Run i starts its windows at ``firsts[i]`` to
    ``lasts[i]``; ``owners[i]`` is its text.
    """

    def __init__(self, units: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, gram: int):
        self.prefixes, self.length = Prefixes(units), length
        hashes = self.prefixes.runs(gram)
        position = np.uint64((1 << max(1, len(units).bit_length())) - 1)
        least = (hashes & ~position) | np.arange(len(hashes), dtype=np.uint64)
        width, step = length - gram + 1, 1
        while step < width:
            shift = min(step, width - step)
            least = np.minimum(least[:-shift], least[shift:]) if len(least) > shift else least[:0]
            step += shift
        counts = np.maximum(ends - starts - length + 1, 0)
        before = np.cumsum(counts) - counts
        window = np.arange(counts.sum()) + np.repeat(starts - before, counts)
        owner = np.repeat(np.arange(len(starts)), counts)
        at = (least[window] & position).astype(np.int64)
        new = np.ones(len(window), bool)
        new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(window))[: len(head)] - 1
        self.firsts, self.lasts, self.grams, self.owners = window[head], window[tail], at[head], owner[head]
        self.keys = hashes[self.grams]
        self.wholes = self.prefixes.run(self.firsts, self.lasts + length)
