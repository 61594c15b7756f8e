"""Removes long byte strings that occur more than once in a corpus, by sorting
suffixes.

Two strings of 200 bytes are equal if the suffixes that start with them stand
side by side in suffix order and share 200 bytes.  Only suffixes near a gram
that occurs twice can do so, and of stretches that are repeated as a whole one
copy is enough, so few suffixes are left to sort.  They are merge-sorted in
the tasks that hold their gram.  A comparison finds the common extension of
two suffixes by binary search over prefix hashes, in eight steps instead of
200; equal neighbours are compared byte by byte at the end.

A gram in very many different surroundings, as at the edge of a passage that a
large share of texts hold, would fill the memory of its task.  The windows
around such grams are counted by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.llm.hashing import BYTE_VALUES, PART_BYTES, Part, Prefixes, mix, parts
from claimsmith.llm.repeats import Unit, attach_texts, find_runs, finish, identify, judge_runs, list_rows

#: Stretches around one gram that a task sorts; more are counted by hash.
SORTED_TOGETHER = 1000
_OTHER_VALUES = mix(BYTE_VALUES + np.uint64(1))


class ByteUnit(Unit):
    gram = 50

    def __init__(self, length: int):
        self.length = length
        self.gram = min(self.gram, length)

    def read(self, part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return BYTE_VALUES[part.data[:-8]], part.starts, part.ends

    def digest(self, text: bytes, keep: np.ndarray) -> str:
        return hashlib.sha256(text if keep.all() else np.frombuffer(text, np.uint8)[keep].tobytes()).hexdigest()


class Suffixes:
    """Suffixes of a byte string, compared in their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.prefixes = Prefixes(BYTE_VALUES[data])

    def _agree(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        sums, down = self.prefixes.sums, self.prefixes.down
        return (sums[a + size] - sums[a]) * down[a] == (sums[b + size] - sums[b]) * down[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = self._agree(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix at ``a`` sorts before, with or after ``b``."""
        common = self.common(a, b)
        end = np.minimum(common, self.length - 1)
        return np.where(common == self.length, 0, np.sign(self.data[a + end].astype(np.int16) - self.data[b + end]))

    def sort(self, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge-sorts the suffixes at ``at`` within each of their groups;
        ``groups`` ascends.  All pairs of runs of a pass are merged at once:
        a suffix moves by the number of others that belong before it."""
        at = at.copy()
        first = np.searchsorted(groups, groups, "left")
        end = np.searchsorted(groups, groups, "right")
        largest, width = int((end - first).max(initial=0)), 1
        while width < largest:
            place = np.flatnonzero(end - first > width)
            own = place - first[place]
            run = own // width
            low = first[place] + (run ^ 1) * width
            high = np.minimum(low + width, end[place])
            there = low < high
            place, own, run, low, high = (x[there] for x in (place, own, run, low, high))
            base = low.copy()
            live = np.arange(len(place))
            while len(live):
                middle = (low[live] + high[live]) // 2
                order = self.order(at[middle], at[place[live]])
                before = (order < 0) | ((order == 0) & (run[live] % 2 == 1))
                low[live] = np.where(before, middle + 1, low[live])
                high[live] = np.where(before, high[live], middle)
                live = live[low[live] < high[live]]
            to = first[place] + (run // 2) * 2 * width + own - run * width + (low - base)
            at[to] = at[place]
            width *= 2
        return at

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which suffixes share all their bytes: hashes first, then the bytes."""
        same = self._agree(a, b, self.length)
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,)) if len(self.data) > 7 else None
        left = np.flatnonzero(same)
        steps = [*range(0, self.length - 7, 8), self.length - 8] if self.length >= 8 else []
        for step in steps:
            same[left] &= eight[a[left] + step] == eight[b[left] + step]
        for step in range(self.length if self.length < 8 else 0):
            same[left] &= self.data[a[left] + step] == self.data[b[left] + step]
        return same


def stretches(held: DataFrame, unit: Unit) -> DataFrame:
    """The bytes of all windows of each probe."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, probes = list_rows(batch["probes"])
            uid, uid2 = batch["uid"].to_numpy(), batch["uid2"].to_numpy()
            for part in parts(batch["text"]):
                own = slice(at[part.first], at[part.first + len(part)])
                owner = np.repeat(np.arange(len(part)), np.diff(at[part.first : part.first + len(part) + 1]))
                begin = part.starts[owner] + probes["first"][own]
                end = part.starts[owner] + probes["last"][own] + unit.length
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(probes[c][own]) for c in ("key", "first", "lead", "sure")), pa.array(uid[owner + part.first]), pa.array(uid2[owner + part.first]),
                        pa.array([part.data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                    ],
                    ["key", "first", "lead", "sure", "uid", "uid2", "bytes"],
                )

    schema = "key long, first int, lead int, sure boolean, uid long, uid2 int, bytes binary"
    return held.where("text is not null").select("uid", "uid2", "text", "probes").mapInArrow(cut, schema)


def _compare(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of repeated windows in the open stretches of whole groups."""
    column = lambda name: table[name].to_numpy()
    joined = table["bytes"].combine_chunks().cast(pa.large_binary())
    joined = joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal windows hold the shared gram at the same distance.
    _, group = np.unique(column("key"), return_inverse=True)
    group = group[row] * np.int64(length + 1) + column("lead")[row] - step
    by = np.argsort(group, kind="stable")
    group, at = group[by], (offsets[row] + step)[by]
    suffixes = Suffixes(data, length)
    place = np.argsort(offsets[row] + step)  # ascends already; kept for lookups by position
    at = suffixes.sort(at, group)
    twin = np.flatnonzero(group[1:] == group[:-1])
    twin = twin[suffixes.equal(at[twin], at[twin + 1])]
    repeated = np.zeros(len(row), bool)
    found = np.unique(np.concatenate((at[twin], at[twin + 1])))
    repeated[place[np.searchsorted(offsets[row] + step, found)]] = True
    repeated &= ~column("sure").astype(bool)[row]
    head = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & (step > 0)))
    tail = np.flatnonzero(repeated & ~(np.append(repeated[1:], False) & (np.append(step[1:], 0) > 0)))
    start = column("first")[row[head]] + step[head]
    end = column("first")[row[tail]] + step[tail] + length
    return pa.RecordBatch.from_arrays(
        [pa.array(column("uid")[row[head]]), pa.array(column("uid2")[row[head]]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
        ["uid", "uid2", "start", "end"],
    )


def sort_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """Finds the repeated windows among stretches that share a gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(t.nbytes for t in waiting) < PART_BYTES:
                continue
            table = pa.concat_tables(waiting)
            keys = table["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1], "left"))  # the last group may go on
            at = 0
            while at < whole:
                to = min(whole, at + max(1, int(PART_BYTES * len(table) / max(1, table.nbytes))))
                to = int(np.searchsorted(keys, keys[to - 1], "right"))
                yield _compare(table.slice(at, to - at), length)
                at = to
            waiting = [table.slice(whole)]
        if waiting and sum(len(t) for t in waiting):
            table = pa.concat_tables(waiting)
            keys, at = table["key"].to_numpy(), 0
            while at < len(table):
                to = min(len(table), at + max(1, int(PART_BYTES * len(table) / max(1, table.nbytes))))
                to = int(np.searchsorted(keys, keys[to - 1], "right"))
                yield _compare(table.slice(at, to - at), length)
                at = to

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, "uid long, uid2 int, start int, end int")


def count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Finds the repeated windows among stretches by two hashes of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            at = 0
            while at < len(batch):
                done = int(ends[at] - sizes[at])
                to = max(at + 1, int(np.searchsorted(ends, done + PART_BYTES, "right")))
                data = np.frombuffer(b"".join(batch["bytes"].slice(at, to - at).to_pylist()), np.uint8)
                counts = sizes[at:to] - length + 1
                row = np.repeat(np.arange(at, to), counts)
                step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = (ends - sizes)[row] - done + step
                one, two = (Prefixes(values[data]).run(begin, begin + length).view(np.int64) for values in (BYTE_VALUES, _OTHER_VALUES))
                of = lambda name: batch[name].to_numpy(zero_copy_only=False)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (one, two, ~of("sure").astype(bool), of("uid"), of("uid2"), (of("first") + step).astype(np.int32))],
                    ["one", "two", "open", "uid", "uid2", "start"],
                )
                at = to

    windows = pieces.mapInArrow(run, "one long, two long, open boolean, uid long, uid2 int, start int")
    twice = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    return windows.where("open").join(twice, ["one", "two"], "left_semi").select("uid", "uid2", "start", (F.col("start") + length).alias("end"))


def find_repeated(held: DataFrame, unit: Unit) -> DataFrame:
    """The repeated windows of all probes."""
    keys = held.where("text is not null").select(F.explode("probes.key").alias("key"))
    common = materialize(keys.groupBy("key").count().where(F.col("count") > SORTED_TOGETHER).select("key"))
    pieces = stretches(held, unit)
    if common.isEmpty():
        return sort_suffixes(pieces, unit.length)
    # At most one key for each SORTED_TOGETHER stretches, so a broadcast is small.
    pieces = materialize(pieces.join(F.broadcast(common.withColumn("common", F.lit(True))), "key", "left"))
    rare = pieces.where("common is null").drop("common")
    return sort_suffixes(rare, unit.length).union(count_windows(pieces.where("common"), unit.length))


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each text without the bytes that lie in a repeated string.

    A UTF-8 byte goes if any ``length`` consecutive bytes around it start
    anywhere else too, in the same text or another, overlapping or not;
    strings are judged on the input and never cross texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` (of the bytes that are left) for each row of ``docs``.
    A null text counts as empty.  Repeated rows count as repeated text.  Other
    columns are ignored; an empty table gives an empty result.
    """
    unit = ByteUnit(length)
    rows = identify(docs)
    scanned = find_runs(rows, unit)
    judged = judge_runs(scanned, unit)
    held = attach_texts(rows, judged, unit)
    return finish(scanned, held, find_repeated(held, unit), unit).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.col("digest").alias("kept_sha256")
    )
