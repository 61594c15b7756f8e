"""Passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive units (words or bytes) of one text.
Both operators that remove repeated passages work on runs of windows that
share their least gram (``hashing.WindowRuns``):

1. ``find_runs`` reads every text once and stores its runs.
2. ``judge_runs`` brings runs with the same gram together.  A run whose whole
   content occurs twice is repeated as one.  Of runs that share only the gram,
   one of each content is to be looked at window by window.
3. ``attach_texts`` settles each text whose runs are all judged and stores the
   others with their text; the operator looks at their windows in its own way.
4. ``finish`` removes what the windows add.

A run that occurs often within one Arrow batch is sent on once, so a passage
that a third of all texts hold reaches a task as a few rows of each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.llm.hashing import Part, WindowRuns, mix, parts

_RUN = pa.struct([("key", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("lead", pa.int32()), ("many", pa.bool_())])
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


class Unit:
    """What a window counts: how to read the units of a part's texts, and
    how to digest what is left of a text."""

    length: int
    gram: int

    def read(self, part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit hashes of the part, and where each text starts and ends in them."""
        raise NotImplementedError

    def digest(self, text: bytes, keep: np.ndarray) -> str:
        """SHA-256 of the kept units of one text."""
        raise NotImplementedError

    def runs(self, part: Part) -> tuple[WindowRuns, np.ndarray, np.ndarray]:
        units, starts, ends = self.read(part)
        return WindowRuns(units, starts, ends, self.length, self.gram), starts, ends


def lists(offsets: np.ndarray, fields: pa.StructType, columns: list[np.ndarray]) -> pa.ListArray:
    """A list column whose i-th list ends at ``offsets[i + 1]``."""
    kinds = [fields.field(i).type for i in range(fields.num_fields)]
    values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(t) for c, t in zip(columns, kinds, strict=True)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(values, fields=list(fields)))


def list_rows(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The offsets of a list column of structs, and its fields as arrays."""
    offsets = column.offsets.to_numpy()
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    names = [column.type.value_type.field(i).name for i in range(column.type.value_type.num_fields)]
    return offsets - offsets[0], {n: values.field(i).to_numpy(zero_copy_only=False) for i, n in enumerate(names)}


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in any of the spans."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


def n_spans(mask: np.ndarray) -> int:
    return int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum())


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with what tells a row's text from any other.
    Rows that agree in both columns share it, as they share their result."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("uid"), F.hash(text, "doc_id").alias("uid2")
    )


def find_runs(rows: DataFrame, unit: Unit) -> DataFrame:
    """One row per text: its size, digest and runs; stored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, digests = [], [], []
            for part in parts(batch["text"]):
                runs, starts, ends = unit.runs(part)
                found.append((runs.keys, runs.wholes, runs.firsts - starts[runs.owners], runs.lasts - starts[runs.owners], runs.grams - runs.firsts, runs.owners + part.first))
                sizes += (ends - starts).tolist()
                digests += [unit.digest(part.text(i), np.ones(n, bool)) for i, n in enumerate(ends - starts)]
            keys, wholes, firsts, lasts, leads, owners = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 6
            _, one, which, times = np.unique(mix(keys.astype(np.uint64)) ^ wholes.astype(np.uint64), return_index=True, return_inverse=True, return_counts=True)
            many = times[which] > 1
            sent = np.zeros(len(keys), bool)
            sent[one] = True
            here = ~sent
            ends_of = lambda mask: np.searchsorted(owners[mask], np.arange(len(sizes) + 1), "left")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["uid"], batch["uid2"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                    lists(ends_of(sent), _RUN, [c[sent] for c in (keys, wholes, firsts, lasts, leads, many)]),
                    lists(ends_of(here), _SPAN, [firsts[here], lasts[here] + unit.length]),
                ],
                ["doc_id", "uid", "uid2", "n_units", "digest", "runs", "spans"],
            )

    schema = (
        "doc_id long, uid long, uid2 int, n_units long, digest string, "
        "runs array<struct<key:long,whole:long,first:int,last:int,lead:int,many:boolean>>, spans array<struct<start:int,end:int>>"
    )
    return materialize(rows.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()))


def judge_runs(scanned: DataFrame, unit: Unit) -> DataFrame:
    """Per text with anything repeated: ``spans`` that surely are, and
    ``probes``, the runs whose windows are to be looked at one by one."""
    runs = scanned.select("row", F.inline("runs"))
    same = Window.partitionBy("key", "whole").orderBy("row", "first")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gram = Window.partitionBy("key")
    judged = (
        runs.withColumn("at", F.row_number().over(same))
        .withColumn("sure", F.count(F.lit(1)).over(every) > 1)
        .withColumn("kinds", F.min("whole").over(gram) != F.max("whole").over(gram))
        .select(
            "row",
            "key",
            "first",
            "last",
            "lead",
            (F.col("sure") | F.col("many")).alias("sure"),
            (F.col("kinds") & (F.col("at") == 1)).alias("probe"),
        )
        .where("sure or probe")
    )
    span = F.struct(F.col("first").alias("start"), (F.col("last") + unit.length).alias("end"))
    marks = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("sure"), span)).alias("sure"),
        F.collect_list(F.when(F.col("probe"), F.struct("key", "first", "last", "lead", "sure"))).alias("probes"),
    )
    none = F.array()
    return (
        scanned.select("row", "uid", "uid2", "spans")
        .join(marks, "row", "left")
        .where(F.col("probes").isNotNull() | (F.size("spans") > 0))
        .select(
            "uid",
            "uid2",
            F.concat("spans", F.coalesce(F.col("sure"), none.cast("array<struct<start:int,end:int>>"))).alias("spans"),
            F.coalesce("probes", none.cast("array<struct<key:long,first:int,last:int,lead:int,sure:boolean>>")).alias("probes"),
        )
        # Equal rows share one text, but only the first of them has its probes.
        .groupBy("uid", "uid2")
        .agg(
            F.flatten(F.collect_set(F.sort_array("spans"))).alias("spans"),
            F.flatten(F.collect_set("probes")).alias("probes"),
        )
    )


_SETTLED = "doc_id long, uid long, uid2 int, n_units long, n_removed long, n_spans long, digest string"


def _settle(texts: pa.Array, spans: pa.Array, more: pa.Array | None, unit: Unit, skip: np.ndarray) -> list[pa.Array]:
    """Size, removed units, removed runs of units and digest of each text
    without the units in its spans; null where ``skip`` holds."""
    at, span = list_rows(spans)
    more_at, extra = list_rows(more) if more is not None else (np.zeros(len(spans) + 1, int), {"start": np.zeros(0, int), "end": np.zeros(0, int)})
    out = []
    for part in parts(texts):
        _, starts, ends = unit.read(part)
        for i, n in enumerate(ends - starts):
            j = part.first + i
            if skip[j]:
                out.append((None,) * 4)
                continue
            own, also = slice(at[j], at[j + 1]), slice(more_at[j], more_at[j + 1])
            gone = covered(n, np.append(span["start"][own], extra["start"][also]), np.append(span["end"][own], extra["end"][also]))
            out.append((int(n), int(gone.sum()), n_spans(gone), unit.digest(part.text(i), ~gone)))
    columns = list(zip(*out, strict=True)) if out else [()] * 4
    return [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)]


def attach_texts(rows: DataFrame, judged: DataFrame, unit: Unit) -> DataFrame:
    """Settles the texts without probes; stores the others with their text."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = list_rows(batch["probes"])
            later = np.diff(offsets) > 0
            done = pa.array(~later)
            blank = lambda c: pa.array([None] * len(batch), c.type) if not later.any() else pa.compute.if_else(done, pa.scalar(None, c.type), c)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["uid"], batch["uid2"], *_settle(batch["text"], batch["spans"], None, unit, later), blank(batch["text"]), batch["spans"], batch["probes"]],
                ["doc_id", "uid", "uid2", "n_units", "n_removed", "n_spans", "digest", "text", "spans", "probes"],
            )

    schema = f"{_SETTLED}, text string, spans array<struct<start:int,end:int>>, probes array<struct<key:long,first:int,last:int,lead:int,sure:boolean>>"
    joined = rows.join(judged, ["uid", "uid2"])
    return materialize(joined.select("doc_id", "uid", "uid2", "text", "spans", "probes").mapInArrow(settle, schema))


def finish(scanned: DataFrame, held: DataFrame, found: DataFrame, unit: Unit) -> DataFrame:
    """One row per text.  ``found`` holds the repeated windows of probes
    (``uid``, ``uid2``, ``start``, ``end``)."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = _settle(batch["text"], batch["spans"], batch["more"], unit, np.zeros(len(batch), bool))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["uid"], batch["uid2"], *done],
                ["doc_id", "uid", "uid2", "n_units", "n_removed", "n_spans", "digest"],
            )

    more = found.groupBy("uid", "uid2").agg(F.collect_list(F.struct("start", "end")).alias("more"))
    open_texts = held.where("text is not null").join(more, ["uid", "uid2"], "left")
    empty: Column = F.array().cast("array<struct<start:int,end:int>>")
    later = open_texts.select("doc_id", "uid", "uid2", "text", "spans", F.coalesce("more", empty).alias("more")).mapInArrow(settle, _SETTLED)
    columns = ["doc_id", "n_units", "n_removed", "n_spans", "digest"]
    zero = F.lit(0).cast("long")
    untouched = scanned.join(held.select("uid", "uid2"), ["uid", "uid2"], "left_anti").select("doc_id", "n_units", zero.alias("n_removed"), zero.alias("n_spans"), "digest")
    return untouched.unionByName(held.where("text is null").select(columns)).unionByName(later.select(columns))
