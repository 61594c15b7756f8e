"""Removes long word sequences that occur more than once in a corpus, by
compacting a De Bruijn graph.

Each window of 35 words is an edge of the graph, from its first 34 words to
its last 34.  Edges along a text that share their least gram form a path
without branches as long as every text takes it in the same way: such paths
are compacted to one item each and counted through joins.  Where texts part
ways, a path is cut up again and its edges are counted singly.  Source
coordinates then tell which words of each text lie on edges that occur twice.
"""

from __future__ import annotations

import itertools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.hashing import Part, Prefixes, Words, parts
from claimsmith.llm.repeats import Unit, attach_texts, find_runs, finish, identify, judge_runs, list_rows


class WordUnit(Unit):
    gram = 8

    def __init__(self, length: int):
        self.length = length
        self.gram = min(self.gram, length)

    def read(self, part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(part)
        return words.hashes, words.text_starts, words.text_ends

    def digest(self, text: bytes, keep: np.ndarray) -> str:
        return hashlib.sha256(b" ".join(itertools.compress(text.split(), keep.tolist()))).hexdigest()


def edges(held: DataFrame, unit: Unit) -> DataFrame:
    """The single windows of all probes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, probes = list_rows(batch["probes"])
            uid, uid2 = batch["uid"].to_numpy(), batch["uid2"].to_numpy()
            for part in parts(batch["text"]):
                units, starts, _ = unit.read(part)
                own = slice(at[part.first], at[part.first + len(part)])
                owner = np.repeat(np.arange(len(part)), np.diff(at[part.first : part.first + len(part) + 1]))
                first, counts = probes["first"][own].astype(np.int64), (probes["last"][own] - probes["first"][own] + 1).astype(np.int64)
                start = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
                text = np.repeat(owner, counts)
                begin = start + starts[text]
                window = Prefixes(units).run(begin, begin + unit.length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(probes["key"][own], counts)), pa.array(window.view(np.int64)), pa.array(~np.repeat(probes["sure"][own].astype(bool), counts)),
                        pa.array(uid[text + part.first]), pa.array(uid2[text + part.first]), pa.array(start.astype(np.int32)),
                    ],
                    ["key", "window", "open", "uid", "uid2", "start"],
                )

    return held.where("text is not null").select("uid", "uid2", "text", "probes").mapInArrow(cut, "key long, window long, open boolean, uid long, uid2 int, start int")


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each text without the words that lie in a repeated window.

    A word goes if any ``window`` consecutive words around it start anywhere
    else too, in the same text or another; windows are judged on the input.
    Words are parted by ASCII white space and compared as they are.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the
    kept words joined by one space) for each row of ``docs``.  A null text has
    no words.  Repeated rows count as repeated text.  Other columns are
    ignored; an empty table gives an empty result.
    """
    unit = WordUnit(window)
    rows = identify(docs)
    scanned = find_runs(rows, unit)
    judged = judge_runs(scanned, unit)
    held = attach_texts(rows, judged, unit)
    single = edges(held, unit)
    twice = single.groupBy("key", "window").count().where("count > 1").select("key", "window")
    found = single.where("open").join(twice, ["key", "window"], "left_semi").select("uid", "uid2", "start", (F.col("start") + window).alias("end"))
    return finish(scanned, held, found, unit).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.col("digest").alias("kept_sha256")
    )
