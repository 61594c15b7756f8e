"""Counts terms over whole texts.

Each task adds up what it reads before anything is shuffled, in tables of
bounded size, so common terms cost a few rows for each task.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HELD = 500_000
_AT_ONCE = 200_000


def count_terms(docs: DataFrame, pattern: bytes, groups: tuple[str, ...] = (), near: tuple[str, ...] = ()) -> DataFrame:
    """How often each term occurs: ``groups``, ``term``, ``n`` occurrences and
    the number of rows that hold it, ``n_docs``.

    ``docs`` has ``text`` and the text columns ``groups``; null counts as
    empty.  ``pattern`` is matched on the UTF-8 bytes of the text in which A-Z
    are lower-cased, and must match whole characters only.  Rows with equal
    ``term`` and ``near``, some of the groups, are in one partition.
    """
    match = re.compile(pattern)

    def emit(held: dict[tuple[str, ...], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for group, (n, n_docs) in held.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            columns = [pa.array([g] * len(terms), pa.string()) for g in group]
            counts = [pa.array(n.values(), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, terms, *counts], names=[*groups, "term", "n", "n_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, ...], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            keys = zip(*[batch[g].to_pylist() for g in groups]) if groups else itertools.repeat(())
            for key, text in zip(keys, pc.cast(batch["text"], pa.binary())):
                n, n_docs = held.setdefault(key, (Counter(), Counter()))
                before, own = len(n), set()
                found = match.finditer(text.as_py().lower())
                while some := [m[0] for m in itertools.islice(found, _AT_ONCE)]:
                    n.update(some)
                    own.update(some)
                n_docs.update(own)
                size += len(n) - before
                if size > _HELD:
                    yield from emit(held)
                    held, size = {}, 0
        yield from emit(held)

    columns = [F.coalesce(c, F.lit("")).alias(c) for c in (*groups, "text")]
    schema = ", ".join([*(f"{g} string" for g in groups), "term string, n long, n_docs long"])
    parts = docs.select(*columns).mapInArrow(run, schema)
    # Added up per task already: Spark would look for more to add up in vain.
    return parts.repartition(*near, "term").groupBy(*groups, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
