"""Links vectors of nearly the same direction and groups them.

Random hyperplanes cut the space; the sides that a vector lies on, read as
bits, name its bucket in a table.  Vectors at a small angle share the bucket in
at least one of several tables almost surely.  All pairs of a bucket are
compared by their exact cosine, a block of vectors against another at a time,
so a crowded bucket is spread over many tasks and no pairs are written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.operators.graph import components

_BLOCK = 2000  # vectors


class Tables:
    """Hyperplanes for tables of ``bits`` bits: as many tables as it takes to
    bring two vectors at the least cosine together with chance ``recall``."""

    def __init__(self, vectors: int, least: float, recall: float, seed: int):
        self.bits = max(4, min(30, math.ceil(math.log2(max(1, vectors) / 256)) if vectors > 256 else 4))
        same = (1 - math.acos(least) / math.pi) ** self.bits
        self.count = math.ceil(math.log(1 - recall) / math.log(1 - same))
        self.seed = seed

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        planes = np.random.default_rng([self.seed, vectors.shape[1]]).standard_normal((vectors.shape[1], self.count * self.bits))
        sides = (vectors @ planes > 0).reshape(len(vectors), self.count, self.bits)
        return sides @ (1 << np.arange(self.bits, dtype=np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, each scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of the nodes 0 to n - 1 that links lead to from each."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def compare_blocks(blocks: DataFrame, tables: Tables, least: float) -> DataFrame:
    """Per task, each vector's number of links and the least vector they lead
    to.  A pair counts only in the first table that brings it together."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        number, left, right = key[0].as_py(), key[2].as_py(), key[3].as_py()
        vectors, block = _matrix(table["vector"]), table["block"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        order = np.argsort(ids)
        vectors, block, ids, copies = vectors[order], block[order], ids[order], copies[order]
        buckets = tables.buckets(vectors)
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        i, j = np.nonzero(vectors[rows] @ vectors[columns].T >= least)
        i, j = rows[i], columns[j]
        new = (i < j) if left == right else (i != j)
        i, j = i[new], j[new]
        for earlier in range(number):
            apart = buckets[i, earlier] != buckets[j, earlier]
            i, j = i[apart], j[apart]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[_roots(len(ids), i, j)[linked]]})

    return blocks.groupBy("number", "bucket", "left", "right").applyInArrow(run, "id long, links long, root long")


def group_similar_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, seed: int = 1) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more.

    Returns for each row of ``vectors`` (``vec_id``, ``embedding``; other
    columns are ignored) its ``n_links`` (rows linked directly), its
    ``component_id`` (the least vec_id that links lead to, itself included) and
    ``kept``, which one of each component is.  Each pair is found with a chance
    of ``recall`` or more.  Vectors that are null, empty or zero, or hold null
    or non-finite numbers link with nothing, nor do vectors of different
    lengths.  Equal vectors are compared once.  Rows with a null vec_id take
    part but never name a component.  An empty table gives an empty result.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .withColumn("vector", F.when(valid, F.transform("vector", lambda x: x + F.lit(0.0))))
        .withColumn("id", F.xxhash64("vector", F.size("vector")))
    )
    usable = rows.where("vector is not null")
    classes = materialize(usable.groupBy("id").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")))
    tables = Tables(classes.count(), least, recall, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                found = tables.buckets(_matrix(own["vector"])) * 4096 + size % 4096
                yield pa.RecordBatch.from_arrays([own["id"], pa.array(list(found), pa.list_(pa.int64()))], ["id", "buckets"])

    placed = classes.select("id", "vector").mapInArrow(place, "id long, buckets array<long>")
    placed = materialize(placed.select("id", F.posexplode("buckets").alias("number", "bucket")))
    crowds = placed.groupBy("number", "bucket").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    spread = placed.join(crowds.where("n > 1"), ["number", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id", "number"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        spread.withColumn("other", other)
        .select("id", "number", "bucket", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
        .join(classes, "id")
    )
    found = materialize(compare_blocks(blocks, tables, least))
    joined = components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined.withColumnRenamed("node", "id"), "id", "full")
    named = (
        rows.where("vector is not null").select("vec_id", "id")
        .join(classes.select("id", "copies"), "id")
        .join(links, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    names = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = named.join(names, "component").select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
