"""Session-level settings the library reads, never forces."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints, if any: the one set on the running
    context, else the one named by the session's settings."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return path.rstrip("/") if path else None


def store_root(spark: SparkSession) -> str:
    """Root folder for tables written by whole jobs.

    ``claimsmith.store.dir`` wins; otherwise a folder under the shared
    checkpoint location, else under the session's warehouse folder.  A fresh
    sub-folder per call keeps runs apart, so no job ever has to delete an
    earlier run's output.
    """
    base = (
        spark.conf.get("claimsmith.store.dir", None)
        or shared_dir(spark)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/claimsmith-store/{uuid.uuid4().hex}"


def partitions(spark: SparkSession) -> int:
    """Target partition count for explicit repartitions and numbering buckets."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def materialize(df, compression: str | None = None):
    """Store an intermediate once and cut its lineage.

    The rows are written as Parquet (a fresh sub-folder per call) under the
    shared checkpoint folder, else under the warehouse folder, and read back:
    the plan runs once, a lost executor never forces a rebuild from raw
    feeds, and later reads prune columns and push filters into the scan.
    Shuffle files go as soon as the rows are written.  ``compression`` names
    another codec than the session's.
    """
    spark = df.sparkSession
    base = shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{base}/claimsmith-steps/{uuid.uuid4().hex}"
    for made in _kept_for_now():
        made.append(path)
    with _shuffles_dropped(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove a query's shuffle files when it ends, not when the
    driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_open = threading.local()


def _kept_for_now() -> list[list[str]]:
    if not hasattr(_open, "steps"):
        _open.steps = []
    return _open.steps


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Removes the intermediates that ``materialize`` stores inside the block
    when the block ends.  Results must have been written by then, or stored by
    the function that the block is given: what it stores outlives the block."""
    made: list[str] = []

    def keep(df: DataFrame) -> DataFrame:
        stored = materialize(df)
        made.pop()
        return stored

    _kept_for_now().append(made)
    try:
        yield keep
    finally:
        _kept_for_now().pop()
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
