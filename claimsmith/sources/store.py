"""Versioned Parquet tables on plain file systems.

A table is a folder of immutable version folders plus an append-only log of
one-line commit records, each naming the version it made current.  A writer
never overwrites or deletes anything: it writes a new version, then appends
a commit record whose name sorts after every earlier one.  A record also
notes the last applied stream batch, so a replayed micro-batch is recognised
and skipped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_commits"


def _pointer(spark: SparkSession, root: str):
    try:
        log = spark.read.text(f"{root}/{_LOG}/*")
    except AnalysisException:
        return None
    row = log.select("value", F.input_file_name().alias("f")).orderBy(F.desc("f")).first()
    if row is None:
        return None
    name, _, batch = row[0].partition(",")
    return name, (int(batch) if batch else None)


def current_version(spark: SparkSession, root: str) -> str | None:
    p = _pointer(spark, root)
    return f"{root}/{p[0]}" if p else None


def last_batch(spark: SparkSession, root: str) -> int | None:
    p = _pointer(spark, root)
    return p[1] if p else None


def read_version(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def commit_version(spark: SparkSession, root: str, df: DataFrame, batch_id: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version and make it current; returns its path.

    A commit outside a stream keeps the last stream batch on record, so that
    batch is still recognised if it is replayed later.
    """
    if batch_id is None:
        batch_id = last_batch(spark, root)
    name = f"v-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{name}")
    text = name if batch_id is None else f"{name},{batch_id}"
    record = f"{root}/{_LOG}/c-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(record)
    return f"{root}/{name}"


def replace_table(spark: SparkSession, root: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the current version of the table at ``root`` and read it
    back; readers see the earlier version until the new one is complete."""
    return spark.read.schema(df.schema).parquet(commit_version(spark, root, df, partition_by=partition_by))
