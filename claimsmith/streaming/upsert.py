"""Streaming upsert of line deliveries into the versioned historical lines.

Each micro-batch is merged by feed row id (batch rows replace stored rows
with the same id) and committed as a new version whose commit record notes
the batch id.  Progress lives in the stream's checkpoint; a batch replayed
after a failure between commit and checkpoint is recognised by its id and
skipped, so no batch is lost or applied twice across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.schemas import LINE_SCHEMA
from claimsmith.sources.feeds import merge_by_key
from claimsmith.sources.store import commit_version, last_batch, read_version


def apply_batch(root: str):
    """The foreachBatch function that merges one micro-batch into ``root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = last_batch(spark, root)
        if done is not None and batch_id <= done:
            return
        current = read_version(spark, root)
        merged = merge_by_key(current, batch.select(*current.columns))
        commit_version(spark, root, merged, batch_id)

    return apply


def stream_upsert_lines(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = 1,
    schema=LINE_SCHEMA,
):
    """Run the upsert stream over the Parquet files of ``source_dir`` that
    match ``file_glob`` until all available files are applied, then stop.
    Without ``max_files_per_trigger`` they are applied as one delivery."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(apply_batch(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
