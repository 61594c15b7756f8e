"""Claim feeds: declared-schema reads, stacking, and the stored feed tables.

The store keeps headers and lines as Parquet partitioned by ``claim_type``
and ``period``, so a job that reads one feed touches only its folders
(partition pruning), and a new delivery of current feeds replaces just those
partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.schemas import HEADER_COLUMNS, LINE_COLUMNS, text_schema
from claimsmith.sources.store import commit_version, read_version

PARTITIONS = ["claim_type", "period"]


def read_feed(spark: SparkSession, path: str, columns, fmt: str = "parquet") -> DataFrame:
    """Read one landed feed with every column as text.

    The declared columns come first; columns the feed carries beyond them are
    kept as text; declared columns the feed lacks are NULL text.
    """
    if fmt == "json":
        found = spark.read.option("primitivesAsString", True).json(path).columns
    else:
        found = spark.read.format(fmt).load(path).columns
    extra = [c for c in found if c not in set(columns)]
    schema = text_schema(list(columns) + extra)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).format(fmt).load(path)


def union_claim_feeds(spark: SparkSession, feeds, columns) -> DataFrame:
    """Stack the feeds that exist; a typed empty table when none do."""
    feeds = [f for f in feeds if f is not None]
    if not feeds:
        return spark.createDataFrame([], text_schema(columns))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    cols = list(columns) + [c for c in out.columns if c not in set(columns)]
    return out.select(
        *[(F.col(c) if c in out.columns else F.lit(None).cast("string")).alias(c) for c in cols]
    )


def select_feeds(df: DataFrame, claim_types=None, periods=None) -> DataFrame:
    """Keep the chosen claim types and periods (all by default); on a
    partitioned store this prunes folders."""
    if claim_types is not None:
        df = df.where(F.col("claim_type").isin(*claim_types))
    if periods is not None:
        df = df.where(F.col("period").isin(*periods))
    return df


def ingest_claim_feeds(
    spark: SparkSession, headers_path: str, lines_path: str, claim_types=None, periods=None, fmt: str = "parquet"
):
    """(headers, lines): the selected feeds, all text, padded and stacked."""
    h = union_claim_feeds(spark, [read_feed(spark, headers_path, HEADER_COLUMNS, fmt)], HEADER_COLUMNS)
    l = union_claim_feeds(spark, [read_feed(spark, lines_path, LINE_COLUMNS, fmt)], LINE_COLUMNS)
    return select_feeds(h, claim_types, periods), select_feeds(l, claim_types, periods)


def write_feeds(df: DataFrame, path: str) -> None:
    """Write a feed table partitioned by claim type and period, replacing it."""
    df.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)


def read_stored_feeds(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a partitioned feed table back with its partition columns as text."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns if c in df.columns])


def replace_current_snapshot(batch: DataFrame, path: str) -> None:
    """Replace the stored feeds present in ``batch`` wholesale.

    Only the (claim type, period) partitions that the batch carries are
    overwritten (dynamic partition overwrite), so historical partitions stay
    as they are and a rerun with the same batch leaves the same store.
    """
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def merge_by_key(target: DataFrame, batch: DataFrame, key: str = "row_id") -> DataFrame:
    """Upsert: every target row whose key is not in the batch, plus every
    batch row as delivered (repeats kept, no version order applied)."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, key, "left_anti").unionByName(batch)


def merge_historical_lines(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Merge a delivery into the versioned historical lines under ``root``;
    the result is written to a new version folder, then made current."""
    current = read_version(spark, root)
    merged = merge_by_key(current, batch.select(*current.columns))
    return commit_version(spark, root, merged)


def raw_table_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows and created_at range per feed, plus a total row (feed NULL)."""

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.concat_ws("_", F.lit(kind), "claim_type", "period").alias("feed"), "created_at"
        )

    u = tagged(headers, "header").unionByName(tagged(lines, "detail"))
    return u.rollup("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("earliest"), F.max("created_at").alias("latest")
    )


# Reference SQL (DuckDB) stating what the queries above return.
RAW_TABLE_SUMMARY_SQL = """
SELECT feed, count(*) AS rows, min(created_at) AS earliest, max(created_at) AS latest
FROM (SELECT 'header_' || claim_type || '_' || period AS feed, created_at FROM bill_headers
      UNION ALL
      SELECT 'detail_' || claim_type || '_' || period AS feed, created_at FROM bill_lines)
GROUP BY ROLLUP (feed)
"""

MERGE_HISTORICAL_LINES_SQL = """
SELECT row_id, bill_id, total_amount_paid_per_line, updated_at, version FROM bill_lines
WHERE period = 'historical' AND row_id NOT IN (SELECT row_id FROM line_updates WHERE row_id IS NOT NULL)
UNION ALL
SELECT row_id, bill_id, total_amount_paid_per_line, updated_at, version FROM line_updates
"""
