"""Gap-free numbering 1..N without a single-partition window.

Rows are stored once with an id that counts up within each partition; the
running total of the rows of earlier partitions, one number for each, is then
added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize

_ROW_BITS = 33  # monotonically_increasing_id holds the row in these, the partition above


def number_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` numbering every row 1..N in the order the partitions
    hold them.  Nothing is shuffled or sorted."""
    stored = materialize(df.withColumn("_at", F.monotonically_increasing_id()), compression="zstd")
    part, row = F.shiftright("_at", _ROW_BITS), F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    counts = stored.groupBy(part.alias("_part")).agg((F.max(row) + 1).alias("_n"))
    # One row for each partition, so a single-partition running sum is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = stored.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_before") + row + 1).cast("bigint").alias(id_col))


def dense_id_map(keys: DataFrame, key_col: str, id_col: str = "id") -> DataFrame:
    """Map each distinct non-NULL key to 1..N in ascending key order."""
    distinct = keys.select(F.col(key_col).alias("source_id")).where(F.col(key_col).isNotNull()).distinct()
    return number_rows(distinct.repartitionByRange("source_id").sortWithinPartitions("source_id"), id_col)


# Reference SQL (DuckDB): bill ids numbered 1..N in key order.
DENSE_VISIT_ID_MAP_SQL = """
SELECT source_id, row_number() OVER (ORDER BY source_id) AS id
FROM (SELECT DISTINCT TRY_CAST(bill_id AS BIGINT) AS source_id FROM bill_headers)
WHERE source_id IS NOT NULL
"""
