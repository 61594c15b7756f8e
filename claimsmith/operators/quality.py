"""Data-quality audits that return the offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    c = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return c.where(F.col("count") > 1)


def audit_not_null(df: DataFrame, columns, id_col: str = "row_id") -> DataFrame:
    """One row per offending row: its id and the first required column (in
    the given order) that is NULL.  Empty text is not NULL."""
    first = None
    for c in columns:
        hit = F.when(F.col(c).isNull(), F.lit(c))
        first = hit if first is None else F.coalesce(first, hit)
    return df.select(F.col(id_col), first.alias("column_name")).where(F.col("column_name").isNotNull())


def not_null_summary(df: DataFrame, columns) -> DataFrame:
    """One pass: NULL count per required column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def audit_references(child: DataFrame, child_cols, parent: DataFrame, parent_cols) -> DataFrame:
    """Child rows whose key is fully non-NULL and matches no parent key;
    repeated child rows each appear."""
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    full = child
    for c in child_cols:
        full = full.where(F.col(c).isNotNull())
    return full.join(keys, child_cols, "left_anti")


# Reference SQL (DuckDB) for the audits as configured in the jobs.
AUDIT_UNIQUE_ROW_ID_SQL = """
SELECT row_id AS value, count(*) AS count FROM bill_headers WHERE row_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

AUDIT_NOT_NULL_LINES_SQL = """
SELECT row_id, CASE WHEN bill_id IS NULL THEN 'bill_id' ELSE 'service_line_from_date' END AS column_name
FROM bill_lines WHERE bill_id IS NULL OR service_line_from_date IS NULL
"""

AUDIT_LINE_HEADER_REFERENCES_SQL = """
SELECT row_id, claim_type, period, bill_id FROM bill_lines l
WHERE claim_type IS NOT NULL AND period IS NOT NULL AND bill_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bill_headers h
                  WHERE h.claim_type = l.claim_type AND h.period = l.period AND h.bill_id = l.bill_id)
"""
