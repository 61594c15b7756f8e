"""Patient discovery, cohort selection and cohort extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discover_patients(headers: DataFrame) -> DataFrame:
    """Distinct account numbers over all header feeds; NULL and empty text
    excluded, other text compared exactly.  No cap."""
    acc = F.col("patient_account_number")
    return headers.where(acc.isNotNull() & (acc != "")).select(acc.alias("account")).distinct()


def sample_random_cohort(accounts: DataFrame, n: int = 500, seed: int = 0) -> DataFrame:
    """Exactly min(n, pool) accounts without replacement.

    Each account's rank is a hash of the seed and the account alone, so the
    sample is the same on any cluster layout and every account is equally
    likely; the top-n is a bounded ordered take.
    """
    rank = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("account")))
    return accounts.select("account").distinct().orderBy(rank, F.col("account")).limit(n)


def complex_cohort_scores(headers: DataFrame) -> DataFrame:
    acc = F.col("patient_account_number")
    h = headers.where(acc.isNotNull() & (acc != ""))
    agg = h.groupBy(acc.alias("account")).agg(
        F.count(F.lit(1)).alias("bills"), F.count_distinct("claim_type").alias("types")
    )
    return agg.withColumn("score", F.col("bills") * F.col("types"))


def select_complex_cohort(headers: DataFrame, n: int = 500) -> DataFrame:
    """The n accounts with the highest bills x distinct claim types."""
    s = complex_cohort_scores(headers)
    top = s.orderBy(F.desc("score"), F.desc("bills"), F.desc("types"), F.desc("account")).limit(n)
    return top.select("account", "score", "bills", "types")


def extract_cohort(headers: DataFrame, lines: DataFrame, cohort: DataFrame):
    """(headers, lines) of the cohort: its header rows (exact account match)
    and every line whose bill id is among those headers' bill ids, pooled
    over all claim types and periods."""
    h = headers.join(cohort.select(F.col("account").alias("patient_account_number")).distinct(), "patient_account_number", "left_semi")
    bills = h.select("bill_id").where(F.col("bill_id").isNotNull()).distinct()
    l = lines.join(bills, "bill_id", "left_semi")
    return h.select(*headers.columns), l.select(*lines.columns)


def cohort_sizes(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account of an extracted cohort its header rows, and the lines of its
    bills, each once.  Lines are counted per bill before accounts come in."""
    per_bill = headers.groupBy(F.col("patient_account_number").alias("account"), "bill_id").agg(F.count(F.lit(1)).alias("headers"))
    billed = lines.groupBy("bill_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_bill.join(billed, "bill_id", "left").groupBy("account").agg(
        F.sum("headers").alias("headers"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


# Reference SQL (DuckDB) stating what the queries above return.
DISCOVER_PATIENTS_SQL = """
SELECT DISTINCT patient_account_number AS account FROM bill_headers
WHERE patient_account_number IS NOT NULL AND patient_account_number <> ''
"""

SELECT_COMPLEX_COHORT_SQL = """
SELECT account, bills * types AS score, bills, types
FROM (SELECT patient_account_number AS account, count(*) AS bills, count(DISTINCT claim_type) AS types
      FROM bill_headers WHERE patient_account_number IS NOT NULL AND patient_account_number <> '' GROUP BY 1)
ORDER BY score DESC, bills DESC, types DESC, account DESC LIMIT 500
"""
