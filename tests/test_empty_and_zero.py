"""Analyses keep their rows and don't fail where there is nothing to divide by."""

import datetime

from claimsmith import jobs
from claimsmith.plans import dashboard


def test_delay_headlines_without_drug_delays(spark):
    some = spark.createDataFrame([(1, 3), (2, 40)], "person_id long, delay int")
    rows = {r.kind: r for r in dashboard.delay_headlines(some, some, some.limit(0)).collect()}
    assert set(rows) == {"visit", "procedure", "drug"}
    assert rows["visit"].median_days == 21.5 and rows["visit"].share_within == 50.0
    assert rows["drug"].median_days is None and rows["drug"].share_within is None


def test_cost_summary_without_bills(spark):
    none = spark.createDataFrame([], "total_charge decimal(18,2), total_paid decimal(18,2)")
    rows = dashboard.cost_summary(none).collect()
    assert len(rows) == 1 and rows[0].bills == 0 and rows[0].median_charge is None


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    """A single file and a folder of part files give the same upserted table."""
    for name in ("bill_lines", "line_updates"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [sorted(map(str, jobs.stream_upsert_line_updates(spark, d).collect())) for d in (sf001, str(tmp_path))]
    assert found[0] == found[1]
