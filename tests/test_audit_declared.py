"""The tests declared for the stored CDM tables."""

from pyspark.sql import functions as F

from claimsmith.plans.build import CDM_TABLES, audit_declared, conform_cdm


def _stored(spark, **rows):
    empty = spark.createDataFrame([], "nothing int")
    return {t: conform_cdm(rows.get(t, empty), t) for t in CDM_TABLES}


def test_gaps_that_bills_may_have_do_not_fail(spark):
    visits = spark.range(2).select(
        F.col("id").alias("visit_occurrence_id"),
        *[F.lit(1).alias(c["name"]) for c in CDM_TABLES["visit_occurrence"]
          if c["required"] and c["type"] in ("int", "bigint") and not c["unique"]],
        F.lit("2020-01-01").alias("visit_start_date"),
    )
    stored = _stored(spark, visit_occurrence=visits)
    assert stored["visit_occurrence"].where("visit_end_date is not null").count() == 0  # stored as built
    assert audit_declared(stored) == []


def test_repeated_ids_and_missing_values_are_found(spark):
    locations = spark.createDataFrame([(1,), (1,), (None,)], "location_id long")
    assert sorted(audit_declared(_stored(spark, location=locations))) == [
        "location: 1 repeated values in a unique column",
        "location: 1 rows missing a required value",
    ]
