"""Which codes and concepts the CDM's facts hold, and drugs taken together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.functions.rules import DOMAIN_VOCABULARIES
from claimsmith.operators import vocab as V
from claimsmith.plans.cdm import ClaimsModel

# Table, prefix of its concept and source columns, domain of its codes.
_FACTS = (
    ("condition_occurrence", "condition", "Condition"), ("procedure_occurrence", "procedure", "Procedure"),
    ("drug_exposure", "drug", "Drug"), ("device_exposure", "device", "Device"), ("measurement", "measurement", "Measurement"),
)


def coded_facts(m: ClaimsModel) -> DataFrame:
    """Facts of all coded tables, counted: ``table_name``, ``code``,
    ``concept_id``, ``person_id`` and ``facts``.  Stored, as several counts
    read it; a common code takes one row for each person."""
    parts = [
        getattr(m, table).select(
            F.lit(table).alias("table_name"), F.col(f"{name}_source_value").alias("code"),
            F.col(f"{name}_concept_id").cast("bigint").alias("concept_id"), "person_id",
        )
        for table, name, _ in _FACTS
    ]
    facts = reduce(DataFrame.unionByName, parts)
    return materialize(facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("facts")))


def unmapped_codes(m: ClaimsModel) -> DataFrame:
    """Billed codes without a standard concept, with their share of the table."""
    facts = coded_facts(m)
    totals = facts.groupBy("table_name").agg(F.sum("facts").alias("total"))
    found = facts.where("concept_id = 0").groupBy("table_name", "code").agg(
        F.sum("facts").alias("rows"), F.count_distinct("person_id").alias("persons")
    )
    known = reduce(DataFrame.unionByName, [
        V.source_concepts(m.vocab.concept, DOMAIN_VOCABULARIES[domain][0], domain).select(F.lit(table).alias("table_name"), "code", F.lit(True).alias("known"))
        for table, _, domain in _FACTS
    ])
    return found.join(F.broadcast(totals), "table_name").join(known, ["table_name", "code"], "left").select(
        "table_name", "code", "rows", "persons", (100.0 * F.col("rows") / F.col("total")).alias("pct_of_table"),
        F.coalesce("known", F.lit(False)).alias("in_vocabulary"),
    )


def concept_usage(m: ClaimsModel) -> DataFrame:
    """How often each standard concept occurs, alone and with its descendants."""
    facts = coded_facts(m).where("concept_id <> 0").groupBy("concept_id", "person_id").agg(F.sum("facts").alias("facts"))
    facts = materialize(facts)
    used = facts.select("concept_id").distinct()
    above = m.vocab.concept_ancestor.select(
        F.col("ancestor_concept_id").alias("above"), F.col("descendant_concept_id").alias("concept_id")
    ).join(used, "concept_id", "left_semi").unionByName(used.select(F.col("concept_id").alias("above"), "concept_id")).distinct()

    def counted(rows: DataFrame, concept: str, name: str) -> DataFrame:
        # Persons are counted in two steps, so that none of them gathers a concept's rows.
        return rows.groupBy(concept, "person_id").agg(F.sum("facts").alias("facts")).groupBy(F.col(concept).alias("concept_id")).agg(
            F.sum("facts").alias(f"{name}_facts"), F.count(F.lit(1)).alias(f"{name}_persons")
        )

    everything = counted(facts.join(above, "concept_id"), "above", "all")
    about = m.vocab.concept.select("concept_id", "concept_name", "domain_id", "vocabulary_id")
    out = everything.join(counted(facts, "concept_id", "own"), "concept_id", "left").join(about, "concept_id", "left")
    return out.select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("own_facts", "own_persons")], "all_facts", "all_persons",
    )


def overlapping_drugs(episodes: DataFrame, concept: DataFrame) -> DataFrame:
    """Persons and days that two ingredients share, for every pair taken
    together.

    ``episodes`` (``continuous_use_episodes``) of one ingredient never overlap,
    so the shared days of two of them add up.  Episodes meet in the calendar
    months they touch; a pair counts only in the month in which its later
    episode starts, hence once.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    own = materialize(episodes.where("end_date > start_date").select(
        "person_id", F.col("ingredient_concept_id").alias("drug"), F.col("start_date").alias("s"), F.col("end_date").alias("e")
    ))
    starts = own.withColumn("m", month("s"))
    spans = own.withColumn("m", F.explode(F.sequence(month("s"), month(F.date_sub("e", 1)))))
    a, b = (x.select("person_id", "m", *[F.col(c).alias(f"{c}_{n}") for c in ("drug", "s", "e")]) for x, n in ((starts, "a"), (spans, "b")))
    later = (F.col("s_a") > F.col("s_b")) | (F.col("s_a") == F.col("s_b")) & (F.col("drug_a") > F.col("drug_b"))
    met = a.join(b, ["person_id", "m"]).where((F.col("drug_a") != F.col("drug_b")) & later & (F.col("s_a") < F.col("e_b")))
    shared = met.select(
        "person_id", F.least("drug_a", "drug_b").alias("ingredient_a"), F.greatest("drug_a", "drug_b").alias("ingredient_b"),
        F.col("s_a").alias("first"), F.least("e_a", "e_b").alias("end"),
    )
    pair = ["ingredient_a", "ingredient_b"]
    per = shared.groupBy(*pair, "person_id").agg(
        F.sum(F.datediff("end", "first")).alias("days"), F.min("first").alias("first"), F.max(F.date_sub("end", 1)).alias("last")
    )
    out = per.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("days").alias("days"), F.min("first").alias("first_date"), F.max("last").alias("last_date")
    )
    for side in ("a", "b"):
        name = concept.select(F.col("concept_id").alias(f"ingredient_{side}"), F.col("concept_name").alias(f"name_{side}"))
        out = out.join(name, f"ingredient_{side}", "left")
    return out.select(*pair, "name_a", "name_b", "persons", "days", "first_date", "last_date")
