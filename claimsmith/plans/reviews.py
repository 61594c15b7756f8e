"""Reviews of bills over time: stays that repeat, how payments develop, what
deliveries change, and what injuries, drug classes and providers cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions import rules as R
from claimsmith.functions.parse import first_match, money, parse_date
from claimsmith.operators import vocab as V
from claimsmith.operators.intervals import merge_intervals
from claimsmith.operators.keys import person_key, with_entity_keys
from claimsmith.operators.stats import exact_percentiles, sum_decimal
from claimsmith.sources.feeds import merge_by_key
from claimsmith.sources.tables import Vocabulary, drop_redelivered

_BILL = ["claim_type", "period", "bill_id"]


def _paid(column: str) -> F.Column:
    return F.coalesce(money(column), F.lit(0).cast("decimal(18,2)"))


def _count() -> F.Column:
    return F.count(F.lit(1))


def readmissions(headers: DataFrame, within_days: int = 30) -> DataFrame:
    """Institutional stays whose person is admitted again within some days.

    Bills that overlap or touch are one stay.  A bill counts if both its dates
    read and the discharge isn't before the admission.  Stays of a person are
    few (at most one for two days), so the look ahead is a window over them.
    """
    bills = headers.where(F.col("claim_type") == "institutional").select(
        person_key().alias("person_id"), parse_date("admission_date").alias("admitted"), parse_date("discharge_date").alias("discharged")
    ).where("discharged >= admitted")
    stays = merge_intervals(bills, ["person_id"], "admitted", "discharged", 0, start_alias="admission_date", end_alias="discharge_date")
    following = F.lead("admission_date").over(Window.partitionBy("person_id").orderBy("admission_date"))
    stays = stays.withColumn("readmission_date", following)
    stays = stays.withColumn("days_to_readmission", F.datediff("readmission_date", "discharge_date"))
    return stays.where(F.col("days_to_readmission") <= within_days).drop("rows")


def payment_development(headers: DataFrame) -> DataFrame:
    """Bills and payments by injury year and years since the injury.

    Each injury year runs on to the latest payment year of all, also through
    years in which nothing was paid.  Bills without a place (a date that doesn't
    read, or paid before the injury) form one row without years.
    """
    columns = ["employee_date_of_injury", "date_insurer_paid_bill", "total_amount_paid_per_bill"]
    injured, paid_in = (F.year(parse_date(c)) for c in columns[:2])
    bills = drop_redelivered(headers, columns).select(
        F.when(paid_in >= injured, injured).alias("injury_year"), F.when(paid_in >= injured, paid_in).alias("paid_year"),
        _paid("total_amount_paid_per_bill").alias("paid"),
    )
    cells = bills.groupBy("injury_year", "paid_year").agg(_count().alias("bills"), sum_decimal("paid").alias("paid"))
    placed = cells.where("injury_year IS NOT NULL")
    last = placed.agg(F.max("paid_year").alias("last"))
    grid = placed.select("injury_year").distinct().crossJoin(F.broadcast(last)).select(
        "injury_year", F.explode(F.sequence("injury_year", "last")).alias("paid_year")
    )
    so_far = Window.partitionBy("injury_year").orderBy("paid_year")
    filled = grid.join(placed, ["injury_year", "paid_year"], "left").select(
        "injury_year", (F.col("paid_year") - F.col("injury_year")).cast("int").alias("development_year"),
        F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
        F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("cumulative_paid"),
    )
    rest = cells.where("injury_year IS NULL").select(
        "injury_year", F.lit(None).cast("int").alias("development_year"), "bills", "paid",
        F.lit(None).cast("decimal(38,2)").alias("cumulative_paid"),
    )
    return filled.unionByName(rest)


def claim_reserves(development: DataFrame) -> DataFrame:
    """What each injury year will finally cost, from the growth that earlier
    injury years showed (chain ladder), and what is still to be paid.

    ``development`` is the result of ``payment_development``.
    """
    known = development.where("injury_year IS NOT NULL").select("injury_year", "development_year", F.col("cumulative_paid").cast("double").alias("paid"))
    ahead = F.lead("paid").over(Window.partitionBy("injury_year").orderBy("development_year"))
    growth = known.withColumn("later", ahead).where("later IS NOT NULL").groupBy("development_year").agg(
        F.sum("later").alias("later"), F.sum("paid").alias("now")
    ).select("development_year", F.when(F.col("now") == 0, 1.0).otherwise(F.try_divide("later", "now")).alias("factor"))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("development_year", "factor"))).alias("factors"))
    latest = development.where("injury_year IS NOT NULL").groupBy("injury_year").agg(
        F.max("development_year").alias("development_year"), F.max_by("cumulative_paid", "development_year").alias("paid")
    )
    to_come = F.filter("factors", lambda f: f["development_year"] >= F.col("development_year"))
    ultimate = F.col("paid").cast("double") * F.aggregate(to_come, F.lit(1.0), lambda a, f: a * f["factor"])
    return latest.crossJoin(F.broadcast(factors)).select(
        "injury_year", "development_year", "paid", F.round(ultimate, 2).alias("ultimate"),
        F.round(ultimate - F.col("paid").cast("double"), 2).alias("reserve"),
    )


def delivery_changes(lines: DataFrame, delivery: DataFrame) -> DataFrame:
    """Lines and payments before and after a delivery, per affected bill.

    ``lines`` are the stored historical lines, which the delivery is merged
    into.  Only bills that the delivery names, or whose lines it replaces, are
    compared in full; all others stay as they are.
    """
    bill = ["claim_type", "bill_id"]
    delivery = delivery.select(*lines.columns)
    named = delivery.select("row_id").where("row_id IS NOT NULL").distinct()
    affected = delivery.select(*bill).unionByName(lines.join(named, "row_id", "left_semi").select(*bill)).distinct()
    before = lines.join(affected, bill, "left_semi")
    after = merge_by_key(before, delivery)

    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        return rows.distinct().groupBy(*bill).agg(_count().alias(f"lines_{name}"), sum_decimal(_paid("total_amount_paid_per_line")).alias(f"paid_{name}")).select(
            *bill, f"lines_{name}", f"paid_{name}",
            F.lit(0).cast("bigint").alias(f"lines_{other}"), F.lit(0).cast("decimal(38,2)").alias(f"paid_{other}"),
        )

    both = side(before, "before", "after").unionByName(side(after, "after", "before")).groupBy(*bill).agg(
        *[F.sum(f"lines_{s}").alias(f"lines_{s}") for s in ("before", "after")],
        *[sum_decimal(f"paid_{s}").alias(f"paid_{s}") for s in ("before", "after")],
    )
    return both.withColumn("paid_change", (F.col("paid_after") - F.col("paid_before")).cast("decimal(38,2)"))


def cost_by_body_region(headers: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Bills, persons and amounts by the body region of the leading diagnosis.

    The region of each diagnosis code is worked out once in the vocabulary.
    """
    codes = V.code_domains(vocab.concept, ("ICD9CM", "ICD10CM")).where(F.col("domain_id") == "Condition").select("code")
    standard = V.concept_map(vocab.concept, vocab.concept_relationship, "Condition").where("standard_concept_id <> 0")
    names = vocab.concept.select(F.col("concept_id").alias("standard_concept_id"), "concept_name")
    regions = codes.join(standard, "code").join(names, "standard_concept_id").select(
        F.col("code").alias("leading"), first_match("concept_name", R.BODY_REGION_RULES, R.BODY_REGION_OTHER).alias("region")
    )
    leading = F.when(F.col("claim_type") == "institutional", F.col("principal_diagnosis_code")).otherwise(F.col("first_icd_9cm_or_icd_10cm"))
    bills = headers.select(
        "row_id", person_key().alias("person"), leading.alias("leading"),
        _paid("total_charge_per_bill").alias("charged"), _paid("total_amount_paid_per_bill").alias("paid"),
    ).distinct().join(regions, "leading", "left")
    persons = bills.groupBy(F.coalesce("region", F.lit("Unknown")).alias("region"), "person").agg(
        _count().alias("bills"), sum_decimal("charged").alias("charged"), sum_decimal("paid").alias("paid")
    )
    totals = persons.groupBy("region").agg(
        F.sum("bills").alias("bills"), _count().alias("persons"), sum_decimal("charged").alias("charged"), sum_decimal("paid").alias("paid")
    )
    medians = exact_percentiles(persons, ["region"], "paid", [0.5], ["median_paid"])
    return totals.join(medians, "region").select(
        "region", "bills", "persons", "charged", "paid", (F.col("paid").cast("double") / F.col("persons")).alias("mean_paid"), "median_paid"
    )


def drug_class_use(headers: DataFrame, lines: DataFrame, vocab: Vocabulary, classes: DataFrame) -> DataFrame:
    """Pharmacy fills, persons and payments per drug class.

    ``classes`` is the result of ``flatten_drug_classes``.  Fills are added up
    per drug, and persons kept once per drug, before drugs meet their classes.
    """
    kind = ["rela", "rela_source", "class_type", "class_id", "class_name"]
    fills = drop_redelivered(
        lines.where(F.col("claim_type") == "pharmacy"), [*_BILL, "ndc_billed_code", "total_amount_paid_per_line"]
    ).select(*_BILL, F.col("ndc_billed_code").alias("code"), _paid("total_amount_paid_per_line").alias("paid"))
    standard = V.concept_map(vocab.concept, vocab.concept_relationship, "Drug").select("code", F.col("standard_concept_id").alias("concept_id"))
    rxcui = vocab.concept.select("concept_id", F.col("concept_code").alias("rxcui"))
    held = standard.join(rxcui, "concept_id").join(classes.select("rxcui", *kind).distinct(), "rxcui").select("code", *kind).distinct()

    used = fills.groupBy("code").agg(_count().alias("fills"), sum_decimal("paid").alias("paid"))
    used = used.join(held, "code", "left").groupBy(*kind).agg(F.sum("fills").alias("fills"), sum_decimal("paid").alias("paid"))
    owners = headers.select(*_BILL, person_key().alias("person")).distinct()
    takers = fills.select(*_BILL, "code").distinct().join(owners, _BILL).select("code", "person").distinct()
    takers = takers.join(held, "code", "left").groupBy(*kind).agg(F.count_distinct("person").alias("persons"))
    same = None
    for c in kind:
        same = used[c].eqNullSafe(takers[c]) if same is None else same & used[c].eqNullSafe(takers[c])
    return used.join(takers, same, "left").select(
        *[used[c] for c in kind], "fills", F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"), "paid"
    )


def provider_cost_index(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """What each provider was paid against what its services cost on average.

    A service is a code of one claim type in one year.  Payments are added up
    per provider and service first, so the mean of a very common service is
    taken over providers, not over lines.
    """
    bills = with_entity_keys(headers.where(F.col("claim_type").isin("institutional", "professional")))
    owner = bills.groupBy(*_BILL).agg(F.min_by("provider_key", "row_id").alias("provider_id"))
    billed = ["hcpcs_line_procedure_billed", "service_line_from_date", "total_amount_paid_per_line"]
    services = drop_redelivered(lines, [*_BILL, *billed]).select(
        *_BILL, F.col(billed[0]).alias("code"), F.year(parse_date(billed[1])).alias("year"), money(billed[2]).alias("paid")
    ).where("code IS NOT NULL AND year IS NOT NULL AND paid IS NOT NULL").join(owner, _BILL)
    per = services.groupBy("claim_type", "code", "year", "provider_id").agg(_count().alias("lines"), sum_decimal("paid").alias("paid"))
    service = Window.partitionBy("claim_type", "code", "year")
    mean = F.sum("paid").over(service).cast("double") / F.sum("lines").over(service)
    return per.withColumn("expected", F.col("lines") * mean).groupBy("provider_id").agg(
        F.sum("lines").alias("lines"), F.count_distinct("code").alias("services"), sum_decimal("paid").alias("paid"),
        F.sum("expected").alias("expected_paid"),
    ).withColumn("cost_index", F.when(F.col("expected_paid") != 0, F.col("paid").cast("double") / F.col("expected_paid")))
