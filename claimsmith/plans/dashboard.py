"""Analyses over the CDM tables: volume, demographics, injuries, delays,
costs, prescribing, providers and geography.

Every function takes CDM DataFrames plus typed parameters and returns a lazy
result.  ``years`` is an inclusive (first, last) range on the event date, or
``None`` for all years.  Top-k results order on unique columns last, so ties
are broken the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.functions import rules as R
from claimsmith.functions.parse import blank, bucket_label, first_match, year_in
from claimsmith.operators.stats import exact_percentiles, sum_decimal


def _count() -> F.Column:
    return F.count(F.lit(1))


def _bucketed(df: DataFrame, value: str, edges, label: str, measures) -> DataFrame:
    return df.groupBy(bucket_label(value, edges).alias(label)).agg(*measures)


# ------------------------------------------------------------------ volume

def visit_years(visits: DataFrame) -> DataFrame:
    return visits.select(F.year("visit_start_date").alias("year")).distinct()


def visits_by_year(visits: DataFrame, years=None) -> DataFrame:
    v = visits.where(year_in("visit_start_date", years))
    return v.groupBy(F.year("visit_start_date").alias("year")).agg(_count().alias("visits"))


def overview_kpis(person, visits, conditions, provider, care_site, payer_plan_period, years=None) -> DataFrame:
    """One row of headline counts; ``years`` applies to visits and conditions."""
    parts = [
        person.agg(_count().alias("persons")),
        visits.where(year_in("visit_start_date", years)).agg(_count().alias("visits")),
        conditions.where(year_in("condition_start_date", years)).agg(_count().alias("conditions")),
        provider.agg(_count().alias("providers")),
        care_site.agg(_count().alias("care_sites")),
        payer_plan_period.where(~blank("plan_source_value")).agg(
            F.count_distinct("plan_source_value").alias("plans")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(F.broadcast(p))
    return out


def gender_distribution(person: DataFrame) -> DataFrame:
    g = (
        F.when(F.col("gender_source_value") == "M", "Male")
        .when(F.col("gender_source_value") == "F", "Female")
        .otherwise("Unknown")
    )
    return person.groupBy(g.alias("gender")).agg(_count().alias("patients"))


def birth_decades(person: DataFrame, first: int = 1930, last: int = 2005) -> DataFrame:
    p = person.where(F.col("year_of_birth").between(first, last))
    decade = (F.floor(F.col("year_of_birth") / 10) * 10).cast("int")
    return p.groupBy(decade.alias("decade")).agg(_count().alias("patients"))


VISIT_COUNT_EDGES = ((1, "1 visit"), (5, "2-5 visits"), (10, "6-10"), (20, "11-20"), (None, "20+"))


def visit_utilization(visits: DataFrame) -> DataFrame:
    per = visits.groupBy("person_id").agg(_count().alias("n"))
    return _bucketed(per, "n", VISIT_COUNT_EDGES, "bucket", [_count().alias("patients")])


def visit_seasonality(visits: DataFrame, years=None) -> DataFrame:
    v = visits.where(year_in("visit_start_date", years))
    return v.groupBy(F.month("visit_start_date").alias("month")).agg(_count().alias("visits"))


def top_employers(employer_obs: DataFrame, n: int = 15) -> DataFrame:
    agg = employer_obs.groupBy(F.col("value_as_string").alias("fein")).agg(
        F.count_distinct("person_id").alias("patients"), _count().alias("bills")
    )
    return agg.orderBy(F.desc("patients"), F.desc("bills"), F.asc("fein")).limit(n)


# ----------------------------------------------------------------- injuries

def _names(concept: DataFrame, id_col: str, name_col: str = "concept_name") -> DataFrame:
    return concept.select(F.col("concept_id").alias(id_col), F.col("concept_name").alias(name_col))


def injury_body_regions(conditions: DataFrame, concept: DataFrame, years=None) -> DataFrame:
    c = conditions.where(year_in("condition_start_date", years)).join(
        _names(concept, "condition_concept_id"), "condition_concept_id"
    )
    c = c.where(F.col("concept_name") != "No matching concept")
    region = first_match("concept_name", R.BODY_REGION_RULES, R.BODY_REGION_OTHER)
    return c.groupBy(region.alias("region")).agg(
        _count().alias("diagnoses"), F.count_distinct("person_id").alias("patients")
    )


VISIT_DELAY_EDGES = (
    (1, "0-1 days"), (7, "2-7 days"), (14, "8-14 days"), (30, "15-30 days"),
    (90, "1-3 months"), (365, "3-12 months"), (None, "1+ year"),
)
TREATMENT_DELAY_EDGES = ((7, "0-7 days"), (30, "8-30 days"), (90, "1-3 months"), (365, "3-12 months"), (None, "1+ year"))


def person_delays(injury_obs: DataFrame, events: DataFrame, date_col: str, years=None) -> DataFrame:
    """(person_id, delay): days from the earliest injury to the first event
    inside ``years``; persons lacking either, or with a negative delay, drop."""
    injury = injury_obs.groupBy("person_id").agg(F.min("observation_date").alias("injury"))
    first = events.where(year_in(date_col, years)).groupBy("person_id").agg(F.min(date_col).alias("first"))
    d = injury.join(first, "person_id").select("person_id", F.datediff("first", "injury").alias("delay"))
    return d.where(F.col("delay") >= 0)


def delay_buckets(delays: DataFrame, edges) -> DataFrame:
    return _bucketed(
        delays, "delay", edges, "bucket",
        [_count().alias("patients"), F.round(F.avg("delay"), 1).alias("avg_days")],
    )


def injury_to_first_visit(injury_obs, visits, years=None) -> DataFrame:
    return delay_buckets(person_delays(injury_obs, visits, "visit_start_date", years), VISIT_DELAY_EDGES)


def injury_to_first_procedure(injury_obs, procedures, years=None) -> DataFrame:
    return delay_buckets(person_delays(injury_obs, procedures, "procedure_date", years), TREATMENT_DELAY_EDGES)


def injury_to_first_prescription(injury_obs, drugs, years=None) -> DataFrame:
    return delay_buckets(person_delays(injury_obs, drugs, "drug_exposure_start_date", years), TREATMENT_DELAY_EDGES)


def delay_headlines(visit_delays: DataFrame, procedure_delays: DataFrame, drug_delays: DataFrame) -> DataFrame:
    """Share of persons treated within 7 days (visit) or 30 days (procedure,
    drug), the median of the bucket means, and the true median delay."""
    rows = None
    for kind, delays, within, edges in (
        ("visit", visit_delays, 7, VISIT_DELAY_EDGES),
        ("procedure", procedure_delays, 30, TREATMENT_DELAY_EDGES),
        ("drug", drug_delays, 30, TREATMENT_DELAY_EDGES),
    ):
        share = delays.agg(F.round(F.try_divide(100.0 * F.count_if(F.col("delay") <= within), _count().cast("double")), 1).alias("share_within"))
        bucket_mean = delay_buckets(delays, edges).agg(F.median("avg_days").alias("median_of_bucket_means"))
        med = exact_percentiles(delays, [], "delay", [0.5], ["median_days"])
        part = share.crossJoin(F.broadcast(bucket_mean)).crossJoin(F.broadcast(med)).select(
            F.lit(kind).alias("kind"), "share_within", "median_of_bucket_means",
            F.col("median_days").cast("double").alias("median_days"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


EPISODE_EDGES = (
    (0, "Single visit"), (30, "< 1 month"), (90, "1-3 months"), (180, "3-6 months"),
    (365, "6-12 months"), (None, "1+ year"),
)


def treatment_episode_length(visits: DataFrame, years=None) -> DataFrame:
    per = visits.where(year_in("visit_start_date", years)).groupBy("person_id").agg(
        F.datediff(F.max("visit_start_date"), F.min("visit_start_date")).alias("span"), _count().alias("visits")
    )
    return _bucketed(
        per, "span", EPISODE_EDGES, "bucket",
        [_count().alias("patients"), F.round(F.avg("visits"), 1).alias("avg_visits")],
    )


def visit_types(visits: DataFrame, concept: DataFrame, years=None, n: int = 8) -> DataFrame:
    v = visits.where(year_in("visit_start_date", years)).join(
        _names(concept, "visit_concept_id"), "visit_concept_id", "left"
    )
    agg = v.groupBy(F.coalesce("concept_name", F.lit("Unknown")).alias("visit_type")).agg(_count().alias("visits"))
    return agg.orderBy(F.desc("visits"), F.asc("visit_type")).limit(n)


STAY_EDGES = ((0, "Same day"), (3, "1-3 days"), (7, "4-7 days"), (30, "8-30 days"))


def visit_duration(visits: DataFrame, years=None) -> DataFrame:
    v = visits.where(
        year_in("visit_start_date", years) & F.col("visit_end_date").isNotNull()
    ).withColumn("length", F.datediff("visit_end_date", "visit_start_date"))
    label = F.when(F.col("length") < 0, "30+ days").otherwise(
        F.coalesce(bucket_label("length", STAY_EDGES), F.lit("30+ days"))
    )
    return v.groupBy(label.alias("bucket")).agg(_count().alias("visits"))


def treatment_pathways(procedures: DataFrame, concept: DataFrame, years=None) -> DataFrame:
    """Whether imaging or injection came before physical therapy, per person
    (ties go to therapy); one aggregate, no self-join."""
    p = procedures.where(year_in("procedure_date", years)).join(
        _names(concept, "procedure_concept_id"), "procedure_concept_id"
    )
    p = p.withColumn("cls", first_match("concept_name", R.PATHWAY_CLASS_RULES)).where(F.col("cls").isNotNull())
    per = p.groupBy("person_id").agg(
        *[
            F.min(F.when(F.col("cls") == c, F.col("procedure_date"))).alias(a)
            for c, a in (("Physical Therapy", "pt"), ("Imaging", "img"), ("Injection", "inj"))
        ]
    )
    parts = None
    for label, col in (("Imaging vs PT", "img"), ("Injection vs PT", "inj")):
        both = F.col(col).isNotNull() & F.col("pt").isNotNull()
        part = per.agg(
            F.count_if(both).alias("both"),
            F.count_if(both & (F.col(col) < F.col("pt"))).alias("a_first"),
        ).select(F.lit(label).alias("comparison"), "both", "a_first", (F.col("both") - F.col("a_first")).alias("b_first"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


# --------------------------------------------------------------- diagnoses

def top_diagnoses(conditions: DataFrame, concept: DataFrame, years=None, n: int = 15) -> DataFrame:
    c = conditions.where(year_in("condition_start_date", years)).join(
        _names(concept, "condition_concept_id"), "condition_concept_id", "left"
    )
    agg = c.groupBy(
        F.col("condition_source_value").alias("code"),
        F.coalesce("concept_name", "condition_source_value").alias("name"),
    ).agg(_count().alias("occurrences"))
    return agg.orderBy(F.desc("occurrences"), F.asc("code"), F.asc("name")).limit(n)


def icd_version(code_col: str) -> F.Column:
    """ICD-10 when the code holds any capital letter (so ICD-9 V and E codes
    count as ICD-10), else ICD-9."""
    return F.when(F.col(code_col).rlike("[A-Z]"), "ICD-10").otherwise("ICD-9")


def icd_transition(conditions: DataFrame, years=None) -> DataFrame:
    c = conditions.where(year_in("condition_start_date", years))
    return c.groupBy(
        F.year("condition_start_date").alias("year"), icd_version("condition_source_value").alias("version")
    ).agg(_count().alias("diagnoses"))


def icd_version_split(conditions: DataFrame, years=None) -> DataFrame:
    c = conditions.where(year_in("condition_start_date", years))
    return c.groupBy(icd_version("condition_source_value").alias("version")).agg(_count().alias("count"))


def condition_cooccurrence(conditions: DataFrame, concept: DataFrame, years=None, n: int = 12, seed_names: int = 64) -> DataFrame:
    """Top pairs of standard condition names seen in the same person.

    Each person's names are stored once, as a sorted list.  Pairs come out of
    the lists themselves and are counted where they are made, so no person is
    joined with itself.  Lists are pruned first: the pairs among the
    ``seed_names`` most common names give a bound that the n-th best pair
    reaches at least, and a name in fewer persons than that is in no such pair.
    """
    lists = materialize(
        conditions.where(year_in("condition_start_date", years) & (F.col("condition_concept_id") != 0))
        .join(_names(concept, "condition_concept_id", "name"), "condition_concept_id")
        .groupBy("person_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    )
    support = lists.select(F.explode("names").alias("name")).groupBy("name").agg(_count().alias("persons"))

    def best_pairs(frequent: DataFrame) -> DataFrame:
        kept = frequent.agg(F.collect_set("name").alias("kept"))
        own = lists.crossJoin(F.broadcast(kept)).select(F.array_sort(F.array_intersect("names", "kept")).alias("names"))
        later = F.transform("names", lambda a, i: F.struct(a.alias("a"), F.slice("names", i + 2, F.size("names")).alias("rest")))
        pairs = own.where(F.size("names") > 1).select(F.explode(later).alias("p")).select("p.a", F.explode("p.rest").alias("b"))
        return pairs.groupBy("a", "b").agg(_count().alias("patients")).orderBy(F.desc("patients"), F.asc("a"), F.asc("b")).limit(n)

    seeds = best_pairs(support.orderBy(F.desc("persons"), F.asc("name")).limit(seed_names))
    bound = seeds.agg(F.when(_count() >= n, F.min("patients")).otherwise(F.lit(1)).alias("bound"))
    return best_pairs(support.crossJoin(F.broadcast(bound)).where(F.col("persons") >= F.col("bound")))


COMPLEXITY_EDGES = ((1, "1"), (5, "2-5"), (15, "6-15"), (50, "16-50"), (None, "50+"))


def patient_complexity(conditions: DataFrame) -> DataFrame:
    per = conditions.groupBy("person_id").agg(F.count_distinct("condition_concept_id").alias("n"))
    return _bucketed(per, "n", COMPLEXITY_EDGES, "bucket", [_count().alias("patients")])


def treatment_pairs(edges: DataFrame, procedures: DataFrame, conditions: DataFrame, concept: DataFrame, n: int = 20) -> DataFrame:
    e = edges.where(F.col("relationship_concept_id") == R.REL_PROCEDURE_TO_CONDITION)
    p = procedures.select(F.col("procedure_occurrence_id").alias("fact_id_1"), F.col("procedure_source_value").alias("procedure_code"))
    c = conditions.select(F.col("condition_occurrence_id").alias("fact_id_2"), F.col("condition_source_value").alias("condition_code"))
    j = e.join(p, "fact_id_1").join(c, "fact_id_2")
    agg = j.groupBy("procedure_code", "condition_code").agg(_count().alias("pairs"))
    top = agg.orderBy(F.desc("pairs"), F.asc("procedure_code"), F.asc("condition_code")).limit(n)
    names = concept.groupBy(F.col("concept_code").alias("_code")).agg(F.min_by("concept_name", "concept_id").alias("_name"))
    pn = names.select(F.col("_code").alias("procedure_code"), F.col("_name").alias("procedure_name"))
    cn = names.select(F.col("_code").alias("condition_code"), F.col("_name").alias("condition_name"))
    out = top.join(pn, "procedure_code", "left").join(cn, "condition_code", "left")
    return out.select("procedure_code", "condition_code", "procedure_name", "condition_name", "pairs")


# -------------------------------------------------------------------- costs

def bill_costs(bill_visits: DataFrame, years=None, positive_charge: bool = True) -> DataFrame:
    """What bills cost, with their visit's person and start date.  A bill and its
    visit come from one header row, so nothing is joined."""
    c = bill_visits.where(year_in("visit_start_date", years))
    if positive_charge:
        c = c.where(F.col("total_charge") > 0)
    label = F.create_map(*[x for k, v in R.CLAIM_TYPE_LABEL.items() for x in (F.lit(k), F.lit(v))])
    return c.withColumn("claim_type_label", label[F.col("visit_type_concept_id")])


def cost_summary(bills: DataFrame) -> DataFrame:
    agg = bills.agg(
        _count().alias("bills"),
        sum_decimal("total_charge").alias("total_charged"),
        sum_decimal("total_paid").alias("total_paid"),
        F.avg(F.col("total_charge").cast("double")).alias("mean_charge"),
    )
    out = agg.crossJoin(F.broadcast(exact_percentiles(bills, [], "total_charge", [0.5], ["median_charge"])))
    return out.select(
        "bills", "total_charged", "total_paid", "mean_charge", "median_charge",
        F.try_divide(100.0 * F.col("total_paid").cast("double"), F.col("total_charged").cast("double")).alias("paid_pct"),
    )


CHARGE_EDGES = (
    (100, "$0-99"), (500, "$100-499"), (1000, "$500-999"), (5000, "$1K-5K"),
    (10000, "$5K-10K"), (50000, "$10K-50K"),
)


def charge_distribution(bills: DataFrame) -> DataFrame:
    c = F.col("total_charge")
    label = None
    for upper, name in CHARGE_EDGES:
        label = F.when(c < upper, name) if label is None else label.when(c < upper, name)
    label = label.otherwise("$50K+")
    return bills.groupBy(label.alias("bucket")).agg(_count().alias("bills"))


def cost_by_claim_type(bills: DataFrame) -> DataFrame:
    return bills.groupBy(F.col("claim_type_label").alias("claim_type")).agg(
        _count().alias("bills"),
        sum_decimal("total_charge").alias("total_charged"),
        F.avg(F.col("total_charge").cast("double")).alias("mean_charge"),
    )


def cost_by_year(bills: DataFrame) -> DataFrame:
    return bills.groupBy(F.year("visit_start_date").alias("year")).agg(
        sum_decimal("total_charge").alias("charged"), sum_decimal("total_paid").alias("paid")
    )


def cost_by_year_and_type(bills: DataFrame) -> DataFrame:
    """Per (year, claim type) plus one total row per year (claim type NULL)."""
    r = bills.rollup(F.year("visit_start_date").alias("year"), F.col("claim_type_label").alias("claim_type")).agg(
        sum_decimal("total_charge").alias("charged"), sum_decimal("total_paid").alias("paid")
    )
    return r.where(F.col("year").isNotNull())


def line_costs(cost_line: DataFrame, visit_detail: DataFrame, years=None) -> DataFrame:
    d = visit_detail.select(
        F.col("visit_detail_id").alias("cost_event_id"), "visit_detail_start_date", "person_id",
    )
    c = cost_line.join(d, "cost_event_id").where(year_in("visit_detail_start_date", years))
    label = F.create_map(*[x for k, v in R.CLAIM_TYPE_LABEL.items() for x in (F.lit(k), F.lit(v))])
    return c.withColumn("claim_type_label", label[F.col("cost_type_concept_id")])


def revenue_cycle(lines: DataFrame) -> DataFrame:
    """Charged, allowed and paid per claim type plus an overall row (claim
    type NULL), with write-off and collection rates (0 when the denominator
    is not positive)."""
    l = lines.where(F.col("total_charge") > 0)
    r = l.rollup(F.col("claim_type_label").alias("claim_type")).agg(
        _count().alias("lines"),
        sum_decimal("total_charge").alias("charged"),
        sum_decimal("amount_allowed").alias("allowed"),
        sum_decimal("paid_by_payer").alias("paid"),
    )
    r = r.withColumn("writeoff", (F.col("charged") - F.col("allowed")).cast("decimal(38,2)"))
    rate = lambda num, den: F.when(F.col(den) > 0, 100.0 * F.col(num).cast("double") / F.col(den).cast("double")).otherwise(0.0)
    return r.select(
        "claim_type", "lines", "charged", "allowed", "paid", "writeoff",
        rate("writeoff", "charged").alias("writeoff_pct"), rate("paid", "allowed").alias("collection_pct"),
    )


def employer_cost_burden(employer_obs: DataFrame, bill_visits: DataFrame, n: int = 15) -> DataFrame:
    """Employers whose workers were paid the most; each worker's whole spend
    counts for every employer of theirs.  Spend is aggregated per person
    before it meets the employer list."""
    workers = employer_obs.select(F.col("value_as_string").alias("fein"), "person_id").where(
        F.col("fein").isNotNull()
    ).distinct()
    spend = (
        bill_costs(bill_visits, None, positive_charge=False)
        .where(F.col("total_paid").isNotNull())
        .groupBy("person_id")
        .agg(sum_decimal("total_charge").alias("charged"), sum_decimal("total_paid").alias("paid"))
    )
    agg = workers.join(spend, "person_id", "left").groupBy("fein").agg(
        F.count_distinct("person_id").alias("workers"),
        sum_decimal("charged").alias("charged"),
        sum_decimal("paid").alias("paid"),
    )
    return agg.orderBy(F.desc_nulls_last("paid"), F.asc("fein")).limit(n)


def procedure_cost_efficiency(procedures: DataFrame, concept: DataFrame, cost_line: DataFrame, years=None) -> DataFrame:
    p = procedures.where(year_in("procedure_date", years) & F.col("visit_detail_id").isNotNull()).join(
        _names(concept, "procedure_concept_id"), "procedure_concept_id", "left"
    )
    c = cost_line.select(F.col("cost_event_id").alias("visit_detail_id"), "total_charge", "total_paid")
    j = p.join(c, "visit_detail_id")
    cat = first_match("concept_name", R.PROCEDURE_CATEGORY_RULES, R.PROCEDURE_CATEGORY_OTHER)
    agg = j.groupBy(cat.alias("category")).agg(
        _count().alias("lines"),
        F.round(F.avg(F.col("total_charge").cast("double")), 2).alias("mean_charge"),
        F.round(F.avg(F.col("total_paid").cast("double")), 2).alias("mean_paid"),
        sum_decimal("total_paid").alias("_paid"),
        sum_decimal("total_charge").alias("_charge"),
    )
    return agg.select(
        "category", "lines", "mean_charge", "mean_paid",
        F.round(F.try_divide(100.0 * F.col("_paid").cast("double"), F.col("_charge").cast("double")), 1).alias("paid_rate"),
    )


def top_carriers(payer_plan_period: DataFrame, n: int = 15) -> DataFrame:
    p = payer_plan_period.where(~blank("plan_source_value"))
    agg = p.groupBy(F.col("plan_source_value").alias("carrier")).agg(
        F.count_distinct("person_id").alias("patients"), _count().alias("policies")
    )
    return agg.orderBy(F.desc("patients"), F.desc("policies"), F.asc("carrier")).limit(n)


def top_carriers_by_year(payer_plan_period: DataFrame, n: int = 15) -> DataFrame:
    """Per start year of the plan periods, the ``n`` plans covering the most
    distinct persons, with their policies and their share of all persons
    covered by a named plan that year.  The ranking window runs over one row
    per (year, plan), so its groups are bounded by the number of plans."""
    p = payer_plan_period.where(~blank("plan_source_value") & F.col("payer_plan_period_start_date").isNotNull())
    p = p.select(
        F.year("payer_plan_period_start_date").alias("year"), F.col("plan_source_value").alias("carrier"), "person_id"
    )
    agg = p.groupBy("year", "carrier").agg(F.count_distinct("person_id").alias("patients"), _count().alias("policies"))
    w = Window.partitionBy("year").orderBy(F.desc("patients"), F.desc("policies"), F.asc("carrier"))
    top = agg.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    persons = p.groupBy("year").agg(F.count_distinct("person_id").alias("_persons"))
    out = top.join(persons, "year")
    return out.select(
        "year", "carrier", "patients", "policies",
        F.round(100.0 * F.col("patients") / F.col("_persons"), 1).alias("share_pct"),
    )


# -------------------------------------------------------------- prescribing

def opioid_concepts(concept: DataFrame) -> DataFrame:
    """(concept_id, name) of concepts whose name holds an opioid word."""
    low = F.lower("concept_name")
    cond = F.lit(False)
    for w in R.OPIOID_WORDS:
        cond = cond | F.contains(low, F.lit(w))
    return concept.where(cond).select("concept_id", F.col("concept_name").alias("opioid"))


def opioid_rate_by_year(drugs: DataFrame, concept: DataFrame, years=None) -> DataFrame:
    flag = opioid_concepts(concept).select(F.col("concept_id").alias("drug_concept_id"), F.lit(True).alias("_op"))
    d = drugs.where(year_in("drug_exposure_start_date", years)).join(flag, "drug_concept_id", "left")
    agg = d.groupBy(F.year("drug_exposure_start_date").alias("year")).agg(
        _count().alias("total"), F.count_if(F.coalesce("_op", F.lit(False))).alias("opioid")
    )
    return agg.withColumn("pct", F.round(100.0 * F.col("opioid") / F.col("total"), 1))


OPIOID_FILL_EDGES = ((1, "1 Rx"), (3, "2-3 Rx"), (6, "4-6 Rx"), (12, "7-12 Rx"), (None, "13+ Rx"))


def opioid_escalation(drugs: DataFrame, concept: DataFrame, years=None) -> DataFrame:
    op = opioid_concepts(concept).select(F.col("concept_id").alias("drug_concept_id"))
    d = drugs.where(year_in("drug_exposure_start_date", years)).join(op, "drug_concept_id", "left_semi")
    per = d.groupBy("person_id").agg(_count().alias("n"))
    return _bucketed(per, "n", OPIOID_FILL_EDGES, "bucket", [_count().alias("patients")])


def opioid_era_duration(drug_eras: DataFrame, concept: DataFrame) -> DataFrame:
    op = opioid_concepts(concept).withColumnRenamed("concept_id", "drug_concept_id")
    e = drug_eras.join(op, "drug_concept_id").withColumn(
        "length", F.datediff("drug_era_end_date", "drug_era_start_date")
    )
    return e.groupBy("opioid").agg(
        _count().alias("eras"), F.round(F.avg("length"), 1).alias("avg_days"), F.max("length").cast("int").alias("max_days")
    )


# ---------------------------------------------------------------- providers

def provider_patients(visits: DataFrame, years=None) -> DataFrame:
    v = visits.where(year_in("visit_start_date", years) & F.col("provider_id").isNotNull())
    return v.groupBy("provider_id").agg(
        F.count_distinct("person_id").alias("patients"), _count().alias("visits")
    )


def provider_volume(visits: DataFrame, provider: DataFrame, person: DataFrame, years=None, n: int = 20) -> DataFrame:
    pp = provider_patients(visits, years).join(
        provider.select("provider_id", "provider_name"), "provider_id"
    )
    top = pp.orderBy(F.desc("patients"), F.desc("visits"), F.asc("provider_id")).limit(n)
    persons = person.agg(_count().alias("_persons"))
    out = top.crossJoin(F.broadcast(persons))
    return out.select(
        "provider_id", "provider_name", "patients", "visits",
        F.round(F.col("visits") / F.col("patients"), 1).alias("visits_per_patient"),
        F.round(100.0 * F.col("patients") / F.col("_persons"), 1).alias("pct_of_all_patients"),
    )


def provider_concentration(visits: DataFrame, person: DataFrame, years=None, top: int = 5) -> DataFrame:
    pp = provider_patients(visits, years).orderBy(F.desc("patients"), F.asc("provider_id")).limit(top)
    s = pp.agg(F.coalesce(F.sum("patients"), F.lit(0)).cast("bigint").alias("top5_patients"))
    persons = person.agg(_count().alias("persons"))
    out = s.crossJoin(F.broadcast(persons))
    return out.withColumn("share_pct", 100.0 * F.col("top5_patients") / F.col("persons"))


CASELOAD_EDGES = ((1, "1 patient"), (5, "2-5 patients"), (20, "6-20 patients"), (100, "21-100 patients"), (None, "100+ patients"))


def provider_caseloads(visits: DataFrame, years=None) -> DataFrame:
    return _bucketed(provider_patients(visits, years), "patients", CASELOAD_EDGES, "bucket", [_count().alias("providers")])


# ---------------------------------------------------------------- geography

def top_cities(location: DataFrame, n: int = 20) -> DataFrame:
    l = location.where(F.col("city").isNotNull() & F.col("state").isNotNull())
    agg = l.groupBy("city", "state").agg(_count().alias("locations"))
    return agg.orderBy(F.desc("locations"), F.asc("city"), F.asc("state")).limit(n)


def top_states(location: DataFrame, n: int = 10) -> DataFrame:
    agg = location.where(F.col("state").isNotNull()).groupBy("state").agg(_count().alias("locations"))
    return agg.orderBy(F.desc("locations"), F.asc("state")).limit(n)


def _city_sites(care_site: DataFrame, location: DataFrame) -> DataFrame:
    l = location.where(F.col("city").isNotNull()).select("location_id", "city", "state")
    j = care_site.select("care_site_id", "location_id").join(l, "location_id")
    return j.groupBy("city", "state").agg(F.count_distinct("care_site_id").alias("facilities"))


def facility_concentration(care_site: DataFrame, location: DataFrame, n: int = 15) -> DataFrame:
    return _city_sites(care_site, location).orderBy(F.desc("facilities"), F.asc("city"), F.asc("state")).limit(n)


def facility_ratio(location: DataFrame, care_site: DataFrame, min_count: int = 50, n: int = 15) -> DataFrame:
    """Location rows per care site in cities with at least ``min_count``
    location rows; NULL ratio where the city has no site."""
    locs = location.where(F.col("city").isNotNull()).groupBy("city", "state").agg(_count().alias("locations"))
    j = locs.where(F.col("locations") >= min_count).join(_city_sites(care_site, location), ["city", "state"], "left")
    j = j.withColumn("facilities", F.coalesce("facilities", F.lit(0)).cast("bigint"))
    ratio = F.when(F.col("facilities") > 0, F.round(F.col("locations") / F.col("facilities"), 1))
    out = j.withColumn("locations_per_facility", ratio)
    return out.orderBy(F.desc_nulls_last("locations_per_facility"), F.asc("city"), F.asc("state")).limit(n)
