"""Runnable jobs: one function per published query, each taking
``(spark, data_dir)`` where ``data_dir`` holds the stored Parquet tables
(``bill_headers``, ``bill_lines``, ``line_updates``, the vocabulary and the
code-set documents).  Every job returns a lazy DataFrame; the jobs that store
tables write them under the session's store location (see ``config``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.plans import checks, reviews, trends, usage
from claimsmith.sources.store import replace_table
from claimsmith.sources.tables import drop_redelivered, read_headers, read_lines, read_table, read_vocabulary


# ---------------------------------------------------------------- raw trends

def bill_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.bill_totals_by_category(read_headers(spark, data_dir))


def annual_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.annual_cost_trend(read_headers(spark, data_dir))


def reimbursement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.reimbursement_trend(read_headers(spark, data_dir))


def top_billed_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_billed_procedures(read_lines(spark, data_dir), read_vocabulary(spark, data_dir).concept)


def top_procedure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_procedure_trend(read_lines(spark, data_dir))


def top_primary_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_primary_diagnoses(read_headers(spark, data_dir))


def icd10_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.icd10_chapters(read_headers(spark, data_dir))


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_drugs(read_lines(spark, data_dir))


def opioid_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.opioid_class_trend(read_lines(spark, data_dir))


def top_drug_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_drug_trend(read_lines(spark, data_dir))


def institutional_charge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.institutional_charge_stats(read_headers(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_charge_quantiles(read_headers(spark, data_dir))


def payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.payment_lag(read_headers(spark, data_dir))


def bills_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.bills_by_gender(read_headers(spark, data_dir))


def injury_to_bill_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.injury_to_bill_lag(read_headers(spark, data_dir))


def billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.billing_kpis(read_headers(spark, data_dir), read_lines(spark, data_dir))


# ------------------------------------------------------------- CDM model

def model(spark: SparkSession, data_dir: str, dense_ids: bool = True, shared_steps: bool = False, number_facts: bool | None = None):
    """The CDM over one stored data folder, built anew for every job so that
    it always shows the data as stored now."""
    from claimsmith.plans.cdm import ClaimsModel

    feeds = read_headers(spark, data_dir), read_lines(spark, data_dir)
    return ClaimsModel(*feeds, read_vocabulary(spark, data_dir), dense_ids, shared_steps, number_facts)


def facts(spark: SparkSession, data_dir: str):
    """The same model for analyses, which need no ids and store no steps."""
    return model(spark, data_dir, dense_ids=False)


def _cols(df: DataFrame, columns: str) -> DataFrame:
    return df.select(*[c.strip() for c in columns.split(",")])


def cdm_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        facts(spark, data_dir).person,
        "person_id, gender_concept_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime, "
        "race_concept_id, ethnicity_concept_id, location_id, care_site_id, person_source_value, gender_source_value",
    )


def cdm_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        facts(spark, data_dir).location,
        "location_id, address_1, address_2, city, state, zip, country_concept_id, country_source_value",
    )


def cdm_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).care_site


def cdm_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).provider


def cdm_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).visit_occurrence,
        "visit_occurrence_id, person_id, visit_concept_id, visit_start_date, visit_start_datetime, visit_end_date, "
        "visit_end_datetime, visit_type_concept_id, provider_id, care_site_id, visit_source_value, "
        "admitted_from_concept_id, visit_source_concept_id",
    )


def cdm_visit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).visit_detail,
        "visit_detail_id, person_id, visit_detail_concept_id, visit_detail_start_date, visit_detail_end_date, "
        "visit_detail_type_concept_id, provider_id, care_site_id, visit_occurrence_id, visit_detail_source_value",
    )


def cdm_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).condition_occurrence,
        "condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_end_date, "
        "condition_type_concept_id, condition_status_concept_id, provider_id, visit_occurrence_id, "
        "condition_source_value, condition_source_concept_id",
    )


def cdm_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).procedure_occurrence,
        "person_id, procedure_concept_id, procedure_date, procedure_end_date, procedure_type_concept_id, "
        "modifier_concept_id, quantity, visit_occurrence_id, visit_detail_id, procedure_source_value, "
        "modifier_source_value",
    )


def cdm_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).drug_exposure,
        "person_id, drug_concept_id, drug_exposure_start_date, drug_exposure_end_date, verbatim_end_date, "
        "drug_type_concept_id, refills, quantity, days_supply, route_concept_id, visit_detail_id, "
        "drug_source_value, route_source_value, dose_unit_source_value",
    )


def cdm_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).device_exposure,
        "person_id, device_concept_id, device_exposure_start_date, device_exposure_end_date, "
        "device_type_concept_id, quantity, visit_occurrence_id, visit_detail_id, device_source_value, "
        "device_source_concept_id",
    )


def cdm_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).measurement,
        "person_id, measurement_concept_id, measurement_date, measurement_time, measurement_type_concept_id, "
        "visit_occurrence_id, visit_detail_id, measurement_source_value, measurement_source_concept_id",
    )


def cdm_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).observation


def injury_date_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).injury_date_observations,
        "row_id, person_id, observation_concept_id, observation_date, observation_type_concept_id, "
        "value_as_string, visit_occurrence_id",
    )


def employer_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        facts(spark, data_dir).employer_observations,
        "row_id, person_id, observation_concept_id, observation_date, observation_type_concept_id, value_as_string",
    )


def cdm_cost_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).cost_bill,
        "cost_event_id, cost_domain_id, cost_type_concept_id, currency_concept_id, total_charge, total_paid, "
        "paid_by_payer, paid_by_patient, amount_allowed, drg_concept_id, drg_source_value",
    )


def cdm_cost_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        model(spark, data_dir).cost_line,
        "row_id, cost_event_id, cost_domain_id, total_charge, total_paid, amount_allowed, paid_dispensing_fee, "
        "revenue_code_concept_id, revenue_code_source_value",
    )


def cdm_payer_plan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        facts(spark, data_dir).payer_plan_period,
        "person_id, payer_plan_period_start_date, payer_plan_period_end_date, payer_source_value, "
        "plan_source_value, sponsor_source_value, family_source_value, stop_reason_source_value",
    )


def cdm_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        facts(spark, data_dir).specimen,
        "measurement_source_value, person_id, specimen_concept_id, specimen_type_concept_id, specimen_date",
    )


def cdm_fact_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).fact_relationship


def cdm_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, dense_ids=False, shared_steps=True).observation_period


# ----------------------------------------------------------------- eras

def cdm_condition_era(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans import eras

    return _cols(
        eras.condition_era(facts(spark, data_dir).condition_occurrence),
        "person_id, condition_concept_id, condition_era_start_date, condition_era_end_date, condition_occurrence_count",
    )


def _ingredient_exposures(m, variant):
    from claimsmith.plans import eras

    return eras.ingredient_exposures(m.drug_exposure, m.vocab, variant)


def ingredient_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_exposures(model(spark, data_dir), "cdm")


def continuous_use_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans import eras

    return eras.continuous_use_episodes(_ingredient_exposures(facts(spark, data_dir), "cdm"))


def cdm_drug_era(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans import eras

    return _cols(
        eras.drug_era(eras.continuous_use_episodes(_ingredient_exposures(facts(spark, data_dir), "cdm"))),
        "person_id, drug_concept_id, drug_era_start_date, drug_era_end_date, drug_exposure_count, gap_days",
    )


def cdm_dose_era(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans import eras

    m = facts(spark, data_dir)
    return eras.dose_era(m.drug_exposure, m.vocab)


def _pdc(spark, data_dir):
    from claimsmith.plans import eras

    return eras.proportion_of_days_covered(
        eras.drug_era(eras.continuous_use_episodes(_ingredient_exposures(facts(spark, data_dir), "adherence")))
    )


def proportion_of_days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cols(
        _pdc(spark, data_dir),
        "person_id, ingredient_concept_id, era_start_date, era_end_date, gap_days, era_length_days, pdc",
    )


def non_adherent_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans import eras

    return _cols(
        eras.non_adherent_eras(_pdc(spark, data_dir)),
        "person_id, ingredient_concept_id, era_start_date, era_end_date, pdc",
    )


def rollup_to_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.vocab import rollup_to_ingredient as rollup

    m = model(spark, data_dir)
    r = rollup(m.drug_exposure, m.vocab.concept, m.vocab.concept_ancestor)
    return r.select(
        "drug_exposure_id", "person_id", F.col("drug_concept_id").cast("bigint").alias("drug_concept_id"),
        F.col("ingredient_concept_id").cast("bigint").alias("ingredient_concept_id"),
    )


# --------------------------------------------------------------- analyses

def _dash():
    from claimsmith.plans import dashboard

    return dashboard


def visits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().visits_by_year(facts(spark, data_dir).visit_occurrence)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().overview_kpis(
        m.person, m.visit_occurrence, m.condition_occurrence, m.provider, m.care_site, m.payer_plan_period
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().gender_distribution(facts(spark, data_dir).person)


def birth_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().birth_decades(facts(spark, data_dir).person)


def visit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().visit_utilization(facts(spark, data_dir).visit_occurrence)


def visit_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().visit_seasonality(facts(spark, data_dir).visit_occurrence)


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_employers(facts(spark, data_dir).employer_observations)


def injury_body_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().injury_body_regions(m.condition_occurrence, m.vocab.concept)


def injury_to_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().injury_to_first_visit(m.injury_date_observations, m.visit_occurrence)


def injury_to_first_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().injury_to_first_procedure(m.injury_date_observations, m.procedure_occurrence)


def injury_to_first_prescription(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().injury_to_first_prescription(m.injury_date_observations, m.drug_exposure)


def delay_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dash()
    m = facts(spark, data_dir)
    inj = m.injury_date_observations
    return d.delay_headlines(
        d.person_delays(inj, m.visit_occurrence, "visit_start_date"),
        d.person_delays(inj, m.procedure_occurrence, "procedure_date"),
        d.person_delays(inj, m.drug_exposure, "drug_exposure_start_date"),
    )


def treatment_episode_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().treatment_episode_length(facts(spark, data_dir).visit_occurrence)


def visit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().visit_types(m.visit_occurrence, m.vocab.concept)


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().visit_duration(facts(spark, data_dir).visit_occurrence)


def treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().treatment_pathways(m.procedure_occurrence, m.vocab.concept)


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().top_diagnoses(m.condition_occurrence, m.vocab.concept)


def icd_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().icd_transition(facts(spark, data_dir).condition_occurrence)


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().condition_cooccurrence(m.condition_occurrence, m.vocab.concept)


def patient_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().patient_complexity(facts(spark, data_dir).condition_occurrence)


def treatment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, dense_ids=False, number_facts=True)
    return _dash().treatment_pairs(m.fact_relationship, m.procedure_occurrence, m.condition_occurrence, m.vocab.concept)


def _bill_costs(spark, data_dir):
    return _dash().bill_costs(facts(spark, data_dir).bill_visits)


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().cost_summary(_bill_costs(spark, data_dir))


def charge_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().charge_distribution(_bill_costs(spark, data_dir))


def cost_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().cost_by_claim_type(_bill_costs(spark, data_dir))


def cost_by_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().cost_by_year_and_type(_bill_costs(spark, data_dir))


def revenue_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().revenue_cycle(_dash().line_costs(m.cost_line, m.visit_detail))


def employer_cost_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().employer_cost_burden(m.employer_observations, m.bill_visits)


def procedure_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().procedure_cost_efficiency(m.procedure_occurrence, m.vocab.concept, m.cost_line)


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_carriers(facts(spark, data_dir).payer_plan_period)


def top_carriers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_carriers_by_year(facts(spark, data_dir).payer_plan_period)


def opioid_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().opioid_rate_by_year(m.drug_exposure, m.vocab.concept)


def opioid_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().opioid_escalation(m.drug_exposure, m.vocab.concept)


def opioid_era_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().opioid_era_duration(cdm_drug_era(spark, data_dir), m.vocab.concept)


def provider_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().provider_volume(m.visit_occurrence, m.provider, m.person)


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().provider_concentration(m.visit_occurrence, m.person)


def provider_caseloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().provider_caseloads(facts(spark, data_dir).visit_occurrence)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_cities(facts(spark, data_dir).location)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash().top_states(facts(spark, data_dir).location)


def facility_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().facility_concentration(m.care_site, m.location)


def facility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = facts(spark, data_dir)
    return _dash().facility_ratio(m.location, m.care_site)


# ------------------------------------------------ sources, stores and sinks

def _store(spark: SparkSession) -> str:
    from claimsmith.config import store_root

    return store_root(spark)


def ingest_claim_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feed tables with the declared text schemas, store them
    partitioned by claim type and period, and return the stored lines."""
    from claimsmith.schemas import HEADER_COLUMNS, LINE_COLUMNS
    from claimsmith.sources import feeds
    from claimsmith.sources.tables import table_path

    headers, lines = feeds.ingest_claim_feeds(
        spark, table_path(data_dir, "bill_headers"), table_path(data_dir, "bill_lines")
    )
    root = _store(spark)
    feeds.write_feeds(headers, f"{root}/headers")
    feeds.write_feeds(lines, f"{root}/lines")
    stored = feeds.read_stored_feeds(spark, f"{root}/lines", LINE_COLUMNS)
    return stored.select(
        "row_id", "claim_type", "period", "bill_id", "line_number", "service_line_from_date",
        "hcpcs_line_procedure_billed", "ndc_billed_code", "total_amount_paid_per_line",
    )


def replace_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all lines, then replace the current feeds with the delivery of
    current lines (twice, to show the replacement is idempotent); return
    the stored current lines."""
    from claimsmith.schemas import LINE_COLUMNS
    from claimsmith.sources import feeds

    lines = read_lines(spark, data_dir)
    path = f"{_store(spark)}/lines"
    feeds.write_feeds(lines, path)
    batch = lines.where(F.col("period") == "current")
    feeds.replace_current_snapshot(batch, path)
    feeds.replace_current_snapshot(batch, path)
    stored = feeds.read_stored_feeds(spark, path, LINE_COLUMNS).where(F.col("period") == "current")
    return stored.select("row_id", "claim_type", "bill_id", "updated_at")


def _historical_store(spark: SparkSession, data_dir: str) -> str:
    from claimsmith.sources.store import commit_version

    root = f"{_store(spark)}/historical_lines"
    commit_version(spark, root, read_lines(spark, data_dir).where(F.col("period") == "historical"))
    return root


def merge_historical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert line_updates into the stored historical lines by row id (the
    merge is applied twice: a rerun leaves the same table)."""
    from claimsmith.sources import feeds
    from claimsmith.sources.store import read_version

    root = _historical_store(spark, data_dir)
    batch = read_lines(spark, data_dir, "line_updates")
    feeds.merge_historical_lines(spark, root, batch)
    feeds.merge_historical_lines(spark, root, batch)
    return read_version(spark, root).select("row_id", "bill_id", "total_amount_paid_per_line", "updated_at", "version")


def stream_upsert_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read line_updates as a file stream and upsert each micro-batch into
    the stored historical lines; return the stored table after the stream."""
    from claimsmith.sources.store import read_version
    from claimsmith.streaming.upsert import stream_upsert_lines

    root = _historical_store(spark, data_dir)
    table = f"{data_dir.rstrip('/')}/line_updates.parquet"
    single = any(f.endswith("/line_updates.parquet") for f in spark.read.parquet(table).inputFiles())
    source, files = (data_dir.rstrip("/"), "line_updates.parquet") if single else (table, "*.parquet")
    stream_upsert_lines(spark, source, root, f"{root}/_stream_checkpoint", files, max_files_per_trigger=None)
    return read_version(spark, root).select("row_id", "bill_id", "total_amount_paid_per_line", "updated_at", "version")


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four vocabulary tables typed (loaded twice: still one copy)
    and return the stored concept table."""
    from claimsmith.sources.vocabulary import load_vocabulary as load, vocabulary_tables

    tables = vocabulary_tables(read_vocabulary(spark, data_dir))
    store = f"{_store(spark)}/vocabulary"
    load(spark, tables, store)
    v = load(spark, tables, store)
    return v.concept.select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id", "concept_class_id", "standard_concept",
        "concept_code", "invalid_reason",
    )


def raw_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.sources.feeds import raw_table_summary as summary

    return summary(read_headers(spark, data_dir), read_lines(spark, data_dir))


# ------------------------------------------------------------------ cohorts

def discover_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators import cohort

    return cohort.discover_patients(read_headers(spark, data_dir))


def sample_random_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators import cohort

    return cohort.sample_random_cohort(cohort.discover_patients(read_headers(spark, data_dir)), 500, 0)


def select_complex_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators import cohort

    return cohort.select_complex_cohort(read_headers(spark, data_dir), 500)


def extract_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the claims to the 500 most complex patients, store the cohort's
    headers and lines, and return the stored lines."""
    from claimsmith.operators import cohort

    h, l = read_headers(spark, data_dir), read_lines(spark, data_dir)
    ch, cl = cohort.extract_cohort(h, l, cohort.select_complex_cohort(h, 500))
    root = _store(spark)
    ch.write.mode("overwrite").parquet(f"{root}/cohort_headers")
    cl.write.mode("overwrite").parquet(f"{root}/cohort_lines")
    return spark.read.parquet(f"{root}/cohort_lines").select("row_id", "claim_type", "period", "bill_id")


# ---------------------------------------------------------------- code sets

def flatten_drug_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.sources import codesets

    return codesets.flatten_drug_classes(
        read_table(spark, data_dir, "drug_class_docs"), read_vocabulary(spark, data_dir).concept
    )


def flatten_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.sources import codesets

    return codesets.flatten_value_sets(read_table(spark, data_dir, "value_set_docs"))


def expand_descendant_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.sources import codesets

    v = read_vocabulary(spark, data_dir)
    return codesets.expand_descendant_filters(read_table(spark, data_dir, "value_set_docs"), v.concept, v.concept_ancestor)


def resolve_nested_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.sources import codesets

    return codesets.resolve_nested_value_sets(read_table(spark, data_dir, "value_set_docs"))


# ------------------------------------------------------- keys and reshaping

def derive_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.keys import derive_entity_keys as keys

    return keys(read_headers(spark, data_dir))


def dense_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.functions.parse import bigint_text
    from claimsmith.operators.numbering import dense_id_map as ids

    keys = read_headers(spark, data_dir).select(bigint_text("bill_id").alias("bill_key"))
    return ids(keys, "bill_key", "id")


def resolve_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.reshape import resolve_service_dates as dates

    return dates(read_lines(spark, data_dir), read_headers(spark, data_dir))


def admission_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.reshape import admission_timestamps as stamps

    return stamps(read_headers(spark, data_dir)).select("row_id", "bill_id", "start_ts", "end_ts")


def unpivot_code_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.reshape import unpivot_code_slots as slots

    return slots(read_headers(spark, data_dir))


def recover_shifted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans.cdm import recover_shifted_codes as recover

    h = drop_redelivered(read_headers(spark, data_dir))
    c = read_vocabulary(spark, data_dir).concept
    parts = [recover(h, c, d).select("row_id", "bill_id", "domain", "code") for d in ("Condition", "Procedure", "Observation")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repair_shifted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.keys import repair_shifted_names as repair

    r = repair(read_headers(spark, data_dir))
    return r.select(
        "row_id", "claim_type", F.col("rendering_last").alias("last_name"), F.col("rendering_first").alias("first_name"),
        F.col("rendering_state").alias("state"), F.col("rendering_npi").alias("npi"),
    )


def backfill_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.keys import repair_shifted_names as repair
    from claimsmith.plans.cdm import backfill_npi as backfill

    r = repair(read_headers(spark, data_dir)).select(
        F.col("rendering_last").alias("last_name"), F.col("rendering_first").alias("first_name"),
        F.col("rendering_state").alias("state"), F.col("rendering_npi").alias("npi"),
    ).distinct()
    return backfill(r).select("last_name", "first_name", "state", "npi", "npi_filled")


def canonicalize_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct care-site name before merging, with its canonical name."""
    from claimsmith.plans.cdm import canonical_site_name

    h = read_headers(spark, data_dir)
    names = h.select(F.col("billing_provider_last_name").alias("site_name")).union(
        h.select(F.col("facility_name").alias("site_name"))
    ).where(F.col("site_name").isNotNull()).distinct()
    return names.select("site_name", canonical_site_name("site_name").alias("canonical_name"))


def route_codes_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.reshape import diagnosis_slots
    from claimsmith.operators.vocab import route_codes_by_domain as route

    c = read_vocabulary(spark, data_dir).concept
    dx = diagnosis_slots(drop_redelivered(read_headers(spark, data_dir)), ["row_id"])
    dx = route(dx, c, ("ICD9CM", "ICD10CM")).select("row_id", "slot", "code", "domain_id")
    lines = drop_redelivered(read_lines(spark, data_dir), ["hcpcs_line_procedure_billed"]).select(
        "row_id", F.lit("line").alias("slot"), F.col("hcpcs_line_procedure_billed").alias("code")
    ).where(F.col("code").isNotNull())
    lx = route(lines, c, ("CPT4", "HCPCS")).select("row_id", "slot", "code", "domain_id")
    return dx.unionByName(lx)


def map_standard_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.vocab import map_standard_concept as mapping

    v = read_vocabulary(spark, data_dir)
    return mapping(route_codes_by_domain(spark, data_dir), v.concept, v.concept_relationship)


def infer_drug_route(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.vocab import infer_drug_route as route

    v = read_vocabulary(spark, data_dir)
    return route(v.concept, v.concept_relationship)


def drug_strength_label(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.vocab import drug_strength_label as label

    v = read_vocabulary(spark, data_dir)
    return label(v.drug_strength, v.concept).select("drug_concept_id", "dose_unit_source_value")


def filter_any_code_in_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.reshape import OTHER_DIAGNOSIS_SLOTS
    from claimsmith.operators.vocab import filter_any_code_in_domain as keep

    h = read_headers(spark, data_dir)
    cols = [c for _, c in OTHER_DIAGNOSIS_SLOTS]
    return keep(h, read_vocabulary(spark, data_dir).concept, cols).select("row_id", "bill_id")


# ------------------------------------------------------------------- audits

def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.quality import audit_unique as unique

    return unique(read_headers(spark, data_dir), "row_id")


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.quality import audit_not_null as not_null

    return not_null(read_lines(spark, data_dir), ["bill_id", "service_line_from_date"])


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.operators.quality import audit_references as refs

    keys = ["claim_type", "period", "bill_id"]
    bad = refs(read_lines(spark, data_dir), keys, read_headers(spark, data_dir), keys)
    return bad.select("row_id", *keys)


# --------------------------------------------------------------- whole jobs

def build_cdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store all 21 CDM tables, audit them, return row counts."""
    from claimsmith.plans.build import materialize_cdm

    return materialize_cdm(spark, model(spark, data_dir, shared_steps=True), f"{_store(spark)}/cdm")


def medication_adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimsmith.plans.build import medication_adherence

    return medication_adherence(facts(spark, data_dir), f"{_store(spark)}/adherence")


# ------------------------------------------------ further analyses

def visit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years that have visits: the default year range of the analyses."""
    return _dash().visit_years(facts(spark, data_dir).visit_occurrence)


def icd_version_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses split into ICD-9 and ICD-10 by the form of the code."""
    return _dash().icd_version_split(facts(spark, data_dir).condition_occurrence)


def cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged against paid per visit year over bills with a positive charge."""
    return _dash().cost_by_year(_bill_costs(spark, data_dir))


def charges_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge and paid per claim type and gender (M and F)."""
    return trends.charges_by_gender(read_headers(spark, data_dir))


def opioid_class_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pharmacy fills and paid per class (Opioid or Other), long form."""
    return trends.opioid_class_long(read_lines(spark, data_dir))


# ------------------------------------------------------------------ reviews

def readmission_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.readmissions(read_headers(spark, data_dir), 30)


def payment_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.payment_development(read_headers(spark, data_dir))


def claim_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.claim_reserves(reviews.payment_development(read_headers(spark, data_dir)))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivery in ``line_updates`` changes in the historical lines."""
    lines = read_lines(spark, data_dir).where(F.col("period") == "historical")
    return reviews.delivery_changes(lines, read_lines(spark, data_dir, "line_updates"))


def cost_by_body_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.cost_by_body_region(read_headers(spark, data_dir), read_vocabulary(spark, data_dir))


def drug_class_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.drug_class_use(
        read_headers(spark, data_dir), read_lines(spark, data_dir), read_vocabulary(spark, data_dir), flatten_drug_classes(spark, data_dir)
    )


def provider_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.provider_cost_index(read_headers(spark, data_dir), read_lines(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.unmapped_codes(facts(spark, data_dir))


def concept_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.concept_usage(facts(spark, data_dir))


def overlapping_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.overlapping_drugs(continuous_use_episodes(spark, data_dir), read_vocabulary(spark, data_dir).concept)


# --------------------------------------------- whole jobs that store tables

def _expanded_value_sets(spark, data_dir):
    from claimsmith.sources import codesets

    v = read_vocabulary(spark, data_dir)
    return codesets.expand_value_sets(read_table(spark, data_dir, "value_set_docs"), v.concept, v.concept_ancestor)


def expand_value_sets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store every code that each value set stands for, in place of an earlier
    expansion under ``store_dir`` (default: a new folder), and return it."""
    return replace_table(spark, f"{store_dir or _store(spark)}/value_set_codes", _expanded_value_sets(spark, data_dir))


def value_set_cohorts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store who was billed a code of each value set, from when to when."""
    from claimsmith.sources import codesets

    cohorts = codesets.value_set_cohorts(read_headers(spark, data_dir), read_lines(spark, data_dir), _expanded_value_sets(spark, data_dir))
    return replace_table(spark, f"{store_dir or _store(spark)}/value_set_cohorts", cohorts)


def load_random_cohort(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 0, store_dir: str | None = None) -> DataFrame:
    """Sample ``n`` patients and store their complete headers and lines, in
    place of an earlier cohort; return how many of each every patient has."""
    from claimsmith.operators import cohort

    headers, lines = read_headers(spark, data_dir), read_lines(spark, data_dir)
    sampled = cohort.sample_random_cohort(cohort.discover_patients(headers), n, seed)
    own_headers, own_lines = cohort.extract_cohort(headers, lines, sampled)
    root = store_dir or _store(spark)
    own_headers = replace_table(spark, f"{root}/cohort_headers", own_headers)
    own_lines = replace_table(spark, f"{root}/cohort_lines", own_lines)
    return cohort.cohort_sizes(own_headers, own_lines)


def dashboard_for_years(spark: SparkSession, data_dir: str, first: int = 2016, last: int = 2019) -> DataFrame:
    from claimsmith.plans.build import dashboard_for_years as run

    return run(model(spark, data_dir, dense_ids=False, shared_steps=True), f"{_store(spark)}/dashboard", (first, last))


def cdm_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CDM tables and report every test declared for them."""
    from claimsmith.plans.build import cdm_test_report as report

    return report(spark, model(spark, data_dir, shared_steps=True), f"{_store(spark)}/cdm")


def link_persons(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store which person keys are the same injured worker, so that a history
    survives moves and differently written details."""
    return replace_table(spark, f"{store_dir or _store(spark)}/workers", checks.link_persons(read_headers(spark, data_dir)))


def duplicate_payments(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Services paid on more than one bill; their lines are stored for review."""
    headers = read_headers(spark, data_dir)
    services, suspected = checks.duplicate_payments(headers, read_lines(spark, data_dir), checks.link_persons(headers))
    replace_table(spark, f"{store_dir or _store(spark)}/suspected_payments", suspected)
    return services


def quarantine_claims(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store all bills and lines with their faults, those set aside in a
    partition of their own, and list each fault."""
    root, by = store_dir or _store(spark), ("set_aside",)
    headers, lines = read_headers(spark, data_dir), read_lines(spark, data_dir)
    bills = replace_table(spark, f"{root}/checked_headers", checks.check_headers(headers), by)
    services = replace_table(spark, f"{root}/checked_lines", checks.check_lines(lines, headers), by)
    return checks.list_faults(bills, "bill_headers").union(checks.list_faults(services, "bill_lines"))
