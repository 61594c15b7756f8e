"""Whole jobs: materialise the CDM, and the medication-adherence report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.config import materialize, temporary_steps
from claimsmith.operators.numbering import number_rows
from claimsmith.plans import dashboard as D
from claimsmith.plans import eras
from claimsmith.plans.cdm import ClaimsModel
from claimsmith.plans.declared import run_declared_tests

# Declared CDM tables: column, type, and flags (U unique, N required,
# ">table" foreign key to that table's id).  Keys are 64-bit, money exact.
_CDM = {
    "person": """person_id bigint U N; gender_concept_id int; year_of_birth int; month_of_birth int;
        day_of_birth int; birth_datetime timestamp_ntz; race_concept_id int; ethnicity_concept_id int;
        location_id bigint >location; provider_id bigint >provider; care_site_id bigint >care_site;
        person_source_value string; gender_source_value string; gender_source_concept_id int;
        race_source_value string; race_source_concept_id int; ethnicity_source_value string;
        ethnicity_source_concept_id int""",
    "observation_period": """observation_period_id bigint U N; person_id bigint N >person;
        observation_period_start_date date N; observation_period_end_date date N; period_type_concept_id int""",
    "visit_occurrence": """visit_occurrence_id bigint U N; person_id bigint N >person; visit_concept_id int N;
        visit_start_date date N; visit_start_datetime timestamp_ntz; visit_end_date date N;
        visit_end_datetime timestamp_ntz; visit_type_concept_id int N; provider_id bigint >provider;
        care_site_id bigint >care_site; visit_source_value string; visit_source_concept_id int;
        admitted_from_concept_id int; admitted_from_source_value string; discharged_to_concept_id int;
        discharged_to_source_value string; preceding_visit_occurrence_id bigint""",
    "visit_detail": """visit_detail_id bigint U N; person_id bigint N >person; visit_detail_concept_id int N;
        visit_detail_start_date date N; visit_detail_start_datetime timestamp_ntz; visit_detail_end_date date;
        visit_detail_end_datetime timestamp_ntz; visit_detail_type_concept_id int N; provider_id bigint >provider;
        care_site_id bigint >care_site; visit_occurrence_id bigint >visit_occurrence;
        visit_detail_source_value string; visit_detail_source_concept_id int; admitted_from_concept_id int;
        admitted_from_source_value string; discharged_to_concept_id int; discharged_to_source_value string;
        preceding_visit_detail_id bigint; parent_visit_detail_id bigint""",
    "condition_occurrence": """condition_occurrence_id bigint U N; person_id bigint N >person;
        condition_concept_id int N; condition_start_date date N; condition_start_datetime timestamp_ntz;
        condition_end_date date; condition_end_datetime timestamp_ntz; condition_type_concept_id int N;
        condition_status_concept_id int; stop_reason string; provider_id bigint >provider;
        visit_occurrence_id bigint >visit_occurrence; visit_detail_id bigint >visit_detail;
        condition_source_value string; condition_source_concept_id int; condition_status_source_value string""",
    "drug_exposure": """drug_exposure_id bigint U N; person_id bigint N >person; drug_concept_id int N;
        drug_exposure_start_date date N; drug_exposure_start_datetime timestamp_ntz; drug_exposure_end_date date;
        drug_exposure_end_datetime timestamp_ntz; verbatim_end_date date; drug_type_concept_id int N;
        stop_reason string; refills int; quantity double; days_supply int; sig string; route_concept_id int;
        lot_number string; provider_id bigint >provider; visit_occurrence_id bigint >visit_occurrence;
        visit_detail_id bigint >visit_detail; drug_source_value string; drug_source_concept_id int;
        route_source_value string; dose_unit_source_value string""",
    "procedure_occurrence": """procedure_occurrence_id bigint U N; person_id bigint N >person;
        procedure_concept_id int N; procedure_date date N; procedure_datetime timestamp_ntz;
        procedure_end_date date; procedure_end_datetime timestamp_ntz; procedure_type_concept_id int N;
        modifier_concept_id int; quantity int; provider_id bigint >provider;
        visit_occurrence_id bigint >visit_occurrence; visit_detail_id bigint >visit_detail;
        procedure_source_value string; procedure_source_concept_id int; modifier_source_value string""",
    "device_exposure": """device_exposure_id bigint U N; person_id bigint N >person; device_concept_id int N;
        device_exposure_start_date date N; device_exposure_start_datetime timestamp_ntz;
        device_exposure_end_date date; device_exposure_end_datetime timestamp_ntz; device_type_concept_id int N;
        unique_device_id string; production_id string; quantity int; provider_id bigint >provider;
        visit_occurrence_id bigint >visit_occurrence; visit_detail_id bigint >visit_detail;
        device_source_value string; device_source_concept_id int; unit_concept_id int; unit_source_value string;
        unit_source_concept_id int""",
    "measurement": """measurement_id bigint U N; person_id bigint N >person; measurement_concept_id int N;
        measurement_date date N; measurement_datetime timestamp_ntz; measurement_time string;
        measurement_type_concept_id int N; operator_concept_id int; value_as_number double;
        value_as_concept_id int; unit_concept_id int; range_low double; range_high double;
        provider_id bigint >provider; visit_occurrence_id bigint >visit_occurrence;
        visit_detail_id bigint >visit_detail; measurement_source_value string; measurement_source_concept_id int;
        unit_source_value string; unit_source_concept_id int; value_source_value string;
        measurement_event_id bigint; meas_event_field_concept_id int""",
    "observation": """observation_id bigint U N; person_id bigint N >person; observation_concept_id int N;
        observation_date date N; observation_datetime timestamp_ntz; observation_type_concept_id int N;
        value_as_number double; value_as_string string; value_as_concept_id int; qualifier_concept_id int;
        unit_concept_id int; provider_id bigint >provider; visit_occurrence_id bigint >visit_occurrence;
        visit_detail_id bigint >visit_detail; observation_source_value string; observation_source_concept_id int;
        unit_source_value string; qualifier_source_value string; value_source_value string;
        observation_event_id bigint; obs_event_field_concept_id int""",
    "death": """person_id bigint >person; death_date date; death_datetime timestamp_ntz; death_type_concept_id int;
        cause_concept_id int; cause_source_value string; cause_source_concept_id int""",
    "location": """location_id bigint U N; address_1 string; address_2 string; city string; state string; zip string;
        county string; location_source_value string; country_concept_id int; country_source_value string;
        latitude double; longitude double""",
    "care_site": """care_site_id bigint U N; care_site_name string; place_of_service_concept_id int;
        location_id bigint >location; care_site_source_value string; place_of_service_source_value string""",
    "provider": """provider_id bigint U N; provider_name string; npi string; dea string; specialty_concept_id int;
        care_site_id bigint >care_site; year_of_birth int; gender_concept_id int; provider_source_value string;
        specialty_source_value string; specialty_source_concept_id int; gender_source_value string;
        gender_source_concept_id int""",
    "payer_plan_period": """payer_plan_period_id bigint U N; person_id bigint N >person;
        payer_plan_period_start_date date N; payer_plan_period_end_date date N; payer_concept_id int;
        payer_source_value string; payer_source_concept_id int; plan_concept_id int; plan_source_value string;
        plan_source_concept_id int; sponsor_concept_id int; sponsor_source_value string;
        sponsor_source_concept_id int; family_source_value string; stop_reason_concept_id int;
        stop_reason_source_value string; stop_reason_source_concept_id int""",
    "cost": """cost_id bigint U N; cost_event_id bigint; cost_domain_id string; cost_type_concept_id int;
        currency_concept_id int; total_charge decimal(18,2); total_cost decimal(18,2); total_paid decimal(18,2);
        paid_by_payer decimal(18,2) N; paid_by_patient decimal(18,2) N; paid_patient_copay decimal(18,2) N;
        paid_patient_coinsurance decimal(18,2) N; paid_patient_deductible decimal(18,2) N;
        paid_by_primary decimal(18,2); paid_ingredient_cost decimal(18,2); paid_dispensing_fee decimal(18,2);
        payer_plan_period_id bigint >payer_plan_period; amount_allowed decimal(18,2); revenue_code_concept_id int;
        revenue_code_source_value string; drg_concept_id int; drg_source_value string""",
    "drug_era": """drug_era_id bigint U N; person_id bigint N >person; drug_concept_id bigint N;
        drug_era_start_date date N; drug_era_end_date date N; drug_exposure_count int; gap_days int""",
    "dose_era": """dose_era_id bigint U N; person_id bigint N >person; drug_concept_id bigint; unit_concept_id int;
        dose_value decimal(18,3); dose_era_start_date date N; dose_era_end_date date N""",
    "condition_era": """condition_era_id bigint U N; person_id bigint N >person; condition_concept_id int N;
        condition_era_start_date date N; condition_era_end_date date N; condition_occurrence_count int""",
    "specimen": """specimen_id bigint U N; person_id bigint N >person; specimen_concept_id int;
        specimen_type_concept_id int; specimen_date date; specimen_datetime timestamp_ntz; quantity decimal(18,3);
        unit_concept_id int; anatomic_site_concept_id int; disease_status_concept_id int;
        specimen_source_id string; specimen_source_value string; unit_source_value string;
        anatomic_site_source_value string; disease_status_source_value string""",
    "fact_relationship": """fact_id_1 bigint N; domain_concept_id_1 int N; fact_id_2 bigint N;
        domain_concept_id_2 int N; relationship_concept_id int N""",
}


def _parse(spec: str):
    cols = []
    for part in spec.split(";"):
        words = part.split()
        name, dtype, flags = words[0], words[1], words[2:]
        cols.append(
            {
                "name": name,
                "type": dtype,
                "unique": "U" in flags,
                "required": "N" in flags,
                "ref": next((f[1:] for f in flags if f.startswith(">")), None),
            }
        )
    return cols


CDM_TABLES = {t: _parse(s) for t, s in _CDM.items()}
# Required columns that bills may lack: their gaps are counted in the audit
# and don't fail the run.
MAY_LACK = {
    ("visit_occurrence", "visit_end_date"),
    ("payer_plan_period", "payer_plan_period_end_date"),
    ("cost", "paid_by_payer"),
}


def conform_cdm(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns in order and types; absent columns
    are NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c["name"]).cast(c["type"]) if c["name"] in present else F.lit(None).cast(c["type"])).alias(c["name"])
            for c in CDM_TABLES[table]
        ]
    )


def cdm_tables(m: ClaimsModel) -> dict:
    """Every CDM table built from the model, keyed by table name."""
    exposures = eras.ingredient_exposures(m.drug_exposure, m.vocab, "cdm")
    spark = m.raw_headers.sparkSession
    return {
        "person": m.person,
        "observation_period": number_rows(m.observation_period, "observation_period_id"),
        "visit_occurrence": m.visit_occurrence,
        "visit_detail": m.visit_detail,
        "condition_occurrence": m.condition_occurrence,
        "drug_exposure": m.drug_exposure,
        "procedure_occurrence": m.procedure_occurrence,
        "device_exposure": m.device_exposure,
        "measurement": m.measurement,
        "observation": m.observation,
        "death": spark.createDataFrame([], "person_id bigint"),
        "location": m.location,
        "care_site": m.care_site,
        "provider": m.provider,
        "payer_plan_period": m.payer_plan_period,
        "cost": m.cost,
        "drug_era": eras.numbered_drug_era(eras.continuous_use_episodes(exposures)),
        "dose_era": number_rows(eras.dose_era(m.drug_exposure, m.vocab), "dose_era_id"),
        "condition_era": number_rows(eras.condition_era(m.condition_occurrence), "condition_era_id"),
        "specimen": number_rows(m.specimen, "specimen_id"),
        "fact_relationship": m.fact_relationship,
    }


def audit_declared(stored: dict) -> list:
    """What is wrong with the stored tables by the declared unique and
    not-null tests that may fail a run: all but those of ``MAY_LACK``."""
    return _problems(run_declared_tests(stored, CDM_TABLES))


def _problems(results: DataFrame) -> list:
    said = {"unique": "repeated values in a unique column", "not_null": "rows missing a required value"}
    failed = results.where(F.col("test").isin(*said) & (F.col("failing_rows") > 0)).collect()
    return [f"{r.table_name}: {r.failing_rows} {said[r.test]}" for r in failed if (r.table_name, r.column_name) not in MAY_LACK]


class AuditFailure(RuntimeError):
    """A declared unique or not-null test failed on a stored CDM table."""


def store_cdm(spark: SparkSession, m: ClaimsModel, out_dir: str) -> dict:
    """Builds all CDM tables in their declared schemas and stores them,
    replacing earlier output; returns the stored tables by name."""
    tables = cdm_tables(m)
    for name, df in tables.items():
        conform_cdm(df, name).write.mode("overwrite").parquet(f"{out_dir}/{name}", compression="zstd")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}


def materialize_cdm(spark: SparkSession, m: ClaimsModel, out_dir: str, fail_on_references: bool = False) -> DataFrame:
    """Rebuild and store all CDM tables, then run their declared tests, whose
    results are stored in ``_audit``.  A violated unique or not-null test fails
    the run; lost references and gaps in the columns of ``MAY_LACK`` don't.
    Values are stored as built.  Returns (table_name, rows) of the stored
    tables."""
    stored = store_cdm(spark, m, out_dir)
    run_declared_tests(stored, CDM_TABLES).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_audit")
    results = spark.read.parquet(f"{out_dir}/_audit")
    problems = _problems(results)
    if problems:
        raise AuditFailure("; ".join(problems))
    if fail_on_references and not results.where("test = 'relationships' AND failing_rows > 0").isEmpty():
        raise AuditFailure("foreign keys without parent rows; see _audit")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in stored.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def cdm_test_report(spark: SparkSession, m: ClaimsModel, out_dir: str) -> DataFrame:
    """Builds the CDM tables and reports each declared test, passed or failed."""
    return run_declared_tests(store_cdm(spark, m, out_dir), CDM_TABLES)


# Analyses that take a range of years; the first column of each is its label
# and the second its main figure.
def _ranged_analyses(m: ClaimsModel, years) -> dict:
    visits = materialize(m.visit_occurrence.select(
        "visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_end_date", "provider_id"))
    conditions = materialize(m.condition_occurrence.select(
        "person_id", "condition_concept_id", "condition_start_date", "condition_source_value"))
    procedures = materialize(m.procedure_occurrence.select("person_id", "procedure_concept_id", "procedure_date", "visit_detail_id"))
    drugs = materialize(m.drug_exposure.select("person_id", "drug_concept_id", "drug_exposure_start_date"))
    injuries = materialize(m.injury_date_observations.groupBy("person_id").agg(F.min("observation_date").alias("observation_date")))
    bills = D.bill_costs(m.bill_visits, years)
    costs = materialize(m.cost_line.select(
        "cost_event_id", "cost_type_concept_id", "total_charge", "total_paid", "amount_allowed", "paid_by_payer"))
    details = m.visit_detail.select("visit_detail_id", "person_id", "visit_detail_start_date")
    concept = m.vocab.concept
    return {
        "visits_by_year": D.visits_by_year(visits, years),
        "visit_seasonality": D.visit_seasonality(visits, years),
        "visit_types": D.visit_types(visits, concept, years),
        "visit_duration": D.visit_duration(visits, years),
        "injury_body_regions": D.injury_body_regions(conditions, concept, years),
        "injury_to_first_visit": D.injury_to_first_visit(injuries, visits, years),
        "injury_to_first_procedure": D.injury_to_first_procedure(injuries, procedures, years),
        "injury_to_first_prescription": D.injury_to_first_prescription(injuries, drugs, years),
        "treatment_episode_length": D.treatment_episode_length(visits, years),
        "charge_distribution": D.charge_distribution(bills),
        "cost_by_claim_type": D.cost_by_claim_type(bills),
        "revenue_cycle": D.revenue_cycle(D.line_costs(costs, details, years)),
        "procedure_cost_efficiency": D.procedure_cost_efficiency(procedures, concept, costs, years),
        "opioid_rate_by_year": D.opioid_rate_by_year(drugs, concept, years),
        "opioid_escalation": D.opioid_escalation(drugs, concept, years),
        "provider_caseloads": D.provider_caseloads(visits, years),
        "top_diagnoses": D.top_diagnoses(conditions, concept, years),
        "icd_transition": D.icd_transition(conditions, years),
        "treatment_pathways": D.treatment_pathways(procedures, concept, years),
        "condition_cooccurrence": D.condition_cooccurrence(conditions, concept, years),
        "cost_summary": D.cost_summary(bills),
        "cost_by_year_and_type": D.cost_by_year_and_type(bills),
    }


#: Analyses without a main figure for each row; they are stored only.
TABLES_ONLY = ("top_diagnoses", "icd_transition", "treatment_pathways", "condition_cooccurrence", "cost_summary", "cost_by_year_and_type")


def dashboard_for_years(m: ClaimsModel, out_dir: str, years: tuple[int, int]) -> DataFrame:
    """Run the year-ranged analyses for one range of years, store each result
    under ``out_dir`` by its name, and return their main figures together:
    ``analysis``, ``label`` and ``value``.

    The facts they share are derived from the bills once and stored while the
    analyses run; they are removed at the end.
    """
    spark, figures = m.raw_headers.sparkSession, []
    with temporary_steps(spark):
        for name, result in _ranged_analyses(m, years).items():
            result.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            stored = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
            if name not in TABLES_ONLY:
                label, value = stored.columns[:2]
                text = F.col(label).cast("string")
                figures.append(stored.select(
                    F.lit(name).alias("analysis"), (F.coalesce(text, F.lit("All")) if name == "revenue_cycle" else text).alias("label"),
                    F.col(value).cast("bigint").alias("value"),
                ))
    return reduce(DataFrame.unionByName, figures)


def medication_adherence(m: ClaimsModel, out_dir: str | None = None, threshold: float = 80.0) -> DataFrame:
    """From raw pharmacy fills to per-person, per-ingredient adherence:
    exposures, adherence-variant ingredient fills, episodes, eras and PDC.
    With ``out_dir`` the drug exposures and the eras with PDC are stored."""
    spark = m.raw_headers.sparkSession
    drugs = m.drug_exposure
    if out_dir:
        drugs.write.mode("overwrite").parquet(f"{out_dir}/drug_exposure")
        drugs = spark.read.parquet(f"{out_dir}/drug_exposure")
    pdc = eras.proportion_of_days_covered(
        eras.drug_era(eras.continuous_use_episodes(eras.ingredient_exposures(drugs, m.vocab, "adherence")))
    )
    if out_dir:
        pdc.write.mode("overwrite").parquet(f"{out_dir}/era_pdc")
        pdc = spark.read.parquet(f"{out_dir}/era_pdc")
    return eras.adherence_report(pdc, m.vocab.concept, threshold)
