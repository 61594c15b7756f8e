"""Registry of the DuckDB reference SQL kept beside each query's code."""

from claimsmith.operators import cohort as _c
from claimsmith.operators import keys as _k
from claimsmith.operators import numbering as _n
from claimsmith.operators import quality as _q
from claimsmith.operators import reshape as _r
from claimsmith.operators import vocab as _v
from claimsmith.plans import cdm as _cdm
from claimsmith.plans import cdm_sql as _cs
from claimsmith.plans import trends as _t
from claimsmith.sources import feeds as _f

REFERENCE_SQL = {
    "bill_totals_by_category": _t.BILL_TOTALS_BY_CATEGORY_SQL,
    "annual_cost_trend": _t.ANNUAL_COST_TREND_SQL,
    "reimbursement_trend": _t.REIMBURSEMENT_TREND_SQL,
    "top_billed_procedures": _t.TOP_BILLED_PROCEDURES_SQL,
    "top_procedure_trend": _t.TOP_PROCEDURE_TREND_SQL,
    "top_primary_diagnoses": _t.TOP_PRIMARY_DIAGNOSES_SQL,
    "icd10_chapters": _t.ICD10_CHAPTERS_SQL,
    "top_drugs": _t.TOP_DRUGS_SQL,
    "top_drug_trend": _t.TOP_DRUG_TREND_SQL,
    "opioid_class_trend": _t.OPIOID_CLASS_TREND_SQL,
    "institutional_charge_stats": _t.INSTITUTIONAL_CHARGE_STATS_SQL,
    "payment_lag": _t.PAYMENT_LAG_SQL,
    "bills_by_gender": _t.BILLS_BY_GENDER_SQL,
    "injury_to_bill_lag": _t.INJURY_TO_BILL_LAG_SQL,
    "charges_by_gender": _t.CHARGES_BY_GENDER_SQL,
    "opioid_class_fills": _t.OPIOID_CLASS_FILLS_SQL,
    "derive_entity_keys": _k.DERIVE_ENTITY_KEYS_SQL,
    "repair_shifted_names": _k.REPAIR_SHIFTED_NAMES_SQL,
    "dense_id_map": _n.DENSE_VISIT_ID_MAP_SQL,
    "discover_patients": _c.DISCOVER_PATIENTS_SQL,
    "select_complex_cohort": _c.SELECT_COMPLEX_COHORT_SQL,
    "audit_unique": _q.AUDIT_UNIQUE_ROW_ID_SQL,
    "audit_not_null": _q.AUDIT_NOT_NULL_LINES_SQL,
    "audit_references": _q.AUDIT_LINE_HEADER_REFERENCES_SQL,
    "raw_table_summary": _f.RAW_TABLE_SUMMARY_SQL,
    "merge_historical_lines": _f.MERGE_HISTORICAL_LINES_SQL,
    "stream_upsert_line_updates": _f.MERGE_HISTORICAL_LINES_SQL,
    "unpivot_code_slots": _r.UNPIVOT_CODE_SLOTS_SQL,
    "resolve_service_dates": _r.RESOLVE_SERVICE_DATES_SQL,
    "route_codes_by_domain": _v.ROUTE_CODES_BY_DOMAIN_SQL,
    "map_standard_concept": _v.MAP_STANDARD_CONCEPT_SQL,
    "drug_strength_label": _v.DRUG_STRENGTH_LABEL_SQL,
    "infer_drug_route": _v.INFER_DRUG_ROUTE_SQL,
    "filter_any_code_in_domain": _v.FILTER_CONDITION_CODES_SQL,
    "backfill_npi": _cdm.BACKFILL_NPI_SQL,
}
REFERENCE_SQL.update(_cs.REFERENCE)
