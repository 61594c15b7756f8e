"""Declared schemas: the all-text claim feeds and the typed vocabulary."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FEED_COLUMNS = ["row_id", "created_at", "updated_at", "version", "claim_type", "period", "bill_id"]

HEADER_COLUMNS = FEED_COLUMNS + [
    "patient_account_number", "employee_mailing_city", "employee_mailing_state_code",
    "employee_mailing_postal_code", "employee_mailing_country", "employee_date_of_birth",
    "employee_gender_code", "employee_date_of_injury", "employer_fein",
    "bill_type", "date_of_bill", "service_bill_from_date", "service_bill_to_date",
    "total_charge_per_bill", "total_amount_paid_per_bill", "date_insurer_received_bill",
    "date_insurer_paid_bill",
    "reporting_period_start_date", "reporting_period_end_date", "insurer_fein",
    "claim_administrator_name", "claim_administrator_fein", "claim_administrator_claim",
    "facility_name", "facility_primary_address", "facility_city", "facility_state_code",
    "facility_postal_code", "facility_country_code", "facility_national_provider",
    "rendering_bill_provider_last", "rendering_bill_provider_first",
    "rendering_bill_provider_state_1", "rendering_bill_provider_4",
    "referring_provider_last_name", "referring_provider_first", "referring_provider_state",
    "referring_provider_national", "referring_provider_specialty",
    "billing_provider_last_name", "billing_provider_first_name", "billing_provider_state_code",
    "billing_provider_national", "billing_provider_fein", "billing_provider_primary_1",
    "billing_provider_city", "billing_provider_postal_code",
    "place_of_service_bill_code", "facility_secondary_address",
    "first_icd_9cm_or_icd_10cm", "second_icd_9cm_or_icd_10cm", "third_icd_9cm_or_icd_10cm",
    "fourth_icd_9cm_or_icd_10cm", "fifth_icd_9cm_or_icd_10cm",
    "principal_diagnosis_code", "admitting_diagnosis_code",
    "icd_9cm_or_icd_10cm_principal", "principal_procedure_date",
    "first_icd_9cm_or_icd_10cm_1", "first_procedure_date",
    "second_icd_9cm_or_icd_10cm_1", "second_procedure_date",
    "third_icd_9cm_or_icd_10cm_1", "third_procedure_date",
    "fourth_icd_9cm_or_icd_10cm_1", "fourth_procedure_date",
    "admission_date", "admission_hour", "discharge_date", "discharge_hour",
    "admission_type_code", "facility_code", "diagnosis_related_group_code", "contract_type_code",
]

LINE_COLUMNS = FEED_COLUMNS + [
    "line_number", "service_line_from_date", "service_line_to_date",
    "hcpcs_line_procedure_billed", "days_units_billed",
    "first_hcpcs_modifier_billed", "second_hcpcs_modifier_billed",
    "third_hcpcs_modifier_billed", "fourth_hcpcs_modifier_billed",
    "total_charge_per_line", "service_adjustment_amount", "total_amount_paid_per_line",
    "rendering_line_provider", "revenue_billed_code", "first_diagnosis_pointer",
    "procedure_description", "days_units_paid",
    "ndc_billed_code", "drug_name", "prescription_line_date", "drugs_supplies_quantity",
    "drugs_supplies_number_of", "drugs_supplies_billed_amount", "dispensed_as_written_code",
    "drugs_supplies_dispensing",
    "service_adjustment_amount_1", "service_adjustment_amount_2", "service_adjustment_amount_3",
    "service_adjustment_amount_4", "service_adjustment_amount_5",
]


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


HEADER_SCHEMA = text_schema(HEADER_COLUMNS)
LINE_SCHEMA = text_schema(LINE_COLUMNS)

_S, _L, _D, _I, _F = StringType(), LongType(), DateType(), IntegerType(), DoubleType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONCEPT_SCHEMA = _struct(
    ("concept_id", _L), ("concept_name", _S), ("domain_id", _S), ("vocabulary_id", _S),
    ("concept_class_id", _S), ("standard_concept", _S), ("concept_code", _S),
    ("valid_start_date", _D), ("valid_end_date", _D), ("invalid_reason", _S),
)
CONCEPT_RELATIONSHIP_SCHEMA = _struct(
    ("concept_id_1", _L), ("concept_id_2", _L), ("relationship_id", _S),
    ("valid_start_date", _D), ("valid_end_date", _D), ("invalid_reason", _S),
)
CONCEPT_ANCESTOR_SCHEMA = _struct(
    ("ancestor_concept_id", _L), ("descendant_concept_id", _L),
    ("min_levels_of_separation", _I), ("max_levels_of_separation", _I),
)
DRUG_STRENGTH_SCHEMA = _struct(
    ("drug_concept_id", _L), ("ingredient_concept_id", _L), ("amount_value", _F),
    ("amount_unit_concept_id", _L), ("numerator_value", _F), ("numerator_unit_concept_id", _L),
    ("denominator_value", _F), ("denominator_unit_concept_id", _L),
)
VOCABULARY_SCHEMAS = {
    "concept": CONCEPT_SCHEMA,
    "concept_relationship": CONCEPT_RELATIONSHIP_SCHEMA,
    "concept_ancestor": CONCEPT_ANCESTOR_SCHEMA,
    "drug_strength": DRUG_STRENGTH_SCHEMA,
}
