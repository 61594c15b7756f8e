"""Reference SQL (DuckDB) stating what the CDM builders in ``cdm`` and the
analyses over them return, for the tables whose ids are fully determined
(visit ids in bill-id order, detail ids in detail-key order).

``cdm_query(final)`` prefixes a final SELECT with the shared CTEs; DuckDB
drops the ones it does not use.
"""

from __future__ import annotations

from claimsmith.functions.rules import (
    BODY_REGION_OTHER,
    BODY_REGION_RULES,
    CLAIM_TYPE_CONCEPT,
    CLAIM_TYPE_LABEL,
    DOMAIN_VOCABULARIES,
    OPIOID_WORDS,
    PATHWAY_CLASS_RULES,
    PROCEDURE_CATEGORY_OTHER,
    PROCEDURE_CATEGORY_RULES,
    ROUTE_RULES,
    SPECIMEN_PREFERENCE,
)
from claimsmith.functions.sqltext import date_text as D
from claimsmith.functions.sqltext import key60, money_text, repaired

_TYPE = "CASE claim_type " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in CLAIM_TYPE_CONCEPT.items()) + " END"
_LABEL = "CASE cost_type_concept_id " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in CLAIM_TYPE_LABEL.items()) + " END"


def _clock(date_sql: str, hour_col: str) -> str:
    h = f"upper(trim({hour_col}))"
    t = (
        f"coalesce(try_strptime('2000-01-01 ' || {h}, '%Y-%m-%d %I:%M:%S %p'), "
        f"try_strptime('2000-01-01 ' || {h}, '%Y-%m-%d %I:%M %p'))"
    )
    return (
        f"make_timestamp(year({date_sql}), month({date_sql}), day({date_sql}), "
        f"hour({t}), minute({t}), 0)"
    )


def _stamp(date_col: str, hour_col: str, period_col: str) -> str:
    return (
        f"CASE WHEN {date_col} IS NULL THEN CAST({D(period_col)} AS TIMESTAMP) "
        f"WHEN {hour_col} IS NULL THEN CAST({D(date_col)} AS TIMESTAMP) "
        f"ELSE {_clock(D(date_col), hour_col)} END"
    )


_PERSON = key60(
    *[
        f"coalesce({c}, '')"
        for c in (
            "patient_account_number", "employee_mailing_city", "employee_mailing_state_code",
            "employee_mailing_postal_code", "employee_mailing_country", "employee_date_of_birth",
            "employee_gender_code",
        )
    ]
)

def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _cmap(domain: str) -> str:
    vocabs, target = DOMAIN_VOCABULARIES[domain]
    return f"""
SELECT src.code, src.id AS src,
  CASE WHEN sc.standard_concept = 'S' AND sc.invalid_reason IS NULL AND sc.domain_id = '{domain}' THEN src.id
       ELSE coalesce(t.target_id, 0) END AS std
FROM (SELECT concept_code AS code, min(concept_id) AS id FROM concept
      WHERE domain_id = '{domain}' AND vocabulary_id IN ({_in(vocabs)}) GROUP BY 1) src
LEFT JOIN concept sc ON sc.concept_id = src.id
LEFT JOIN (SELECT r.concept_id_1, min(r.concept_id_2) AS target_id FROM concept_relationship r
           JOIN concept c1 ON c1.concept_id = r.concept_id_1 AND c1.vocabulary_id IN ({_in(vocabs)})
           JOIN concept c2 ON c2.concept_id = r.concept_id_2 AND c2.vocabulary_id = '{target}'
                AND c2.standard_concept = 'S' AND c2.invalid_reason IS NULL
           WHERE lower(r.relationship_id) = 'maps to' GROUP BY 1) t ON t.concept_id_1 = src.id"""


CTES = f"""
hr AS (SELECT DISTINCT * FROM bill_headers),
h AS (
  SELECT *,
    {_PERSON} AS person_key,
    {key60("rendering_last", "coalesce(rendering_first, '')", "rendering_state", "rendering_npi")} AS provider_key,
    CASE WHEN claim_type = 'pharmacy'
         THEN {key60("billing_provider_last_name", "billing_provider_fein", "billing_provider_primary_1",
                     "billing_provider_city", "billing_provider_state_code", "billing_provider_postal_code")}
         ELSE {key60("billing_provider_last_name", "facility_primary_address", "facility_city",
                     "facility_state_code", "facility_postal_code", "facility_country_code")} END AS care_site_key,
    {key60("facility_name", "facility_primary_address", "facility_city", "facility_state_code",
           "facility_postal_code", "facility_country_code")} AS facility_location_key,
    {key60("employee_mailing_city", "employee_mailing_state_code", "employee_mailing_postal_code",
           "employee_mailing_country")} AS home_location_key,
    TRY_CAST(bill_id AS BIGINT) AS bill_key,
    {D("reporting_period_start_date")} AS period_start,
    {D("reporting_period_end_date")} AS period_end,
    {_TYPE} AS type_concept_id
  FROM ({repaired("hr")})
),
vid AS (SELECT bill_key, row_number() OVER (ORDER BY bill_key) AS visit_occurrence_id
        FROM (SELECT DISTINCT bill_key FROM h WHERE bill_key IS NOT NULL)),
kh AS (SELECT h.*, vid.visit_occurrence_id FROM h LEFT JOIN vid USING (bill_key)),
vsrc AS (SELECT concept_code AS code, min(concept_id) AS id FROM concept
         WHERE domain_id = 'Visit' AND vocabulary_id = 'UB04 Typ bill' GROUP BY 1),
vtgt AS (SELECT r.concept_id_1, min(r.concept_id_2) AS target_id FROM concept_relationship r
         JOIN concept c1 ON c1.concept_id = r.concept_id_1 AND c1.vocabulary_id = 'UB04 Typ bill'
         JOIN concept c2 ON c2.concept_id = r.concept_id_2 AND c2.vocabulary_id = 'CMS Place of Service'
              AND c2.standard_concept = 'S' AND c2.invalid_reason IS NULL
         WHERE lower(r.relationship_id) = 'maps to' GROUP BY 1),
vmap AS (SELECT vsrc.code, vsrc.id AS source_id,
                CASE WHEN c.standard_concept = 'S' AND c.invalid_reason IS NULL AND c.domain_id = 'Visit' THEN vsrc.id
                     ELSE coalesce(vtgt.target_id, 0) END AS concept_id
         FROM vsrc LEFT JOIN concept c ON c.concept_id = vsrc.id LEFT JOIN vtgt ON vtgt.concept_id_1 = vsrc.id),
v1 AS (SELECT *,
         coalesce(CASE WHEN claim_type = 'institutional'
                       THEN {_stamp("admission_date", "admission_hour", "reporting_period_start_date")} END,
                  CAST(period_start AS TIMESTAMP)) AS start_dt,
         coalesce(CASE WHEN claim_type = 'institutional'
                       THEN {_stamp("discharge_date", "discharge_hour", "reporting_period_end_date")} END,
                  CAST(period_end AS TIMESTAMP)) AS end_dt,
         CASE WHEN claim_type = 'institutional' THEN facility_code ELSE place_of_service_bill_code END AS src
       FROM kh WHERE bill_key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY bill_key ORDER BY row_id) = 1),
visit AS (
  SELECT visit_occurrence_id, person_key AS person_id, CAST(coalesce(vmap.concept_id, 0) AS INT) AS visit_concept_id,
         CAST(start_dt AS DATE) AS visit_start_date, start_dt AS visit_start_datetime,
         CAST(end_dt AS DATE) AS visit_end_date, end_dt AS visit_end_datetime,
         type_concept_id AS visit_type_concept_id, provider_key AS provider_id, care_site_key AS care_site_id,
         src AS visit_source_value,
         CASE WHEN claim_type = 'institutional' THEN CASE admission_type_code WHEN '1' THEN 32203 WHEN '2' THEN 32204
              WHEN '3' THEN 32205 WHEN '4' THEN 32206 WHEN '5' THEN 32207 WHEN '9' THEN 32208 END END
           AS admitted_from_concept_id,
         CAST(vmap.source_id AS INT) AS visit_source_concept_id, row_id, claim_type
  FROM v1 LEFT JOIN vmap ON vmap.code = v1.src
  WHERE start_dt IS NOT NULL
),
one AS (SELECT claim_type, period, bill_id, person_key, provider_key, care_site_key, period_end,
               visit_occurrence_id, type_concept_id
        FROM kh QUALIFY row_number() OVER (PARTITION BY claim_type, period, bill_id ORDER BY row_id) = 1),
lb AS (
  SELECT l.*, one.person_key, one.provider_key, one.care_site_key, one.visit_occurrence_id, one.type_concept_id,
         coalesce({D("l.service_line_from_date")},
                  CASE WHEN l.claim_type = 'pharmacy' THEN {D("l.prescription_line_date")} END) AS start_date,
         coalesce({D("l.service_line_to_date")}, one.period_end) AS end_date,
         {key60("l.bill_id", "l.row_id")} AS detail_key
  FROM (SELECT DISTINCT * FROM bill_lines) l
  JOIN one ON one.claim_type = l.claim_type AND one.period = l.period AND one.bill_id = l.bill_id
),
did AS (SELECT detail_key, row_number() OVER (ORDER BY detail_key) AS visit_detail_id
        FROM (SELECT DISTINCT detail_key FROM lb)),
detail AS (
  SELECT did.visit_detail_id, person_key AS person_id,
         CASE claim_type WHEN 'institutional' THEN 8717 WHEN 'professional' THEN 8716 ELSE 38004338 END
           AS visit_detail_concept_id,
         start_date AS visit_detail_start_date, end_date AS visit_detail_end_date,
         type_concept_id AS visit_detail_type_concept_id, provider_key AS provider_id, care_site_key AS care_site_id,
         visit_occurrence_id, row_id AS visit_detail_source_value
  FROM lb JOIN did USING (detail_key) WHERE start_date IS NOT NULL
),
injury AS (
  SELECT row_id, person_key AS person_id, 40771952 AS observation_concept_id,
         {D("employee_date_of_injury")} AS observation_date, type_concept_id AS observation_type_concept_id,
         employee_date_of_injury AS value_as_string, visit_occurrence_id
  FROM kh WHERE {D("employee_date_of_injury")} IS NOT NULL
),
employer AS (
  SELECT row_id, person_key AS person_id, 21492865 AS observation_concept_id, period_start AS observation_date,
         type_concept_id AS observation_type_concept_id, employer_fein AS value_as_string
  FROM kh WHERE employer_fein IS NOT NULL AND trim(employer_fein) <> '' AND period_start IS NOT NULL
),
ppp AS (
  SELECT person_key AS person_id, period_start AS payer_plan_period_start_date,
         period_end AS payer_plan_period_end_date, insurer_fein AS payer_source_value,
         claim_administrator_name AS plan_source_value, claim_administrator_fein AS sponsor_source_value,
         claim_administrator_claim AS family_source_value,
         CASE WHEN claim_type = 'institutional' THEN contract_type_code END AS stop_reason_source_value
  FROM h WHERE (insurer_fein IS NOT NULL OR claim_administrator_fein IS NOT NULL) AND period_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_key, insurer_fein, claim_administrator_name, period_start
                             ORDER BY period_end DESC NULLS LAST, row_id) = 1
),
cost_bill AS (
  SELECT visit.visit_occurrence_id AS cost_event_id, 'Visit' AS cost_domain_id,
         h.type_concept_id AS cost_type_concept_id, 44818668 AS currency_concept_id,
         {money_text("h.total_charge_per_bill")} AS total_charge, {money_text("h.total_amount_paid_per_bill")} AS total_paid,
         {money_text("h.total_amount_paid_per_bill")} AS paid_by_payer, CAST(0 AS DECIMAL(18,2)) AS paid_by_patient,
         CAST(NULL AS DECIMAL(18,2)) AS amount_allowed, CAST(coalesce(drg.id, 0) AS INT) AS drg_concept_id,
         CASE WHEN h.claim_type = 'institutional' THEN h.diagnosis_related_group_code END AS drg_source_value,
         visit.person_id, visit.visit_start_date
  FROM visit JOIN h USING (row_id)
  LEFT JOIN (SELECT concept_code, min(concept_id) AS id FROM concept WHERE vocabulary_id = 'DRG'
             AND standard_concept = 'S' AND invalid_reason IS NULL GROUP BY 1) drg
    ON drg.concept_code = CASE WHEN h.claim_type = 'institutional' THEN h.diagnosis_related_group_code END
),
cost_line AS (
  SELECT l.row_id, d.visit_detail_id AS cost_event_id, 'Visit Detail' AS cost_domain_id,
         {money_text("CASE WHEN l.claim_type = 'pharmacy' THEN l.drugs_supplies_billed_amount ELSE l.total_charge_per_line END")}
           AS total_charge,
         {money_text("l.total_amount_paid_per_line")} AS total_paid,
         CAST({money_text("CASE WHEN l.claim_type = 'pharmacy' THEN l.drugs_supplies_billed_amount ELSE l.total_charge_per_line END")}
              - CASE WHEN l.claim_type = 'pharmacy'
                     THEN {" + ".join(f"coalesce({money_text(f'l.service_adjustment_amount_{i}')}, 0)" for i in range(1, 6))}
                     ELSE coalesce({money_text("l.service_adjustment_amount")}, 0) END AS DECIMAL(18,2)) AS amount_allowed,
         CASE WHEN l.claim_type = 'pharmacy' THEN {money_text("l.drugs_supplies_dispensing")} END AS paid_dispensing_fee,
         CAST(coalesce(rev.id, 0) AS INT) AS revenue_code_concept_id,
         CASE WHEN l.claim_type = 'institutional' THEN l.revenue_billed_code END AS revenue_code_source_value,
         {_TYPE.replace("claim_type", "l.claim_type")} AS cost_type_concept_id
  FROM bill_lines l
  LEFT JOIN detail d ON d.visit_detail_source_value = l.row_id
  LEFT JOIN (SELECT concept_code, min(concept_id) AS id FROM concept WHERE vocabulary_id = 'Revenue Code'
             AND standard_concept = 'S' AND invalid_reason IS NULL GROUP BY 1) rev
    ON rev.concept_code = CASE WHEN l.claim_type = 'institutional' THEN l.revenue_billed_code END
  WHERE (CASE WHEN l.claim_type = 'pharmacy' THEN l.drugs_supplies_billed_amount ELSE l.total_charge_per_line END) IS NOT NULL
     OR l.total_amount_paid_per_line IS NOT NULL
),
person AS (
  SELECT person_key AS person_id, CAST(coalesce(g.id, 0) AS INT) AS gender_concept_id,
         CAST(year(b) AS INT) AS year_of_birth, CAST(month(b) AS INT) AS month_of_birth, CAST(day(b) AS INT) AS day_of_birth,
         CAST(b AS TIMESTAMP) AS birth_datetime, CAST(NULL AS INT) AS race_concept_id, CAST(NULL AS INT) AS ethnicity_concept_id,
         home_location_key AS location_id, care_site_key AS care_site_id,
         patient_account_number AS person_source_value, employee_gender_code AS gender_source_value
  FROM (SELECT *, {D("employee_date_of_birth")} AS b FROM h
        QUALIFY row_number() OVER (PARTITION BY person_key ORDER BY
          (patient_account_number IS NULL OR trim(patient_account_number) = ''), b IS NULL,
          NOT coalesce(employee_gender_code IN ('M', 'F'), false), row_id) = 1) p
  LEFT JOIN (SELECT concept_code, min(concept_id) AS id FROM concept WHERE vocabulary_id = 'Gender'
             AND domain_id = 'Gender' GROUP BY 1) g ON g.concept_code = p.employee_gender_code
),
locs AS (
  SELECT facility_location_key AS location_id, facility_primary_address AS address_1,
         CASE WHEN claim_type = 'professional' THEN facility_secondary_address END AS address_2,
         facility_city AS city, facility_state_code AS state, facility_postal_code AS zip,
         facility_country_code AS country, row_id FROM h
  UNION ALL
  SELECT home_location_key, NULL, NULL, employee_mailing_city, employee_mailing_state_code,
         employee_mailing_postal_code, employee_mailing_country, row_id FROM h
),
location AS (
  SELECT location_id, address_1, address_2, city, state, zip,
         CASE WHEN country IS NOT NULL AND trim(country) <> '' THEN 42046186 END AS country_concept_id,
         country AS country_source_value
  FROM locs QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY
    (address_1 IS NULL OR trim(address_1) = ''), (city IS NULL OR trim(city) = ''), (zip IS NULL OR trim(zip) = ''),
    address_1 NULLS FIRST, city NULLS FIRST, zip NULLS FIRST, row_id) = 1
),
dx AS (
  SELECT *, code FROM (
    SELECT kh.*, x.slot, x.code, x.prio FROM kh, LATERAL (VALUES
      ('principal', kh.principal_diagnosis_code, 0), ('admitting', kh.admitting_diagnosis_code, 1),
      ('first', kh.first_icd_9cm_or_icd_10cm, 2), ('second', kh.second_icd_9cm_or_icd_10cm, 3),
      ('third', kh.third_icd_9cm_or_icd_10cm, 4), ('fourth', kh.fourth_icd_9cm_or_icd_10cm, 5),
      ('fifth', kh.fifth_icd_9cm_or_icd_10cm, 6)) x(slot, code, prio)
    WHERE x.code IS NOT NULL AND (kh.claim_type = 'institutional' OR x.prio >= 2)
  )
  QUALIFY claim_type <> 'institutional' OR row_number() OVER (PARTITION BY row_id, code ORDER BY prio) = 1
),
icd_domain AS (SELECT concept_code AS code, arg_min(domain_id, concept_id) AS domain_id FROM concept
               WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM') GROUP BY 1),
line_domain AS (SELECT concept_code AS code, arg_min(domain_id, concept_id) AS domain_id,
                       arg_min(vocabulary_id, concept_id) AS vocabulary_id FROM concept
                WHERE vocabulary_id IN ('CPT4', 'HCPCS') GROUP BY 1),
dxr AS (SELECT dx.*, icd_domain.domain_id FROM dx JOIN icd_domain USING (code)),
shifted AS (SELECT *, billing_provider_last_name AS code FROM kh
            WHERE claim_type = 'institutional' AND length(billing_provider_state_code) > 2
              AND billing_provider_last_name IS NOT NULL),
lc AS (SELECT lb.*, lb.hcpcs_line_procedure_billed AS code, line_domain.domain_id, line_domain.vocabulary_id AS code_vocabulary,
              did.visit_detail_id
       FROM lb JOIN line_domain ON line_domain.code = lb.hcpcs_line_procedure_billed JOIN did USING (detail_key)
       WHERE lb.claim_type IN ('institutional', 'professional')),
cmap_condition AS ({_cmap('Condition')}),
cmap_procedure AS ({_cmap('Procedure')}),
cmap_drug AS ({_cmap('Drug')}),
cmap_device AS ({_cmap('Device')}),
cmap_measurement AS ({_cmap('Measurement')}),
conditions AS (
  SELECT c.person_key AS person_id, CAST(coalesce(m.std, 0) AS INT) AS condition_concept_id,
         c.period_start AS condition_start_date, c.period_end AS condition_end_date,
         CASE WHEN c.claim_type = 'institutional' THEN 32855 ELSE 32873 END AS condition_type_concept_id,
         CASE c.slot WHEN 'principal' THEN 32902 WHEN 'admitting' THEN 32890 ELSE 32893 END AS condition_status_concept_id,
         c.provider_key AS provider_id, c.visit_occurrence_id, c.code AS condition_source_value,
         CAST(m.src AS INT) AS condition_source_concept_id
  FROM (SELECT row_id, claim_type, person_key, provider_key, visit_occurrence_id, period_start, period_end, slot, code
        FROM dxr WHERE domain_id = 'Condition'
        UNION ALL
        SELECT row_id, claim_type, person_key, provider_key, visit_occurrence_id, period_start, period_end, 'recovered', code
        FROM shifted s WHERE code IN (SELECT concept_code FROM concept WHERE domain_id = 'Condition'
                                      AND vocabulary_id IN ('ICD9CM', 'ICD10CM'))
          AND NOT coalesce(list_contains([principal_diagnosis_code, admitting_diagnosis_code, first_icd_9cm_or_icd_10cm,
              second_icd_9cm_or_icd_10cm, third_icd_9cm_or_icd_10cm, fourth_icd_9cm_or_icd_10cm,
              fifth_icd_9cm_or_icd_10cm], code), false)) c
  LEFT JOIN cmap_condition m ON m.code = c.code
  WHERE c.period_start IS NOT NULL
),
procedures AS (
  SELECT DISTINCT * FROM (
    SELECT person_key AS person_id, slot_date AS procedure_date, period_end AS procedure_end_date,
           32855 AS procedure_type_concept_id, CAST(NULL AS VARCHAR) AS modifier_source_value, 1 AS quantity,
           provider_key AS provider_id, visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id, code AS procedure_source_value
    FROM (SELECT kh.*, x.code, {D('x.d')} AS slot_date FROM kh, LATERAL (VALUES
            (kh.icd_9cm_or_icd_10cm_principal, kh.principal_procedure_date),
            (kh.first_icd_9cm_or_icd_10cm_1, kh.first_procedure_date),
            (kh.second_icd_9cm_or_icd_10cm_1, kh.second_procedure_date),
            (kh.third_icd_9cm_or_icd_10cm_1, kh.third_procedure_date),
            (kh.fourth_icd_9cm_or_icd_10cm_1, kh.fourth_procedure_date)) x(code, d)
          WHERE kh.claim_type = 'institutional' AND x.code IS NOT NULL
            AND x.code IN (SELECT concept_code FROM concept WHERE vocabulary_id IN ('ICD10PCS', 'ICD9Proc')
                           AND domain_id = 'Procedure'))
    UNION ALL
    SELECT person_key, period_start, period_end, 32855, NULL, 1, provider_key, visit_occurrence_id, NULL, code
    FROM shifted WHERE code IN (SELECT concept_code FROM concept WHERE domain_id = 'Procedure'
                                AND vocabulary_id IN ('ICD9Proc', 'ICD10PCS', 'CPT4', 'HCPCS'))
      AND NOT coalesce(list_contains([icd_9cm_or_icd_10cm_principal, first_icd_9cm_or_icd_10cm_1,
          second_icd_9cm_or_icd_10cm_1, third_icd_9cm_or_icd_10cm_1, fourth_icd_9cm_or_icd_10cm_1], code), false)
    UNION ALL
    SELECT person_key, start_date, end_date, 32854,
           CASE WHEN claim_type = 'institutional'
                THEN concat_ws('|', first_hcpcs_modifier_billed, second_hcpcs_modifier_billed, third_hcpcs_modifier_billed)
                ELSE concat_ws('|', first_hcpcs_modifier_billed, second_hcpcs_modifier_billed,
                               third_hcpcs_modifier_billed, fourth_hcpcs_modifier_billed) END,
           CAST(round(TRY_CAST(days_units_billed AS DECIMAL(38,6))) AS INT), provider_key, visit_occurrence_id,
           visit_detail_id, code
    FROM lc WHERE domain_id = 'Procedure')
  WHERE procedure_date IS NOT NULL
),
drugs AS (
  SELECT d.*, CAST(coalesce(m.std, 0) AS INT) AS drug_concept_id, CAST(m.src AS INT) AS drug_source_concept_id
  FROM (
    SELECT person_key AS person_id, visit_detail_id, start_date,
           coalesce(start_date + CAST(round(TRY_CAST(drugs_supplies_number_of AS DECIMAL(38,6))) AS INT), period_end) AS end_date,
           CAST(NULL AS DATE) AS verbatim_end_date, 32869 AS drug_type_concept_id,
           TRY_CAST(drugs_supplies_quantity AS DOUBLE) AS quantity,
           CAST(round(TRY_CAST(drugs_supplies_number_of AS DECIMAL(38,6))) AS INT) AS days_supply,
           ndc_billed_code AS drug_source_value
    FROM (SELECT lb.*, did.visit_detail_id, one.period_end FROM lb JOIN did USING (detail_key)
          JOIN one ON one.claim_type = lb.claim_type AND one.period = lb.period AND one.bill_id = lb.bill_id)
    WHERE claim_type = 'pharmacy'
    UNION ALL
    SELECT person_key, visit_detail_id, start_date,
           coalesce(greatest({D('service_line_to_date')}, start_date + CAST(round(TRY_CAST(days_units_billed AS DECIMAL(38,6))) AS INT)),
                    end_date_fallback),
           {D('service_line_to_date')}, 32854, NULL,
           CAST(round(TRY_CAST(days_units_billed AS DECIMAL(38,6))) AS INT), code
    FROM (SELECT lc.*, one.period_end AS end_date_fallback FROM lc
          JOIN one ON one.claim_type = lc.claim_type AND one.period = lc.period AND one.bill_id = lc.bill_id)
    WHERE domain_id = 'Drug' AND code_vocabulary = 'HCPCS'
  ) d LEFT JOIN cmap_drug m ON m.code = d.drug_source_value
  WHERE d.start_date IS NOT NULL
),
bill_costs AS (SELECT *, {_LABEL} AS claim_type_label FROM cost_bill WHERE total_charge > 0)
"""


def cdm_query(final: str) -> str:
    final = final.lstrip()
    if final.startswith("WITH "):
        return f"WITH {CTES},\n{final[5:]}"
    return f"WITH {CTES}\n{final}"


def _bucket(expr: str, edges) -> str:
    parts = " ".join(f"WHEN {expr} <= {u} THEN '{label}'" for u, label in edges if u is not None)
    last = next((label for u, label in edges if u is None), None)
    return f"CASE {parts} ELSE {repr(last) if last else 'NULL'} END"


CDM_VISIT_OCCURRENCE_SQL = cdm_query(
    "SELECT visit_occurrence_id, person_id, visit_concept_id, visit_start_date, visit_start_datetime, "
    "visit_end_date, visit_end_datetime, visit_type_concept_id, provider_id, care_site_id, visit_source_value, "
    "admitted_from_concept_id, visit_source_concept_id FROM visit"
)
CDM_VISIT_DETAIL_SQL = cdm_query("SELECT * FROM detail")
INJURY_DATE_OBSERVATIONS_SQL = cdm_query("SELECT * FROM injury")
EMPLOYER_OBSERVATIONS_SQL = cdm_query("SELECT * FROM employer")
CDM_PAYER_PLAN_PERIOD_SQL = cdm_query("SELECT * FROM ppp")
CDM_COST_BILL_SQL = cdm_query(
    "SELECT cost_event_id, cost_domain_id, cost_type_concept_id, currency_concept_id, total_charge, total_paid, "
    "paid_by_payer, paid_by_patient, amount_allowed, drg_concept_id, drg_source_value FROM cost_bill"
)
CDM_COST_LINE_SQL = cdm_query(
    "SELECT row_id, cost_event_id, cost_domain_id, total_charge, total_paid, amount_allowed, paid_dispensing_fee, "
    "revenue_code_concept_id, revenue_code_source_value FROM cost_line"
)
CDM_PERSON_SQL = cdm_query("SELECT * FROM person")
CDM_LOCATION_SQL = cdm_query("SELECT * FROM location")

VISITS_BY_YEAR_SQL = cdm_query(
    "SELECT CAST(year(visit_start_date) AS INT) AS year, count(*) AS visits FROM visit GROUP BY 1"
)
VISIT_SEASONALITY_SQL = cdm_query(
    "SELECT CAST(month(visit_start_date) AS INT) AS month, count(*) AS visits FROM visit GROUP BY 1"
)
VISIT_UTILIZATION_SQL = cdm_query(
    "SELECT " + _bucket("n", ((1, "1 visit"), (5, "2-5 visits"), (10, "6-10"), (20, "11-20"), (None, "20+")))
    + " AS bucket, count(*) AS patients FROM (SELECT person_id, count(*) AS n FROM visit GROUP BY 1) GROUP BY 1"
)
VISIT_DURATION_SQL = cdm_query(
    "SELECT CASE WHEN len = 0 THEN 'Same day' WHEN len BETWEEN 1 AND 3 THEN '1-3 days' "
    "WHEN len BETWEEN 4 AND 7 THEN '4-7 days' WHEN len BETWEEN 8 AND 30 THEN '8-30 days' ELSE '30+ days' END AS bucket, "
    "count(*) AS visits FROM (SELECT date_diff('day', visit_start_date, visit_end_date) AS len FROM visit "
    "WHERE visit_end_date IS NOT NULL) GROUP BY 1"
)
TREATMENT_EPISODE_LENGTH_SQL = cdm_query(
    "SELECT " + _bucket("span", ((0, "Single visit"), (30, "< 1 month"), (90, "1-3 months"), (180, "3-6 months"),
                                 (365, "6-12 months"), (None, "1+ year")))
    + " AS bucket, count(*) AS patients, round(avg(n), 1) AS avg_visits FROM (SELECT person_id, "
    "date_diff('day', min(visit_start_date), max(visit_start_date)) AS span, count(*) AS n FROM visit GROUP BY 1) GROUP BY 1"
)
PROVIDER_CASELOADS_SQL = cdm_query(
    "SELECT " + _bucket("p", ((1, "1 patient"), (5, "2-5 patients"), (20, "6-20 patients"), (100, "21-100 patients"),
                              (None, "100+ patients")))
    + " AS bucket, count(*) AS providers FROM (SELECT provider_id, count(DISTINCT person_id) AS p FROM visit "
    "WHERE provider_id IS NOT NULL GROUP BY 1) GROUP BY 1"
)
PROVIDER_CONCENTRATION_SQL = cdm_query(
    "SELECT CAST(coalesce(sum(p), 0) AS BIGINT) AS top5_patients, (SELECT count(*) FROM person) AS persons, "
    "100.0 * coalesce(sum(p), 0) / (SELECT count(*) FROM person) AS share_pct FROM (SELECT provider_id, "
    "count(DISTINCT person_id) AS p FROM visit WHERE provider_id IS NOT NULL GROUP BY 1 ORDER BY p DESC, provider_id LIMIT 5)"
)
GENDER_DISTRIBUTION_SQL = cdm_query(
    "SELECT CASE gender_source_value WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender, "
    "count(*) AS patients FROM person GROUP BY 1"
)
BIRTH_DECADES_SQL = cdm_query(
    "SELECT CAST(floor(year_of_birth / 10) * 10 AS INT) AS decade, count(*) AS patients FROM person "
    "WHERE year_of_birth BETWEEN 1930 AND 2005 GROUP BY 1"
)
TOP_CITIES_SQL = cdm_query(
    "SELECT city, state, count(*) AS locations FROM location WHERE city IS NOT NULL AND state IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY locations DESC, city, state LIMIT 20"
)
TOP_STATES_SQL = cdm_query(
    "SELECT state, count(*) AS locations FROM location WHERE state IS NOT NULL GROUP BY 1 "
    "ORDER BY locations DESC, state LIMIT 10"
)
TOP_EMPLOYERS_SQL = cdm_query(
    "SELECT value_as_string AS fein, count(DISTINCT person_id) AS patients, count(*) AS bills FROM employer "
    "GROUP BY 1 ORDER BY patients DESC, bills DESC, fein LIMIT 15"
)
TOP_CARRIERS_SQL = cdm_query(
    "SELECT plan_source_value AS carrier, count(DISTINCT person_id) AS patients, count(*) AS policies FROM ppp "
    "WHERE plan_source_value IS NOT NULL AND trim(plan_source_value) <> '' GROUP BY 1 "
    "ORDER BY patients DESC, policies DESC, carrier LIMIT 15"
)
_NAMED_PLANS = (
    "FROM ppp WHERE plan_source_value IS NOT NULL AND trim(plan_source_value) <> '' "
    "AND payer_plan_period_start_date IS NOT NULL"
)
TOP_CARRIERS_BY_YEAR_SQL = cdm_query(
    "SELECT c.year, carrier, patients, policies, round(100.0 * patients / persons, 1) AS share_pct FROM ("
    "SELECT year(payer_plan_period_start_date) AS year, plan_source_value AS carrier, "
    "count(DISTINCT person_id) AS patients, count(*) AS policies, "
    "row_number() OVER (PARTITION BY year(payer_plan_period_start_date) "
    "ORDER BY count(DISTINCT person_id) DESC, count(*) DESC, plan_source_value) AS rk "
    + _NAMED_PLANS + " GROUP BY 1, 2) c JOIN ("
    "SELECT year(payer_plan_period_start_date) AS year, count(DISTINCT person_id) AS persons "
    + _NAMED_PLANS + " GROUP BY 1) t ON c.year = t.year WHERE rk <= 15"
)
INJURY_TO_FIRST_VISIT_SQL = cdm_query(
    "SELECT " + _bucket("delay", ((1, "0-1 days"), (7, "2-7 days"), (14, "8-14 days"), (30, "15-30 days"),
                                  (90, "1-3 months"), (365, "3-12 months"), (None, "1+ year")))
    + " AS bucket, count(*) AS patients, round(avg(delay), 1) AS avg_days FROM ("
    "SELECT date_diff('day', i.injury, f.first) AS delay FROM "
    "(SELECT person_id, min(observation_date) AS injury FROM injury GROUP BY 1) i JOIN "
    "(SELECT person_id, min(visit_start_date) AS first FROM visit GROUP BY 1) f USING (person_id)) "
    "WHERE delay >= 0 GROUP BY 1"
)
COST_SUMMARY_SQL = cdm_query(
    "SELECT count(*) AS bills, CAST(sum(total_charge) AS DECIMAL(38,2)) AS total_charged, "
    "CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_paid, avg(CAST(total_charge AS DOUBLE)) AS mean_charge, "
    "quantile_cont(CAST(total_charge AS DOUBLE), 0.5) AS median_charge, "
    "100.0 * CAST(sum(total_paid) AS DOUBLE) / CAST(sum(total_charge) AS DOUBLE) AS paid_pct FROM bill_costs"
)
CHARGE_DISTRIBUTION_SQL = cdm_query(
    "SELECT CASE WHEN total_charge < 100 THEN '$0-99' WHEN total_charge < 500 THEN '$100-499' "
    "WHEN total_charge < 1000 THEN '$500-999' WHEN total_charge < 5000 THEN '$1K-5K' "
    "WHEN total_charge < 10000 THEN '$5K-10K' WHEN total_charge < 50000 THEN '$10K-50K' ELSE '$50K+' END AS bucket, "
    "count(*) AS bills FROM bill_costs GROUP BY 1"
)
COST_BY_CLAIM_TYPE_SQL = cdm_query(
    "SELECT claim_type_label AS claim_type, count(*) AS bills, CAST(sum(total_charge) AS DECIMAL(38,2)) AS total_charged, "
    "avg(CAST(total_charge AS DOUBLE)) AS mean_charge FROM bill_costs GROUP BY 1"
)
COST_BY_YEAR_AND_TYPE_SQL = cdm_query(
    "SELECT CAST(year(visit_start_date) AS INT) AS year, claim_type_label AS claim_type, "
    "CAST(sum(total_charge) AS DECIMAL(38,2)) AS charged, CAST(sum(total_paid) AS DECIMAL(38,2)) AS paid "
    "FROM bill_costs GROUP BY GROUPING SETS ((year(visit_start_date), claim_type_label), (year(visit_start_date)))"
)
EMPLOYER_COST_BURDEN_SQL = cdm_query(
    "SELECT e.fein, count(DISTINCT e.person_id) AS workers, CAST(sum(s.charged) AS DECIMAL(38,2)) AS charged, "
    "CAST(sum(s.paid) AS DECIMAL(38,2)) AS paid FROM (SELECT DISTINCT value_as_string AS fein, person_id FROM employer) e "
    "LEFT JOIN (SELECT person_id, sum(total_charge) AS charged, sum(total_paid) AS paid FROM cost_bill "
    "WHERE total_paid IS NOT NULL GROUP BY 1) s USING (person_id) GROUP BY 1 ORDER BY paid DESC NULLS LAST, fein LIMIT 15"
)
VISIT_TYPES_SQL = cdm_query(
    "SELECT coalesce(c.concept_name, 'Unknown') AS visit_type, count(*) AS visits FROM visit "
    "LEFT JOIN concept c ON c.concept_id = visit.visit_concept_id GROUP BY 1 ORDER BY visits DESC, visit_type LIMIT 8"
)

REFERENCE = {
    "cdm_visit_occurrence": CDM_VISIT_OCCURRENCE_SQL,
    "cdm_visit_detail": CDM_VISIT_DETAIL_SQL,
    "injury_date_observations": INJURY_DATE_OBSERVATIONS_SQL,
    "employer_observations": EMPLOYER_OBSERVATIONS_SQL,
    "cdm_payer_plan_period": CDM_PAYER_PLAN_PERIOD_SQL,
    "cdm_cost_bill": CDM_COST_BILL_SQL,
    "cdm_cost_line": CDM_COST_LINE_SQL,
    "cdm_person": CDM_PERSON_SQL,
    "cdm_location": CDM_LOCATION_SQL,
    "visits_by_year": VISITS_BY_YEAR_SQL,
    "visit_seasonality": VISIT_SEASONALITY_SQL,
    "visit_utilization": VISIT_UTILIZATION_SQL,
    "visit_duration": VISIT_DURATION_SQL,
    "treatment_episode_length": TREATMENT_EPISODE_LENGTH_SQL,
    "provider_caseloads": PROVIDER_CASELOADS_SQL,
    "provider_concentration": PROVIDER_CONCENTRATION_SQL,
    "gender_distribution": GENDER_DISTRIBUTION_SQL,
    "birth_decades": BIRTH_DECADES_SQL,
    "top_cities": TOP_CITIES_SQL,
    "top_states": TOP_STATES_SQL,
    "top_employers": TOP_EMPLOYERS_SQL,
    "top_carriers": TOP_CARRIERS_SQL,
    "top_carriers_by_year": TOP_CARRIERS_BY_YEAR_SQL,
    "injury_to_first_visit": INJURY_TO_FIRST_VISIT_SQL,
    "cost_summary": COST_SUMMARY_SQL,
    "charge_distribution": CHARGE_DISTRIBUTION_SQL,
    "cost_by_claim_type": COST_BY_CLAIM_TYPE_SQL,
    "cost_by_year_and_type": COST_BY_YEAR_AND_TYPE_SQL,
    "employer_cost_burden": EMPLOYER_COST_BURDEN_SQL,
    "visit_types": VISIT_TYPES_SQL,
}


def _route_case() -> str:
    parts = []
    for cid, words in ROUTE_RULES:
        cond = " OR ".join(f"contains(lower(f.concept_name), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN {cid}")
    return "CASE " + " ".join(parts) + " END"


_OPIOID = " OR ".join(f"contains(lower(concept_name), '{w}')" for w in OPIOID_WORDS)

_DRUG_EXTRAS = f"""
route AS (
  SELECT d.concept_id AS drug_concept_id, CAST(coalesce(rt.route_id, {_route_case()}) AS INT) AS route_concept_id,
         f.concept_name AS route_source_value
  FROM (SELECT concept_id FROM concept WHERE vocabulary_id = 'RxNorm' AND standard_concept = 'S') d
  LEFT JOIN (SELECT concept_id_1, min(concept_id_2) AS form_id FROM concept_relationship
             WHERE relationship_id = 'RxNorm has dose form' GROUP BY 1) fm ON fm.concept_id_1 = d.concept_id
  LEFT JOIN concept f ON f.concept_id = fm.form_id
  LEFT JOIN (SELECT r.concept_id_1, min(r.concept_id_2) AS route_id FROM concept_relationship r
             JOIN concept c ON c.concept_id = r.concept_id_2 AND c.domain_id = 'Route' AND c.standard_concept = 'S'
             WHERE r.relationship_id = 'Has route of admin' GROUP BY 1) rt ON rt.concept_id_1 = fm.form_id
),
unit AS (
  SELECT s.drug_concept_id,
         CASE WHEN a_id IS NOT NULL THEN a.concept_name
              WHEN n_id IS NOT NULL THEN CASE WHEN d_val IS NOT NULL THEN concat_ws('/', n.concept_name, dn.concept_name)
                                              ELSE n.concept_name END END AS dose_unit_source_value
  FROM (SELECT drug_concept_id, amount_unit_concept_id AS a_id, numerator_unit_concept_id AS n_id,
               denominator_unit_concept_id AS d_id, denominator_value AS d_val FROM drug_strength
        QUALIFY row_number() OVER (PARTITION BY drug_concept_id ORDER BY ingredient_concept_id) = 1) s
  LEFT JOIN concept a ON a.concept_id = s.a_id LEFT JOIN concept n ON n.concept_id = s.n_id
  LEFT JOIN concept dn ON dn.concept_id = s.d_id
),
ingr AS (SELECT DISTINCT a.ancestor_concept_id, a.descendant_concept_id FROM concept_ancestor a
         JOIN concept c ON c.concept_id = a.ancestor_concept_id AND c.vocabulary_id = 'RxNorm'
              AND c.concept_class_id = 'Ingredient'),
"""


def drug_query(final: str, variant: str = "cdm") -> str:
    """Drug-side statements: exposures with route and unit, ingredient
    fills of the variant, episodes, eras and PDC, then ``final``."""
    if variant == "cdm":
        supply, keep = "days_supply", "days_supply >= 0"
    else:
        supply, keep = "coalesce(days_supply, 0)", "coalesce(days_supply, 0) BETWEEN 0 AND 365"
    eras = f"""
fills AS (
  SELECT d.person_id, i.ancestor_concept_id AS ingredient_concept_id, d.start_date,
         coalesce(d.end_date, CASE WHEN {supply} <> 0 THEN d.start_date + {supply} END, d.start_date + 1) AS end_date
  FROM drugs d JOIN ingr i ON i.descendant_concept_id = d.drug_concept_id
  WHERE d.drug_concept_id <> 0 AND {keep}
),
f1 AS (SELECT *, max(end_date) OVER (PARTITION BY person_id, ingredient_concept_id ORDER BY start_date, end_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM fills),
f2 AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY person_id, ingredient_concept_id ORDER BY start_date, end_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM f1),
episodes AS (SELECT person_id, ingredient_concept_id, min(start_date) AS start_date, max(end_date) AS end_date,
                    CAST(count(*) AS INT) AS fills, CAST(date_diff('day', min(start_date), max(end_date)) AS INT) AS days_exposed
             FROM f2 GROUP BY person_id, ingredient_concept_id, ep),
e1 AS (SELECT *, max(end_date) OVER (PARTITION BY person_id, ingredient_concept_id ORDER BY start_date, end_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM episodes),
e2 AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 30 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY person_id, ingredient_concept_id ORDER BY start_date, end_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS era FROM e1),
drug_era AS (SELECT person_id, ingredient_concept_id AS drug_concept_id, min(start_date) AS drug_era_start_date,
                    max(end_date) AS drug_era_end_date, CAST(sum(fills) AS INT) AS drug_exposure_count,
                    CAST(date_diff('day', min(start_date), max(end_date)) - sum(days_exposed) AS INT) AS gap_days
             FROM e2 GROUP BY person_id, ingredient_concept_id, era),
pdc AS (SELECT person_id, drug_concept_id AS ingredient_concept_id, drug_era_start_date AS era_start_date,
               drug_era_end_date AS era_end_date, gap_days,
               CAST(date_diff('day', drug_era_start_date, drug_era_end_date) + 1 AS INT) AS era_length_days,
               round_even(100.0 * (date_diff('day', drug_era_start_date, drug_era_end_date) + 1 - gap_days)
                          / (date_diff('day', drug_era_start_date, drug_era_end_date) + 1), 2) AS pdc,
               drug_exposure_count
        FROM drug_era)
"""
    return f"WITH {CTES},{_DRUG_EXTRAS}{eras}\n{final}"


CDM_PROCEDURE_OCCURRENCE_SQL = cdm_query(
    """SELECT p.person_id, CAST(coalesce(m.std, 0) AS INT) AS procedure_concept_id, p.procedure_date, p.procedure_end_date,
         p.procedure_type_concept_id, CAST(coalesce(mod.id, 0) AS INT) AS modifier_concept_id, p.quantity,
         p.visit_occurrence_id, p.visit_detail_id, p.procedure_source_value, p.modifier_source_value
       FROM procedures p LEFT JOIN cmap_procedure m ON m.code = p.procedure_source_value
       LEFT JOIN (SELECT concept_code, min(concept_id) AS id FROM concept WHERE vocabulary_id IN ('HCPCS', 'CPT4')
                  AND invalid_reason IS NULL GROUP BY 1) mod ON mod.concept_code = p.modifier_source_value"""
)
CDM_DRUG_EXPOSURE_SQL = drug_query(
    """SELECT d.person_id, d.drug_concept_id, d.start_date AS drug_exposure_start_date,
         d.end_date AS drug_exposure_end_date, d.verbatim_end_date, d.drug_type_concept_id, 0 AS refills, d.quantity,
         d.days_supply, route.route_concept_id, d.visit_detail_id, d.drug_source_value, route.route_source_value,
         unit.dose_unit_source_value
       FROM drugs d LEFT JOIN route USING (drug_concept_id) LEFT JOIN unit USING (drug_concept_id)"""
)
CDM_DEVICE_EXPOSURE_SQL = cdm_query(
    """SELECT person_key AS person_id, CAST(coalesce(m.std, 0) AS INT) AS device_concept_id,
         start_date AS device_exposure_start_date, end_date AS device_exposure_end_date,
         CASE WHEN claim_type = 'institutional' THEN 32854 ELSE 32872 END AS device_type_concept_id, 1 AS quantity,
         visit_occurrence_id, visit_detail_id, lc.code AS device_source_value, CAST(m.src AS INT) AS device_source_concept_id
       FROM lc LEFT JOIN cmap_device m ON m.code = lc.code
       WHERE domain_id = 'Device' AND code_vocabulary = 'HCPCS' AND start_date IS NOT NULL"""
)
CDM_MEASUREMENT_SQL = cdm_query(
    f"""SELECT x.person_key AS person_id, CAST(coalesce(m.std, 0) AS INT) AS measurement_concept_id,
         x.d AS measurement_date, '00:00:00' AS measurement_time, x.t AS measurement_type_concept_id,
         x.visit_occurrence_id, x.visit_detail_id, x.code AS measurement_source_value,
         CAST(m.src AS INT) AS measurement_source_concept_id
       FROM (SELECT DISTINCT * FROM (
               SELECT person_key, provider_key, visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
                      period_start AS d, 32855 AS t, code FROM dxr
               WHERE domain_id = 'Measurement' AND claim_type IN ('institutional', 'professional')
               UNION ALL
               SELECT person_key, provider_key, visit_occurrence_id, visit_detail_id,
                      {D("service_line_from_date")}, 32854, code FROM lc
               WHERE domain_id = 'Measurement' AND code_vocabulary = 'HCPCS')
             WHERE d IS NOT NULL) x
       LEFT JOIN cmap_measurement m ON m.code = x.code"""
)
CDM_CONDITION_ERA_SQL = cdm_query(
    """SELECT person_id, condition_concept_id, min(s) AS condition_era_start_date, max(e) AS condition_era_end_date,
         CAST(count(*) AS INT) AS condition_occurrence_count
       FROM (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + 30 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS era
             FROM (SELECT *, max(e) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
                   FROM (SELECT person_id, condition_concept_id, condition_start_date AS s,
                                greatest(coalesce(condition_end_date, condition_start_date + 1), condition_start_date) AS e
                         FROM conditions WHERE condition_concept_id <> 0)))
       GROUP BY person_id, condition_concept_id, era"""
)
CONTINUOUS_USE_EPISODES_SQL = drug_query("SELECT * FROM episodes")
CDM_DRUG_ERA_SQL = drug_query("SELECT * FROM drug_era")
PROPORTION_OF_DAYS_COVERED_SQL = drug_query(
    "SELECT person_id, ingredient_concept_id, era_start_date, era_end_date, gap_days, era_length_days, pdc FROM pdc",
    "adherence",
)
NON_ADHERENT_ERAS_SQL = drug_query(
    "SELECT person_id, ingredient_concept_id, era_start_date, era_end_date, pdc FROM pdc WHERE pdc >= 0 AND pdc < 80",
    "adherence",
)
OPIOID_ERA_DURATION_SQL = drug_query(
    f"""SELECT c.concept_name AS opioid, count(*) AS eras,
         round(avg(date_diff('day', drug_era_start_date, drug_era_end_date)), 1) AS avg_days,
         CAST(max(date_diff('day', drug_era_start_date, drug_era_end_date)) AS INT) AS max_days
       FROM drug_era JOIN concept c ON c.concept_id = drug_era.drug_concept_id WHERE {_OPIOID} GROUP BY 1"""
)
OPIOID_RATE_BY_YEAR_SQL = drug_query(
    f"""SELECT CAST(year(start_date) AS INT) AS year, count(*) AS total, count(*) FILTER (WHERE op) AS opioid,
         round(100.0 * count(*) FILTER (WHERE op) / count(*), 1) AS pct
       FROM (SELECT d.start_date, coalesce(({_OPIOID}), false) AS op FROM drugs d
             LEFT JOIN concept ON concept.concept_id = d.drug_concept_id) GROUP BY 1"""
)
OPIOID_ESCALATION_SQL = drug_query(
    "SELECT " + _bucket("n", ((1, "1 Rx"), (3, "2-3 Rx"), (6, "4-6 Rx"), (12, "7-12 Rx"), (None, "13+ Rx")))
    + f""" AS bucket, count(*) AS patients FROM (SELECT d.person_id, count(*) AS n FROM drugs d
         JOIN concept ON concept.concept_id = d.drug_concept_id WHERE {_OPIOID} GROUP BY 1) GROUP BY 1"""
)
INJURY_TO_FIRST_PRESCRIPTION_SQL = drug_query(
    "SELECT " + _bucket("delay", ((7, "0-7 days"), (30, "8-30 days"), (90, "1-3 months"), (365, "3-12 months"),
                                  (None, "1+ year")))
    + """ AS bucket, count(*) AS patients, round(avg(delay), 1) AS avg_days FROM (
         SELECT date_diff('day', i.injury, f.first) AS delay FROM
         (SELECT person_id, min(observation_date) AS injury FROM injury GROUP BY 1) i JOIN
         (SELECT person_id, min(start_date) AS first FROM drugs GROUP BY 1) f USING (person_id)) WHERE delay >= 0 GROUP BY 1"""
)
INJURY_TO_FIRST_PROCEDURE_SQL = cdm_query(
    "SELECT " + _bucket("delay", ((7, "0-7 days"), (30, "8-30 days"), (90, "1-3 months"), (365, "3-12 months"),
                                  (None, "1+ year")))
    + """ AS bucket, count(*) AS patients, round(avg(delay), 1) AS avg_days FROM (
         SELECT date_diff('day', i.injury, f.first) AS delay FROM
         (SELECT person_id, min(observation_date) AS injury FROM injury GROUP BY 1) i JOIN
         (SELECT person_id, min(procedure_date) AS first FROM procedures GROUP BY 1) f USING (person_id))
         WHERE delay >= 0 GROUP BY 1"""
)
ICD_TRANSITION_SQL = cdm_query(
    """SELECT CAST(year(condition_start_date) AS INT) AS year,
         CASE WHEN regexp_matches(condition_source_value, '[A-Z]') THEN 'ICD-10' ELSE 'ICD-9' END AS version,
         count(*) AS diagnoses FROM conditions GROUP BY 1, 2"""
)
TOP_DIAGNOSES_SQL = cdm_query(
    """SELECT condition_source_value AS code, coalesce(c.concept_name, condition_source_value) AS name,
         count(*) AS occurrences FROM conditions LEFT JOIN concept c ON c.concept_id = conditions.condition_concept_id
       GROUP BY 1, 2 ORDER BY occurrences DESC, code, name LIMIT 15"""
)
PATIENT_COMPLEXITY_SQL = cdm_query(
    "SELECT " + _bucket("n", ((1, "1"), (5, "2-5"), (15, "6-15"), (50, "16-50"), (None, "50+")))
    + " AS bucket, count(*) AS patients FROM (SELECT person_id, count(DISTINCT condition_concept_id) AS n "
    "FROM conditions GROUP BY 1) GROUP BY 1"
)

REFERENCE.update(
    {
        "cdm_procedure_occurrence": CDM_PROCEDURE_OCCURRENCE_SQL,
        "cdm_drug_exposure": CDM_DRUG_EXPOSURE_SQL,
        "cdm_device_exposure": CDM_DEVICE_EXPOSURE_SQL,
        "cdm_measurement": CDM_MEASUREMENT_SQL,
        "cdm_condition_era": CDM_CONDITION_ERA_SQL,
        "continuous_use_episodes": CONTINUOUS_USE_EPISODES_SQL,
        "cdm_drug_era": CDM_DRUG_ERA_SQL,
        "proportion_of_days_covered": PROPORTION_OF_DAYS_COVERED_SQL,
        "non_adherent_eras": NON_ADHERENT_ERAS_SQL,
        "opioid_era_duration": OPIOID_ERA_DURATION_SQL,
        "opioid_rate_by_year": OPIOID_RATE_BY_YEAR_SQL,
        "opioid_escalation": OPIOID_ESCALATION_SQL,
        "injury_to_first_prescription": INJURY_TO_FIRST_PRESCRIPTION_SQL,
        "injury_to_first_procedure": INJURY_TO_FIRST_PROCEDURE_SQL,
        "icd_transition": ICD_TRANSITION_SQL,
        "top_diagnoses": TOP_DIAGNOSES_SQL,
        "patient_complexity": PATIENT_COMPLEXITY_SQL,
    }
)



def _rules(col: str, rules, other=None) -> str:
    parts = []
    for label, words in rules:
        cond = " OR ".join(f"contains(lower({col}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    tail = f" ELSE '{other}'" if other else ""
    return "CASE " + " ".join(parts) + tail + " END"


_MEASUREMENTS = f"""
SELECT DISTINCT * FROM (
  SELECT person_key AS person_id, provider_key, visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
         period_start AS d, 32855 AS t, code FROM dxr
  WHERE domain_id = 'Measurement' AND claim_type IN ('institutional', 'professional')
  UNION ALL
  SELECT person_key, provider_key, visit_occurrence_id, visit_detail_id, {D("service_line_from_date")}, 32854, code
  FROM lc WHERE domain_id = 'Measurement' AND code_vocabulary = 'HCPCS')
WHERE d IS NOT NULL"""

_OBS_DATES = f"""
SELECT person_key AS person_id, period_start AS d FROM dxr
WHERE domain_id = 'Observation' AND claim_type IN ('institutional', 'professional')
UNION ALL
SELECT person_key, {D("service_line_from_date")} FROM lc WHERE domain_id = 'Observation' AND code_vocabulary = 'HCPCS'
UNION ALL
SELECT person_key, period_start FROM shifted
WHERE code IN (SELECT concept_code FROM concept WHERE domain_id = 'Observation'
               AND vocabulary_id IN ('ICD9CM', 'ICD10CM', 'CPT4', 'HCPCS'))
  AND NOT coalesce(list_contains([principal_diagnosis_code, admitting_diagnosis_code, first_icd_9cm_or_icd_10cm,
      second_icd_9cm_or_icd_10cm, third_icd_9cm_or_icd_10cm, fourth_icd_9cm_or_icd_10cm,
      fifth_icd_9cm_or_icd_10cm], code), false)
UNION ALL SELECT person_id, observation_date FROM injury
UNION ALL SELECT person_id, observation_date FROM employer"""

CDM_OBSERVATION_PERIOD_SQL = drug_query(
    f"""SELECT s.person_id, least(s.mn, i.inj) AS observation_period_start_date, s.mx AS observation_period_end_date,
         32855 AS period_type_concept_id
       FROM (SELECT person_id, min(d) AS mn, max(d) AS mx FROM (
               SELECT person_id, visit_start_date AS d FROM visit UNION ALL SELECT person_id, visit_end_date FROM visit
               UNION ALL SELECT person_id, condition_start_date FROM conditions
               UNION ALL SELECT person_id, condition_end_date FROM conditions
               UNION ALL SELECT person_id, start_date FROM drugs UNION ALL SELECT person_id, end_date FROM drugs
               UNION ALL SELECT person_id, procedure_date FROM procedures
               UNION ALL SELECT person_id, d FROM ({_MEASUREMENTS})
               UNION ALL SELECT person_id, d FROM ({_OBS_DATES})
               UNION ALL SELECT person_key, start_date FROM lc
                 WHERE domain_id = 'Device' AND code_vocabulary = 'HCPCS')
             WHERE d IS NOT NULL GROUP BY 1) s
       LEFT JOIN (SELECT person_id, min(observation_date) AS inj FROM injury GROUP BY 1) i USING (person_id)"""
)

_PREF = "CASE specimen_concept_id " + " ".join(f"WHEN {c} THEN {i}" for i, c in enumerate(SPECIMEN_PREFERENCE)) + f" ELSE {len(SPECIMEN_PREFERENCE)} END"

CDM_SPECIMEN_SQL = cdm_query(
    f"""SELECT x.code AS measurement_source_value, x.person_id, CAST(b.specimen_concept_id AS INT) AS specimen_concept_id,
         32856 AS specimen_type_concept_id, x.d AS specimen_date
       FROM (SELECT m.*, coalesce(cm.std, 0) AS mc FROM ({_MEASUREMENTS}) m LEFT JOIN cmap_measurement cm USING (code)) x
       JOIN (SELECT measurement_concept_id, specimen_concept_id FROM (
               SELECT DISTINCT r.measurement_concept_id, l.concept_id_2 AS specimen_concept_id
               FROM (SELECT ancestor_concept_id AS measurement_concept_id, descendant_concept_id AS sid FROM concept_ancestor
                     UNION SELECT concept_id, concept_id FROM concept) r
               JOIN concept_relationship l ON l.concept_id_1 = r.sid AND l.relationship_id = 'Has specimen'
               JOIN concept sc ON sc.concept_id = l.concept_id_2 AND sc.domain_id = 'Specimen' AND sc.standard_concept = 'S')
             QUALIFY row_number() OVER (PARTITION BY measurement_concept_id ORDER BY {_PREF}, specimen_concept_id) = 1) b
         ON b.measurement_concept_id = x.mc"""
)

TREATMENT_PATHWAYS_SQL = cdm_query(
    f"""WITH p AS (SELECT pr.person_id, pr.procedure_date, {_rules("c.concept_name", PATHWAY_CLASS_RULES)} AS cls
                   FROM procedures pr JOIN cmap_procedure m ON m.code = pr.procedure_source_value
                   JOIN concept c ON c.concept_id = m.std),
            per AS (SELECT person_id, min(procedure_date) FILTER (WHERE cls = 'Physical Therapy') AS pt,
                           min(procedure_date) FILTER (WHERE cls = 'Imaging') AS img,
                           min(procedure_date) FILTER (WHERE cls = 'Injection') AS inj FROM p WHERE cls IS NOT NULL GROUP BY 1)
       SELECT 'Imaging vs PT' AS comparison, count(*) FILTER (WHERE img IS NOT NULL AND pt IS NOT NULL) AS both,
              count(*) FILTER (WHERE img < pt) AS a_first,
              count(*) FILTER (WHERE img IS NOT NULL AND pt IS NOT NULL AND NOT img < pt) AS b_first FROM per
       UNION ALL
       SELECT 'Injection vs PT', count(*) FILTER (WHERE inj IS NOT NULL AND pt IS NOT NULL),
              count(*) FILTER (WHERE inj < pt),
              count(*) FILTER (WHERE inj IS NOT NULL AND pt IS NOT NULL AND NOT inj < pt) FROM per"""
)

INJURY_BODY_REGIONS_SQL = cdm_query(
    f"""SELECT {_rules("c.concept_name", BODY_REGION_RULES, BODY_REGION_OTHER)} AS region, count(*) AS diagnoses,
         count(DISTINCT person_id) AS patients
       FROM conditions JOIN concept c ON c.concept_id = conditions.condition_concept_id
       WHERE c.concept_name <> 'No matching concept' GROUP BY 1"""
)

PROCEDURE_COST_EFFICIENCY_SQL = cdm_query(
    f"""SELECT {_rules("c.concept_name", PROCEDURE_CATEGORY_RULES, PROCEDURE_CATEGORY_OTHER)} AS category,
         count(*) AS lines, round(avg(CAST(cl.total_charge AS DOUBLE)), 2) AS mean_charge,
         round(avg(CAST(cl.total_paid AS DOUBLE)), 2) AS mean_paid,
         round(100.0 * CAST(sum(cl.total_paid) AS DOUBLE) / CAST(sum(cl.total_charge) AS DOUBLE), 1) AS paid_rate
       FROM procedures p LEFT JOIN cmap_procedure m ON m.code = p.procedure_source_value
       LEFT JOIN concept c ON c.concept_id = coalesce(m.std, 0)
       JOIN cost_line cl ON cl.cost_event_id = p.visit_detail_id
       WHERE p.visit_detail_id IS NOT NULL GROUP BY 1"""
)

REVENUE_CYCLE_SQL = cdm_query(
    f"""SELECT claim_type, lines, charged, allowed, paid, writeoff,
         CASE WHEN charged > 0 THEN 100.0 * CAST(writeoff AS DOUBLE) / CAST(charged AS DOUBLE) ELSE 0.0 END AS writeoff_pct,
         CASE WHEN allowed > 0 THEN 100.0 * CAST(paid AS DOUBLE) / CAST(allowed AS DOUBLE) ELSE 0.0 END AS collection_pct
       FROM (SELECT {_LABEL.replace("cost_type_concept_id", "cl.cost_type_concept_id")} AS claim_type, count(*) AS lines,
                    CAST(sum(cl.total_charge) AS DECIMAL(38,2)) AS charged,
                    CAST(sum(cl.amount_allowed) AS DECIMAL(38,2)) AS allowed,
                    CAST(sum(cl.total_paid) AS DECIMAL(38,2)) AS paid,
                    CAST(sum(cl.total_charge) - sum(cl.amount_allowed) AS DECIMAL(38,2)) AS writeoff
             FROM cost_line cl JOIN detail d ON d.visit_detail_id = cl.cost_event_id
             WHERE cl.total_charge > 0 GROUP BY ROLLUP (1))"""
)

CONDITION_COOCCURRENCE_SQL = cdm_query(
    """WITH pn AS (SELECT DISTINCT conditions.person_id, c.concept_name AS name FROM conditions
                   JOIN concept c ON c.concept_id = conditions.condition_concept_id
                   WHERE conditions.condition_concept_id <> 0)
       SELECT a.name AS a, b.name AS b, count(*) AS patients FROM pn a JOIN pn b ON a.person_id = b.person_id AND a.name < b.name
       GROUP BY 1, 2 ORDER BY patients DESC, a, b LIMIT 12"""
)

TREATMENT_PAIRS_SQL = cdm_query(
    """WITH links AS (
         SELECT DISTINCT lb.visit_occurrence_id, lb.hcpcs_line_procedure_billed AS proc_code,
                CASE lb.first_diagnosis_pointer WHEN '1' THEN h.first_icd_9cm_or_icd_10cm
                     WHEN '2' THEN h.second_icd_9cm_or_icd_10cm WHEN '3' THEN h.third_icd_9cm_or_icd_10cm
                     WHEN '4' THEN h.fourth_icd_9cm_or_icd_10cm WHEN '5' THEN h.fifth_icd_9cm_or_icd_10cm END AS dx_code
         FROM lb JOIN h ON h.claim_type = lb.claim_type AND h.period = lb.period AND h.bill_id = lb.bill_id
         WHERE lb.claim_type = 'professional'),
       np AS (SELECT visit_occurrence_id, procedure_source_value AS proc_code, count(*) AS n FROM procedures GROUP BY 1, 2),
       nc AS (SELECT visit_occurrence_id, condition_source_value AS dx_code, count(*) AS n FROM conditions GROUP BY 1, 2),
       pairs AS (SELECT l.proc_code, l.dx_code, sum(np.n * nc.n) AS pairs
                 FROM links l JOIN np USING (visit_occurrence_id, proc_code) JOIN nc USING (visit_occurrence_id, dx_code)
                 WHERE l.proc_code IS NOT NULL AND l.dx_code IS NOT NULL GROUP BY 1, 2
                 ORDER BY pairs DESC, proc_code, dx_code LIMIT 20),
       names AS (SELECT concept_code, arg_min(concept_name, concept_id) AS name FROM concept GROUP BY 1)
       SELECT proc_code AS procedure_code, dx_code AS condition_code, pn.name AS procedure_name,
              cn.name AS condition_name, CAST(pairs AS BIGINT) AS pairs
       FROM pairs LEFT JOIN names pn ON pn.concept_code = proc_code LEFT JOIN names cn ON cn.concept_code = dx_code"""
)


def _delays(events: str, date_col: str) -> str:
    return f"""(SELECT date_diff('day', i.injury, f.first) AS delay FROM
        (SELECT person_id, min(observation_date) AS injury FROM injury GROUP BY 1) i JOIN
        (SELECT person_id, min({date_col}) AS first FROM {events} GROUP BY 1) f USING (person_id)
        WHERE date_diff('day', i.injury, f.first) >= 0)"""


def _headline(kind: str, events: str, date_col: str, within: int, edges) -> str:
    return f"""SELECT '{kind}' AS kind,
         round(100.0 * count(*) FILTER (WHERE delay <= {within}) / count(*), 1) AS share_within,
         (SELECT median(avg_days) FROM (SELECT round(avg(delay), 1) AS avg_days FROM {_delays(events, date_col)}
                                        GROUP BY {_bucket("delay", edges)})) AS median_of_bucket_means,
         CAST(median(delay) AS DOUBLE) AS median_days
       FROM {_delays(events, date_col)}"""


_VISIT_EDGES = ((1, "0-1 days"), (7, "2-7 days"), (14, "8-14 days"), (30, "15-30 days"), (90, "1-3 months"),
                (365, "3-12 months"), (None, "1+ year"))
_TREAT_EDGES = ((7, "0-7 days"), (30, "8-30 days"), (90, "1-3 months"), (365, "3-12 months"), (None, "1+ year"))

DELAY_HEADLINES_SQL = drug_query(
    _headline("visit", "visit", "visit_start_date", 7, _VISIT_EDGES)
    + " UNION ALL " + _headline("procedure", "procedures", "procedure_date", 30, _TREAT_EDGES)
    + " UNION ALL " + _headline("drug", "drugs", "start_date", 30, _TREAT_EDGES)
)

VISIT_YEARS_SQL = cdm_query("SELECT DISTINCT CAST(year(visit_start_date) AS INT) AS year FROM visit")
ICD_VERSION_SPLIT_SQL = cdm_query(
    """SELECT CASE WHEN regexp_matches(condition_source_value, '[A-Z]') THEN 'ICD-10' ELSE 'ICD-9' END AS version,
         count(*) AS count FROM conditions GROUP BY 1"""
)
COST_BY_YEAR_SQL = cdm_query(
    """SELECT CAST(year(visit_start_date) AS INT) AS year, CAST(sum(total_charge) AS DECIMAL(38,2)) AS charged,
         CAST(sum(total_paid) AS DECIMAL(38,2)) AS paid FROM bill_costs GROUP BY 1"""
)

REFERENCE.update(
    {
        "cdm_observation_period": CDM_OBSERVATION_PERIOD_SQL,
        "cdm_specimen": CDM_SPECIMEN_SQL,
        "treatment_pathways": TREATMENT_PATHWAYS_SQL,
        "injury_body_regions": INJURY_BODY_REGIONS_SQL,
        "procedure_cost_efficiency": PROCEDURE_COST_EFFICIENCY_SQL,
        "revenue_cycle": REVENUE_CYCLE_SQL,
        "condition_cooccurrence": CONDITION_COOCCURRENCE_SQL,
        "treatment_pairs": TREATMENT_PAIRS_SQL,
        "delay_headlines": DELAY_HEADLINES_SQL,
        "visit_years": VISIT_YEARS_SQL,
        "icd_version_split": ICD_VERSION_SPLIT_SQL,
        "cost_by_year": COST_BY_YEAR_SQL,
    }
)


ADMISSION_TIMESTAMPS_SQL = f"""
SELECT row_id, bill_id, {_stamp("admission_date", "admission_hour", "reporting_period_start_date")} AS start_ts,
       {_stamp("discharge_date", "discharge_hour", "reporting_period_end_date")} AS end_ts
FROM bill_headers WHERE claim_type = 'institutional'
"""

CDM_DOSE_ERA_SQL = drug_query(
    """, x AS (
         SELECT d.person_id, i.ancestor_concept_id AS drug_concept_id,
                CAST(coalesce(u.unit, 8576) AS INT) AS unit_concept_id,
                CAST(CASE WHEN d.days_supply > 0 THEN CAST(d.quantity AS DECIMAL(18,3)) / d.days_supply
                          ELSE CAST(d.quantity AS DECIMAL(18,3)) END AS DECIMAL(18,3)) AS dose_value,
                d.start_date AS s, coalesce(d.end_date, d.start_date + coalesce(d.days_supply, 1)) AS e
         FROM drugs d JOIN ingr i ON i.descendant_concept_id = d.drug_concept_id
         LEFT JOIN (SELECT drug_concept_id, coalesce(amount_unit_concept_id, numerator_unit_concept_id) AS unit
                    FROM drug_strength QUALIFY row_number() OVER (PARTITION BY drug_concept_id
                                                                  ORDER BY ingredient_concept_id) = 1) u
           ON u.drug_concept_id = d.drug_concept_id
         WHERE d.drug_concept_id <> 0 AND d.quantity > 0),
       y AS (SELECT *, sum(CASE WHEN prev IS NULL OR s > prev + 1 THEN 1 ELSE 0 END)
                         OVER (PARTITION BY person_id, drug_concept_id, unit_concept_id, dose_value ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS era
             FROM (SELECT *, lag(e) OVER (PARTITION BY person_id, drug_concept_id, unit_concept_id, dose_value
                                          ORDER BY s, e) AS prev FROM x))
       SELECT person_id, drug_concept_id, unit_concept_id, dose_value, min(s) AS dose_era_start_date,
              max(e) AS dose_era_end_date
       FROM y GROUP BY person_id, drug_concept_id, unit_concept_id, dose_value, era"""
)

MEDICATION_ADHERENCE_REPORT_SQL = drug_query(
    """SELECT p.person_id, p.ingredient_concept_id, c.concept_name AS ingredient_name, count(*) AS eras,
         CAST(sum(p.drug_exposure_count) AS BIGINT) AS fills, avg(p.pdc) AS mean_pdc,
         count(*) FILTER (WHERE p.pdc < 80) AS non_adherent_eras
       FROM pdc p LEFT JOIN concept c ON c.concept_id = p.ingredient_concept_id GROUP BY 1, 2, 3""",
    "adherence",
)

_SHIFT_VOCABS = {
    "Condition": ("ICD9CM", "ICD10CM"),
    "Observation": ("ICD9CM", "ICD10CM", "CPT4", "HCPCS"),
    "Procedure": ("ICD9Proc", "ICD10PCS", "CPT4", "HCPCS"),
}
_DX_LIST = ("[principal_diagnosis_code, admitting_diagnosis_code, first_icd_9cm_or_icd_10cm, "
            "second_icd_9cm_or_icd_10cm, third_icd_9cm_or_icd_10cm, fourth_icd_9cm_or_icd_10cm, fifth_icd_9cm_or_icd_10cm]")
_PX_LIST = ("[icd_9cm_or_icd_10cm_principal, first_icd_9cm_or_icd_10cm_1, second_icd_9cm_or_icd_10cm_1, "
            "third_icd_9cm_or_icd_10cm_1, fourth_icd_9cm_or_icd_10cm_1]")

RECOVER_SHIFTED_CODES_SQL = cdm_query(
    " UNION ALL ".join(
        f"""SELECT row_id, bill_id, '{d}' AS domain, code FROM shifted
            WHERE code IN (SELECT concept_code FROM concept WHERE domain_id = '{d}' AND vocabulary_id IN ({_in(v)}))
              AND NOT coalesce(list_contains({_PX_LIST if d == "Procedure" else _DX_LIST}, code), false)"""
        for d, v in _SHIFT_VOCABS.items()
    )
)

BILLING_KPIS_SQL = cdm_query(
    f"""SELECT b.bills, b.charged, b.paid, 100.0 * CAST(b.paid AS DOUBLE) / CAST(b.charged AS DOUBLE) AS paid_pct,
         r.opioid_pct, p.persons
       FROM (SELECT count(*) AS bills, CAST(sum({money_text("total_charge_per_bill")}) AS DECIMAL(38,2)) AS charged,
                    CAST(sum({money_text("total_amount_paid_per_bill")}) AS DECIMAL(38,2)) AS paid FROM bill_headers) b,
            (SELECT 100.0 * count(*) FILTER (WHERE {" OR ".join(f"contains(upper(coalesce(drug_name, '')), '{w.upper()}')" for w in OPIOID_WORDS + ("tapentadol",))})
                    / count(*) AS opioid_pct FROM bill_lines WHERE claim_type = 'pharmacy') r,
            (SELECT count(DISTINCT person_key) AS persons FROM h) p"""
)

INGEST_CLAIM_FEEDS_SQL = """
SELECT row_id, claim_type, period, bill_id, line_number, service_line_from_date, hcpcs_line_procedure_billed,
       ndc_billed_code, total_amount_paid_per_line FROM bill_lines
"""

REPLACE_CURRENT_SNAPSHOT_SQL = """
SELECT row_id, claim_type, bill_id, updated_at FROM bill_lines WHERE period = 'current'
"""

EXTRACT_COHORT_SQL = """
WITH cohort AS (
  SELECT patient_account_number AS account FROM bill_headers
  WHERE patient_account_number IS NOT NULL AND patient_account_number <> ''
  GROUP BY 1 ORDER BY count(*) * count(DISTINCT claim_type) DESC, count(*) DESC, count(DISTINCT claim_type) DESC,
           account DESC LIMIT 500)
SELECT row_id, claim_type, period, bill_id FROM bill_lines
WHERE bill_id IN (SELECT bill_id FROM bill_headers WHERE patient_account_number IN (SELECT account FROM cohort)
                  AND bill_id IS NOT NULL)
"""

LOAD_VOCABULARY_SQL = """
SELECT concept_id, concept_name, domain_id, vocabulary_id, concept_class_id, standard_concept, concept_code,
       invalid_reason FROM concept
"""

_CARE_LOC = """(SELECT care_site_key AS care_site_id, min(facility_location_key) AS location_id FROM h GROUP BY 1)"""

FACILITY_CONCENTRATION_SQL = cdm_query(
    f"""SELECT l.city, l.state, count(DISTINCT cs.care_site_id) AS facilities
       FROM {_CARE_LOC} cs JOIN location l ON l.location_id = cs.location_id WHERE l.city IS NOT NULL
       GROUP BY 1, 2 ORDER BY facilities DESC, city, state LIMIT 15"""
)

FACILITY_RATIO_SQL = cdm_query(
    f"""SELECT p.city, p.state, p.locations, coalesce(f.facilities, 0) AS facilities,
         CASE WHEN coalesce(f.facilities, 0) > 0 THEN round(p.locations / f.facilities, 1) END AS locations_per_facility
       FROM (SELECT city, state, count(*) AS locations FROM location WHERE city IS NOT NULL GROUP BY 1, 2) p
       LEFT JOIN (SELECT l.city, l.state, count(DISTINCT cs.care_site_id) AS facilities FROM {_CARE_LOC} cs
                  JOIN location l ON l.location_id = cs.location_id WHERE l.city IS NOT NULL GROUP BY 1, 2) f
         ON f.city = p.city AND f.state = p.state
       WHERE p.locations >= 50 ORDER BY locations_per_facility DESC NULLS LAST, p.city, p.state LIMIT 15"""
)

REFERENCE.update(
    {
        "admission_timestamps": ADMISSION_TIMESTAMPS_SQL,
        "cdm_dose_era": CDM_DOSE_ERA_SQL,
        "medication_adherence_report": MEDICATION_ADHERENCE_REPORT_SQL,
        "recover_shifted_codes": RECOVER_SHIFTED_CODES_SQL,
        "billing_kpis": BILLING_KPIS_SQL,
        "ingest_claim_feeds": INGEST_CLAIM_FEEDS_SQL,
        "replace_current_snapshot": REPLACE_CURRENT_SNAPSHOT_SQL,
        "extract_cohort": EXTRACT_COHORT_SQL,
        "load_vocabulary": LOAD_VOCABULARY_SQL,
        "facility_concentration": FACILITY_CONCENTRATION_SQL,
        "facility_ratio": FACILITY_RATIO_SQL,
    }
)
