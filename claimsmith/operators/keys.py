"""Entity keys and name repair on header rows.

Keys are hashes of natural attributes, so facts and dimensions agree on a
key without joining each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.parse import md5_key
from claimsmith.functions.sqltext import REPAIRED_HEADERS, key60

# A valid NPI is exactly ten digits (``\z`` so a trailing newline fails).
NPI_PATTERN = r"^[0-9]{10}\z"


def valid_npi(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(NPI_PATTERN), F.lit(False))


def repair_shifted_names(headers: DataFrame) -> DataFrame:
    """Add repaired rendering-provider columns ``rendering_last``,
    ``rendering_first``, ``rendering_state`` and ``rendering_npi``.

    Professional rows whose rendering last name is exactly ``N`` and whose NPI
    is not ten digits were delivered shifted one column right: the last name
    sits in the first-name column and the first name in the state column.
    The billing last name is left as delivered.
    """
    shifted = (
        (F.col("claim_type") == "professional")
        & F.coalesce(F.col("rendering_bill_provider_last") == "N", F.lit(False))
        & ~valid_npi("rendering_bill_provider_4")
    )
    return headers.withColumns(
        {
            "rendering_last": F.when(shifted, F.col("rendering_bill_provider_first")).otherwise(
                F.col("rendering_bill_provider_last")
            ),
            "rendering_first": F.when(shifted, F.col("rendering_bill_provider_state_1")).otherwise(
                F.col("rendering_bill_provider_first")
            ),
            "rendering_state": F.when(shifted, F.lit(None).cast("string")).otherwise(
                F.col("rendering_bill_provider_state_1")
            ),
            "rendering_npi": F.col("rendering_bill_provider_4"),
        }
    )


def _empty_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def person_key() -> F.Column:
    """Account, mailing address, birth-date text and gender; NULL as empty.
    A patient who moves gets a new person."""
    return md5_key(
        *[
            _empty_if_null(c)
            for c in (
                "patient_account_number", "employee_mailing_city", "employee_mailing_state_code",
                "employee_mailing_postal_code", "employee_mailing_country", "employee_date_of_birth",
                "employee_gender_code",
            )
        ]
    )


def provider_key(last="rendering_last", first="rendering_first", state="rendering_state", npi="rendering_npi") -> F.Column:
    return md5_key(F.col(last), _empty_if_null(first), F.col(state), F.col(npi))


def care_site_key() -> F.Column:
    pharm = md5_key(
        "billing_provider_last_name", "billing_provider_fein", "billing_provider_primary_1",
        "billing_provider_city", "billing_provider_state_code", "billing_provider_postal_code",
    )
    other = md5_key(
        "billing_provider_last_name", "facility_primary_address", "facility_city",
        "facility_state_code", "facility_postal_code", "facility_country_code",
    )
    return F.when(F.col("claim_type") == "pharmacy", pharm).otherwise(other)


def facility_location_key() -> F.Column:
    return md5_key(
        "facility_name", "facility_primary_address", "facility_city", "facility_state_code",
        "facility_postal_code", "facility_country_code",
    )


def home_location_key() -> F.Column:
    return md5_key(
        "employee_mailing_city", "employee_mailing_state_code", "employee_mailing_postal_code",
        "employee_mailing_country",
    )


def with_entity_keys(headers: DataFrame) -> DataFrame:
    """Header rows with repaired names and the five entity keys added."""
    h = repair_shifted_names(headers)
    return h.withColumns(
        {
            "person_key": person_key(),
            "provider_key": provider_key(),
            "care_site_key": care_site_key(),
            "facility_location_key": facility_location_key(),
            "home_location_key": home_location_key(),
        }
    )


def derive_entity_keys(headers: DataFrame) -> DataFrame:
    """One row per header row (repeats kept) with its five keys."""
    return with_entity_keys(headers).select(
        "row_id", "bill_id", "person_key", "provider_key", "care_site_key",
        "facility_location_key", "home_location_key",
    )



# Reference SQL (DuckDB) stating what the queries above return.

DERIVE_ENTITY_KEYS_SQL = f"""
SELECT row_id, bill_id,
  {key60(*[f"coalesce({c}, '')" for c in ("patient_account_number", "employee_mailing_city",
        "employee_mailing_state_code", "employee_mailing_postal_code", "employee_mailing_country",
        "employee_date_of_birth", "employee_gender_code")])} AS person_key,
  {key60("rendering_last", "coalesce(rendering_first, '')", "rendering_state", "rendering_npi")} AS provider_key,
  CASE WHEN claim_type = 'pharmacy'
       THEN {key60("billing_provider_last_name", "billing_provider_fein", "billing_provider_primary_1",
                   "billing_provider_city", "billing_provider_state_code", "billing_provider_postal_code")}
       ELSE {key60("billing_provider_last_name", "facility_primary_address", "facility_city",
                   "facility_state_code", "facility_postal_code", "facility_country_code")} END AS care_site_key,
  {key60("facility_name", "facility_primary_address", "facility_city", "facility_state_code",
         "facility_postal_code", "facility_country_code")} AS facility_location_key,
  {key60("employee_mailing_city", "employee_mailing_state_code", "employee_mailing_postal_code",
         "employee_mailing_country")} AS home_location_key
FROM ({REPAIRED_HEADERS})
"""

REPAIR_SHIFTED_NAMES_SQL = f"""
SELECT row_id, claim_type, rendering_last AS last_name, rendering_first AS first_name,
       rendering_state AS state, rendering_npi AS npi
FROM ({REPAIRED_HEADERS})
"""
