"""Builders of the OMOP CDM tables from raw bill feeds and the vocabulary.

``ClaimsModel`` holds the inputs and exposes each CDM table as a lazily built
DataFrame, memoised so that a job needing several tables plans each shared
step (keyed headers, id maps, joined lines) once.  Header rows are
de-duplicated by feed row id first; re-delivered copies are identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.config import materialize
from claimsmith.functions import rules as R
from claimsmith.functions.parse import (
    bigint_text,
    blank,
    md5_key,
    midnight,
    money,
    number,
    parse_date,
    whole_number,
)
from claimsmith.operators import vocab as V
from claimsmith.operators.keys import with_entity_keys
from claimsmith.operators.numbering import dense_id_map, number_rows
from claimsmith.operators.stats import pick_best_record
from claimsmith.operators.reshape import (
    admission_stamp,
    diagnosis_slots,
    line_dates,
    procedure_slots,
)
from claimsmith.functions.sqltext import REPAIRED_HEADERS, valid_npi
from claimsmith.sources.tables import Vocabulary, drop_redelivered


def _by_claim_type(mapping: dict, col: str = "claim_type") -> F.Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[F.col(col)]


def _first_by(df: DataFrame, keys, order) -> DataFrame:
    """One whole row per key, the first in ``order`` (a top-1 window, which
    Spark limits per group before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# What no table takes from the joined feeds; amounts of lines are read from the feed itself.
_UNREAD_HEADER = (
    "created_at", "updated_at", "version", "bill_type", "date_of_bill", "service_bill_from_date", "service_bill_to_date",
    "date_insurer_received_bill", "date_insurer_paid_bill",
)
_UNREAD_LINE = (
    "created_at", "updated_at", "version", "line_number", "procedure_description", "days_units_paid", "drug_name",
    "dispensed_as_written_code", "total_charge_per_line", "total_amount_paid_per_line", "rendering_line_provider",
    "revenue_billed_code", "drugs_supplies_billed_amount", "drugs_supplies_dispensing", "first_diagnosis_pointer", "service_adjustment_amount",
    *[f"service_adjustment_amount_{i}" for i in range(1, 6)],
)


class ClaimsModel:
    """The CDM built from one set of raw feeds and one vocabulary.

    Stored tables need gap-free ids, which take a pass over the data of their
    own.  Analyses don't show ids: with ``dense_ids=False`` visits and visit
    details are known by the keys that the ids stand for, and other facts have
    no id, unless ``number_facts`` asks for it.

    By default nothing but the id maps is stored on the way to a table, so its
    plan reads only the columns it needs.  ``shared_steps=True`` is for jobs
    that build most tables: keyed headers and joined lines are then stored once
    for all of them.  Each of these wide tables is shuffled by the key that it is
    joined on, so its copies go and its rows are joined in the same place.
    """

    def __init__(self, headers: DataFrame, lines: DataFrame, vocab: Vocabulary, dense_ids: bool = True, shared_steps: bool = False, number_facts: bool | None = None):
        self.raw_headers = headers
        self.raw_lines = lines
        self.vocab = vocab
        self.dense_ids = dense_ids
        self.shared_steps = shared_steps
        self.number_facts = dense_ids if number_facts is None else number_facts

    def _once(self, feed: DataFrame, keys: Sequence[str], unread: Sequence[str]) -> DataFrame:
        """Feed rows without re-delivered copies.  Choosing a row for each row
        id lets Spark leave out columns that nothing reads; shared steps leave out
        those that no table needs and keep rows with equal ``keys`` together."""
        if self.shared_steps:
            return drop_redelivered(feed.drop(*unread).repartition(*keys))
        return feed.dropDuplicates(["row_id"])

    def _numbered(self, facts: DataFrame, name: str) -> DataFrame:
        return number_rows(facts, name) if self.number_facts else facts.withColumn(name, F.lit(None).cast("bigint"))

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df, compression="zstd") if self.shared_steps else df

    # ------------------------------------------------------------ shared steps

    @cached_property
    def headers(self) -> DataFrame:
        """Distinct header rows with repaired names, entity keys and the
        parsed fields every builder uses."""
        h = with_entity_keys(self._once(self.raw_headers.withColumn("bill_key", bigint_text("bill_id")), ["bill_key"], _UNREAD_HEADER))
        return h.withColumns(
            {
                "period_start": parse_date("reporting_period_start_date"),
                "period_end": parse_date("reporting_period_end_date"),
                "type_concept_id": _by_claim_type(R.CLAIM_TYPE_CONCEPT).cast("int"),
            }
        )

    @cached_property
    def visit_ids(self) -> DataFrame:
        """(bill_key, visit_occurrence_id): gap-free ids over every header
        bill id, in bill id order."""
        m = dense_id_map(self.raw_headers.select(bigint_text("bill_id").alias("bill_key")), "bill_key", "visit_occurrence_id")
        return m.withColumnRenamed("source_id", "bill_key")

    @cached_property
    def keyed_headers(self) -> DataFrame:
        """Distinct header rows with their bill's visit id."""
        if not self.dense_ids:
            return self._shared(self.headers.withColumn("visit_occurrence_id", F.col("bill_key")))
        return self._shared(self.headers.join(self.visit_ids, "bill_key", "left"))

    @cached_property
    def line_base(self) -> DataFrame:
        """Distinct lines that have a header, with header keys, resolved
        service dates, visit id and visit detail id.

        One header per (claim type, period, bill): the lowest row id.  Detail
        ids number every joined line in detail-key order before any date
        filter, so later filters can leave gaps.
        """
        slim = self.keyed_headers.select(
            "claim_type", "period", "bill_id",
            F.col("row_id").alias("header_row_id"),
            "person_key", "provider_key", "care_site_key", "period_start", "period_end",
            "visit_occurrence_id", "type_concept_id",
        )
        one = _first_by(slim, ["claim_type", "period", "bill_id"], ["header_row_id"])
        bill = ["claim_type", "period", "bill_id"]
        j = line_dates(self._once(self.raw_lines, bill, _UNREAD_LINE).join(one, bill))
        j = j.withColumn("detail_key", md5_key("bill_id", "row_id"))
        if not self.dense_ids:
            return self._shared(j.withColumn("visit_detail_id", F.col("detail_key")))
        if self.shared_steps:
            # A line has a detail key of its own, so lines stored in key order need no map.
            j = j.drop("period", "bill_id", "header_row_id", "period_start", "prescription_line_date")
            return number_rows(j.repartitionByRange("detail_key").sortWithinPartitions("detail_key"), "visit_detail_id")
        ids = dense_id_map(j.select("detail_key"), "detail_key", "visit_detail_id").withColumnRenamed(
            "source_id", "detail_key"
        )
        return self._shared(j.join(ids, "detail_key"))

    def concept_map(self, domain: str, **kw) -> DataFrame:
        return V.concept_map(self.vocab.concept, self.vocab.concept_relationship, domain, **kw)

    @cached_property
    def line_codes(self) -> DataFrame:
        """Institutional and professional lines whose procedure code is a
        CPT4 or HCPCS concept, with the domain and vocabulary of its lowest
        concept id."""
        lines = self.line_base.where(F.col("claim_type").isin("institutional", "professional")).withColumn(
            "code", F.col("hcpcs_line_procedure_billed")
        )
        return V.route_codes_by_domain(lines, self.vocab.concept, ("CPT4", "HCPCS"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        """Diagnosis slots of every header row routed to a domain by their
        ICD code."""
        keep = [
            "row_id", "bill_id", "claim_type", "person_key", "provider_key", "visit_occurrence_id",
            "period_start", "period_end", "type_concept_id",
        ]
        d = diagnosis_slots(self.keyed_headers, keep)
        return V.route_codes_by_domain(d, self.vocab.concept, ("ICD9CM", "ICD10CM"))

    def recovered_codes(self, domain: str) -> DataFrame:
        """Codes hidden in the billing last name of column-shifted
        institutional rows (billing state longer than two characters)."""
        return recover_shifted_codes(self.keyed_headers, self.vocab.concept, domain)

    # --------------------------------------------------------- dimensions

    @cached_property
    def person(self) -> DataFrame:
        h = self.keyed_headers.withColumn("_birth", parse_date("employee_date_of_birth"))
        best = pick_best_record(
            h,
            ["person_key"],
            [
                blank("patient_account_number"),
                F.col("_birth").isNull(),
                ~F.coalesce(F.col("employee_gender_code").isin("M", "F"), F.lit(False)),
                F.col("home_location_key").isNull(),
                F.col("row_id"),
            ],
            ["_birth", "employee_gender_code", "home_location_key", "care_site_key", "patient_account_number"],
        )
        gender = V.source_concepts(self.vocab.concept, ("Gender",), "Gender").select(
            F.col("code").alias("_g"), F.col("source_concept_id").alias("_gid")
        )
        p = best.join(gender, F.col("employee_gender_code") == F.col("_g"), "left")
        return p.select(
            F.col("person_key").alias("person_id"),
            F.coalesce(F.col("_gid"), F.lit(0)).cast("int").alias("gender_concept_id"),
            F.year("_birth").alias("year_of_birth"),
            F.month("_birth").alias("month_of_birth"),
            F.dayofmonth("_birth").alias("day_of_birth"),
            midnight("_birth").alias("birth_datetime"),
            F.lit(None).cast("int").alias("race_concept_id"),
            F.lit(None).cast("int").alias("ethnicity_concept_id"),
            F.col("home_location_key").alias("location_id"),
            F.col("care_site_key").alias("care_site_id"),
            F.col("patient_account_number").alias("person_source_value"),
            F.col("employee_gender_code").alias("gender_source_value"),
        )

    @cached_property
    def location(self) -> DataFrame:
        h = self.keyed_headers
        facility = h.select(
            F.col("facility_location_key").alias("location_id"),
            F.col("facility_primary_address").alias("address_1"),
            F.when(F.col("claim_type") == "professional", F.col("facility_secondary_address")).alias("address_2"),
            F.col("facility_city").alias("city"),
            F.col("facility_state_code").alias("state"),
            F.col("facility_postal_code").alias("zip"),
            F.col("facility_country_code").alias("country"),
            "row_id",
        )
        home = h.select(
            F.col("home_location_key").alias("location_id"),
            F.lit(None).cast("string").alias("address_1"),
            F.lit(None).cast("string").alias("address_2"),
            F.col("employee_mailing_city").alias("city"),
            F.col("employee_mailing_state_code").alias("state"),
            F.col("employee_mailing_postal_code").alias("zip"),
            F.col("employee_mailing_country").alias("country"),
            "row_id",
        )
        both = facility.unionByName(home)
        best = pick_best_record(
            both,
            ["location_id"],
            [blank("address_1"), blank("city"), blank("zip"), F.col("address_1"), F.col("city"), F.col("zip"), F.col("row_id")],
            ["address_1", "address_2", "city", "state", "zip", "country"],
        ).select("location_id", F.struct("address_1", "address_2", "city", "state", "zip", "country").alias("l"))
        return best.select(
            "location_id", "l.address_1", "l.address_2", "l.city", "l.state", "l.zip",
            F.lit(None).cast("string").alias("county"),
            F.lit(None).cast("string").alias("location_source_value"),
            F.when(~blank("l.country"), F.lit(R.COUNTRY_USA)).cast("int").alias("country_concept_id"),
            F.col("l.country").alias("country_source_value"),
        )

    @cached_property
    def care_site(self) -> DataFrame:
        h = self.keyed_headers
        shifted = (F.col("claim_type") == "institutional") & (F.length("billing_provider_state_code") > 2)
        name = (
            F.when(F.col("claim_type") == "pharmacy", F.coalesce("facility_name", "billing_provider_last_name"))
            .when(shifted, F.col("billing_provider_state_code"))
            .otherwise(F.col("billing_provider_last_name"))
        )
        sites = h.select(
            F.col("care_site_key").alias("care_site_id"),
            name.alias("care_site_name"),
            _by_claim_type(R.CLAIM_PLACE_CONCEPT).cast("int").alias("place_of_service_concept_id"),
            F.col("facility_location_key").alias("location_id"),
            F.col("facility_national_provider").alias("care_site_source_value"),
            F.when(F.col("claim_type") != "institutional", F.col("place_of_service_bill_code")).alias(
                "place_of_service_source_value"
            ),
        )
        merged = merge_records_by_min(sites, "care_site_id")
        return merged.withColumn("care_site_name", canonical_site_name("care_site_name"))

    @cached_property
    def provider(self) -> DataFrame:
        return build_providers(self.keyed_headers, self.raw_lines, self.vocab)

    # -------------------------------------------------------------- visits

    @cached_property
    def bill_visits(self) -> DataFrame:
        """One header row for each bill that has a start: its visit's keys and
        times, and the bill's amounts."""
        h = self.keyed_headers.where(F.col("bill_key").isNotNull())
        v = _first_by(h, ["bill_key"], ["row_id"])
        inst = F.col("claim_type") == "institutional"
        start_ts = F.when(inst, admission_stamp("admission_date", "admission_hour", "reporting_period_start_date"))
        end_ts = F.when(inst, admission_stamp("discharge_date", "discharge_hour", "reporting_period_end_date"))
        start_dt = F.coalesce(start_ts, midnight("period_start"))
        end_dt = F.coalesce(end_ts, midnight("period_end"))
        src = F.when(F.col("claim_type") == "institutional", F.col("facility_code")).otherwise(
            F.col("place_of_service_bill_code")
        )
        v = v.withColumns({"_start_dt": start_dt, "_end_dt": end_dt})
        admitted = F.when(inst, _by_claim_type(R.ADMISSION_TYPE_CONCEPT, "admission_type_code"))
        out = v.select(
            "visit_occurrence_id",
            F.col("person_key").alias("person_id"),
            F.to_date("_start_dt").alias("visit_start_date"),
            F.col("_start_dt").alias("visit_start_datetime"),
            F.to_date("_end_dt").alias("visit_end_date"),
            F.col("_end_dt").alias("visit_end_datetime"),
            F.col("type_concept_id").alias("visit_type_concept_id"),
            F.col("provider_key").alias("provider_id"),
            F.col("care_site_key").alias("care_site_id"),
            src.alias("visit_source_value"),
            admitted.cast("int").alias("admitted_from_concept_id"),
            "claim_type", "row_id", "bill_key",
            money("total_charge_per_bill").alias("total_charge"),
            money("total_amount_paid_per_bill").alias("total_paid"),
            F.when(inst, F.col("diagnosis_related_group_code")).alias("drg_source_value"),
        )
        return self._shared(out.where(F.col("visit_start_date").isNotNull()))

    @cached_property
    def visit_occurrence(self) -> DataFrame:
        vmap = self.concept_map("Visit").select(
            F.col("code").alias("visit_source_value"),
            F.col("source_concept_id").alias("visit_source_concept_id"),
            F.col("standard_concept_id").alias("visit_concept_id"),
        )
        v = self.bill_visits.join(vmap, "visit_source_value", "left")
        return v.select(
            "visit_occurrence_id", "person_id",
            F.coalesce("visit_concept_id", F.lit(0)).cast("int").alias("visit_concept_id"),
            "visit_start_date", "visit_start_datetime", "visit_end_date", "visit_end_datetime", "visit_type_concept_id",
            "provider_id", "care_site_id", "visit_source_value", "admitted_from_concept_id",
            F.col("visit_source_concept_id").cast("int").alias("visit_source_concept_id"),
            "claim_type", "row_id", "bill_key",
        )

    @cached_property
    def visit_detail(self) -> DataFrame:
        b = self.line_base.where(F.col("start_date").isNotNull())
        return b.select(
            "visit_detail_id",
            F.col("person_key").alias("person_id"),
            _by_claim_type(R.CLAIM_PLACE_CONCEPT).cast("int").alias("visit_detail_concept_id"),
            F.col("start_date").alias("visit_detail_start_date"),
            F.col("end_date").alias("visit_detail_end_date"),
            F.col("type_concept_id").alias("visit_detail_type_concept_id"),
            F.col("provider_key").alias("provider_id"),
            F.col("care_site_key").alias("care_site_id"),
            "visit_occurrence_id",
            F.col("row_id").alias("visit_detail_source_value"),
            "claim_type",
        )

    # ---------------------------------------------------------- conditions

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        slots = self.diagnoses.where(F.col("domain_id") == "Condition").select(
            "row_id", "claim_type", "person_key", "provider_key", "visit_occurrence_id",
            "period_start", "period_end", "slot", "code",
        )
        rec = self.recovered_codes("Condition").select(
            "row_id", "claim_type", "person_key", "provider_key", "visit_occurrence_id",
            "period_start", "period_end", F.lit("recovered").alias("slot"), "code",
        )
        c = slots.unionByName(rec).where(F.col("period_start").isNotNull())
        c = V.add_concepts(c, "code", self.concept_map("Condition"), "condition_source_concept_id", "condition_concept_id")
        status = (
            F.when(F.col("slot") == "principal", R.STATUS_PRINCIPAL)
            .when(F.col("slot") == "admitting", R.STATUS_ADMITTING)
            .otherwise(R.STATUS_OTHER)
        )
        ctype = F.when(F.col("claim_type") == "institutional", 32855).otherwise(32873)
        out = c.select(
            F.col("person_key").alias("person_id"),
            F.col("condition_concept_id").cast("int").alias("condition_concept_id"),
            F.col("period_start").alias("condition_start_date"),
            F.col("period_end").alias("condition_end_date"),
            ctype.cast("int").alias("condition_type_concept_id"),
            status.cast("int").alias("condition_status_concept_id"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id",
            F.col("code").alias("condition_source_value"),
            F.col("condition_source_concept_id").cast("int").alias("condition_source_concept_id"),
        )
        return self._numbered(out, "condition_occurrence_id")

    # ---------------------------------------------------------- procedures

    @cached_property
    def procedure_occurrence(self) -> DataFrame:
        pcodes = self.vocab.concept.where(
            F.col("vocabulary_id").isin("ICD10PCS", "ICD9Proc") & (F.col("domain_id") == "Procedure")
        ).select(F.col("concept_code").alias("code")).distinct()
        keep = [
            "row_id", "person_key", "provider_key", "visit_occurrence_id", "period_start", "period_end",
        ]
        slots = procedure_slots(self.keyed_headers, keep).join(pcodes, "code", "left_semi")
        a = slots.select(*keep, "code", F.col("slot_date").alias("proc_date"))
        rec = self.recovered_codes("Procedure").select(*keep, "code", F.col("period_start").alias("proc_date"))
        a = a.unionByName(rec).select(
            F.col("person_key").alias("person_id"),
            F.col("proc_date").alias("procedure_date"),
            F.col("period_end").alias("procedure_end_date"),
            F.lit(32855).alias("procedure_type_concept_id"),
            F.lit(None).cast("string").alias("modifier_source_value"),
            F.lit(1).alias("quantity"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id",
            F.lit(None).cast("bigint").alias("visit_detail_id"),
            F.col("code").alias("procedure_source_value"),
        )
        mods = F.when(
            F.col("claim_type") == "institutional",
            F.concat_ws("|", "first_hcpcs_modifier_billed", "second_hcpcs_modifier_billed", "third_hcpcs_modifier_billed"),
        ).otherwise(
            F.concat_ws(
                "|", "first_hcpcs_modifier_billed", "second_hcpcs_modifier_billed",
                "third_hcpcs_modifier_billed", "fourth_hcpcs_modifier_billed",
            )
        )
        b = self.line_codes.where(F.col("domain_id") == "Procedure").select(
            F.col("person_key").alias("person_id"),
            F.col("start_date").alias("procedure_date"),
            F.col("end_date").alias("procedure_end_date"),
            F.lit(R.LINE_RECORD_TYPE).alias("procedure_type_concept_id"),
            mods.alias("modifier_source_value"),
            whole_number("days_units_billed").alias("quantity"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id",
            "visit_detail_id",
            F.col("code").alias("procedure_source_value"),
        )
        # Numbered lines differ by their detail id, so only the slots of headers can repeat a row.
        u = a.distinct().unionByName(b) if self.shared_steps and self.dense_ids else a.unionByName(b).distinct()
        u = u.where(F.col("procedure_date").isNotNull())
        u = V.add_concepts(
            u, "procedure_source_value", self.concept_map("Procedure"), "procedure_source_concept_id", "procedure_concept_id"
        )
        modmap = V.source_concepts(self.vocab.concept, ("HCPCS", "CPT4"), valid=True).select(
            F.col("code").alias("modifier_source_value"), F.col("source_concept_id").alias("modifier_concept_id")
        )
        u = u.join(modmap, "modifier_source_value", "left")
        out = u.select(
            "person_id",
            F.col("procedure_concept_id").cast("int").alias("procedure_concept_id"),
            "procedure_date", "procedure_end_date",
            F.col("procedure_type_concept_id").cast("int").alias("procedure_type_concept_id"),
            F.coalesce("modifier_concept_id", F.lit(0)).cast("int").alias("modifier_concept_id"),
            F.col("quantity").cast("int").alias("quantity"),
            "provider_id", "visit_occurrence_id", "visit_detail_id", "procedure_source_value",
            F.col("procedure_source_concept_id").cast("int").alias("procedure_source_concept_id"),
            "modifier_source_value",
        )
        return self._numbered(out, "procedure_occurrence_id")

    # ---------------------------------------------------------------- drugs

    @cached_property
    def drug_exposure(self) -> DataFrame:
        pharm = self.line_base.where(F.col("claim_type") == "pharmacy")
        supply = whole_number("drugs_supplies_number_of")
        a = pharm.select(
            "person_key", "provider_key", "visit_occurrence_id", "visit_detail_id", "start_date",
            F.coalesce(F.date_add("start_date", supply), F.col("period_end")).alias("end_date"),
            F.lit(None).cast("date").alias("verbatim_end_date"),
            F.lit(32869).alias("drug_type_concept_id"),
            number("drugs_supplies_quantity").alias("quantity"),
            supply.alias("days_supply"),
            F.col("ndc_billed_code").alias("drug_source_value"),
        )
        units = whole_number("days_units_billed")
        to_date = parse_date("service_line_to_date")
        b = (
            self.line_codes.where((F.col("domain_id") == "Drug") & (F.col("code_vocabulary") == "HCPCS"))
            .select(
                "person_key", "provider_key", "visit_occurrence_id", "visit_detail_id", "start_date",
                F.coalesce(F.greatest(to_date, F.date_add("start_date", units)), F.col("period_end")).alias("end_date"),
                to_date.alias("verbatim_end_date"),
                F.lit(R.LINE_RECORD_TYPE).alias("drug_type_concept_id"),
                F.lit(None).cast("double").alias("quantity"),
                units.alias("days_supply"),
                F.col("code").alias("drug_source_value"),
            )
        )
        d = a.unionByName(b).where(F.col("start_date").isNotNull())
        d = V.add_concepts(d, "drug_source_value", self.concept_map("Drug"), "drug_source_concept_id", "drug_concept_id")
        route = V.infer_drug_route(self.vocab.concept, self.vocab.concept_relationship)
        label = V.drug_strength_label(self.vocab.drug_strength, self.vocab.concept).select(
            "drug_concept_id", "dose_unit_source_value"
        )
        d = d.join(route, "drug_concept_id", "left").join(label, "drug_concept_id", "left")
        out = d.select(
            F.col("person_key").alias("person_id"),
            F.col("drug_concept_id").cast("int").alias("drug_concept_id"),
            F.col("start_date").alias("drug_exposure_start_date"),
            F.col("end_date").alias("drug_exposure_end_date"),
            "verbatim_end_date",
            F.col("drug_type_concept_id").cast("int").alias("drug_type_concept_id"),
            F.lit(0).alias("refills"),
            "quantity",
            F.col("days_supply").cast("int").alias("days_supply"),
            F.col("route_concept_id").cast("int").alias("route_concept_id"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id", "visit_detail_id", "drug_source_value",
            F.col("drug_source_concept_id").cast("int").alias("drug_source_concept_id"),
            "route_source_value", "dose_unit_source_value",
        )
        return self._numbered(out, "drug_exposure_id")

    # -------------------------------------------------------------- devices

    @cached_property
    def device_exposure(self) -> DataFrame:
        d = self.line_codes.where((F.col("domain_id") == "Device") & (F.col("code_vocabulary") == "HCPCS"))
        d = d.where(F.col("start_date").isNotNull())
        d = V.add_concepts(d, "code", self.concept_map("Device"), "device_source_concept_id", "device_concept_id")
        dtype = F.when(F.col("claim_type") == "institutional", R.LINE_RECORD_TYPE).otherwise(R.PROF_DEVICE_TYPE)
        out = d.select(
            F.col("person_key").alias("person_id"),
            F.col("device_concept_id").cast("int").alias("device_concept_id"),
            F.col("start_date").alias("device_exposure_start_date"),
            F.col("end_date").alias("device_exposure_end_date"),
            dtype.cast("int").alias("device_type_concept_id"),
            F.lit(1).alias("quantity"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id", "visit_detail_id",
            F.col("code").alias("device_source_value"),
            F.col("device_source_concept_id").cast("int").alias("device_source_concept_id"),
        )
        return self._numbered(out, "device_exposure_id")

    # ------------------------------------------------ measurement, observation

    def _slot_and_line_facts(self, domain: str, keep_duplicates: bool) -> DataFrame:
        cols = ["person_key", "provider_key", "visit_occurrence_id", "visit_detail_id", "event_date", "type_id", "code"]
        a = self.diagnoses.where(
            (F.col("domain_id") == domain) & F.col("claim_type").isin("institutional", "professional")
        ).select(
            "person_key", "provider_key", "visit_occurrence_id",
            F.lit(None).cast("bigint").alias("visit_detail_id"),
            F.col("period_start").alias("event_date"),
            F.lit(32855).alias("type_id"),
            "code",
        )
        b = self.line_codes.where((F.col("domain_id") == domain) & (F.col("code_vocabulary") == "HCPCS")).select(
            "person_key", "provider_key", "visit_occurrence_id", "visit_detail_id",
            parse_date("service_line_from_date").alias("event_date"),
            F.lit(R.LINE_RECORD_TYPE).alias("type_id"),
            "code",
        )
        u = a.select(*cols).unionByName(b.select(*cols))
        if domain == "Observation":
            rec = self.recovered_codes("Observation").select(
                "person_key", "provider_key", "visit_occurrence_id",
                F.lit(None).cast("bigint").alias("visit_detail_id"),
                F.col("period_start").alias("event_date"),
                F.lit(32855).alias("type_id"),
                "code",
            )
            u = u.unionByName(rec)
        if not keep_duplicates:
            u = u.distinct()
        return u.where(F.col("event_date").isNotNull())

    @cached_property
    def measurement(self) -> DataFrame:
        m = self._slot_and_line_facts("Measurement", keep_duplicates=False)
        m = V.add_concepts(m, "code", self.concept_map("Measurement"), "measurement_source_concept_id", "measurement_concept_id")
        out = m.select(
            F.col("person_key").alias("person_id"),
            F.col("measurement_concept_id").cast("int").alias("measurement_concept_id"),
            F.col("event_date").alias("measurement_date"),
            midnight("event_date").alias("measurement_datetime"),
            F.date_format(midnight("event_date"), "HH:mm:ss").alias("measurement_time"),
            F.col("type_id").cast("int").alias("measurement_type_concept_id"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id", "visit_detail_id",
            F.col("code").alias("measurement_source_value"),
            F.col("measurement_source_concept_id").cast("int").alias("measurement_source_concept_id"),
        )
        return self._numbered(out, "measurement_id")

    @cached_property
    def injury_date_observations(self) -> DataFrame:
        h = self.keyed_headers.withColumn("_injury", parse_date("employee_date_of_injury"))
        return h.where(F.col("_injury").isNotNull()).select(
            "row_id",
            F.col("person_key").alias("person_id"),
            F.lit(R.INJURY_DATE_CONCEPT).alias("observation_concept_id"),
            F.col("_injury").alias("observation_date"),
            F.col("type_concept_id").alias("observation_type_concept_id"),
            F.col("employee_date_of_injury").alias("value_as_string"),
            "visit_occurrence_id",
            F.col("provider_key").alias("provider_id"),
        )

    @cached_property
    def employer_observations(self) -> DataFrame:
        h = self.keyed_headers.where(~blank("employer_fein") & F.col("period_start").isNotNull())
        return h.select(
            "row_id",
            F.col("person_key").alias("person_id"),
            F.lit(R.EMPLOYER_FEIN_CONCEPT).alias("observation_concept_id"),
            F.col("period_start").alias("observation_date"),
            F.col("type_concept_id").alias("observation_type_concept_id"),
            F.col("employer_fein").alias("value_as_string"),
            "visit_occurrence_id",
            F.col("provider_key").alias("provider_id"),
        )

    @cached_property
    def observation(self) -> DataFrame:
        o = self._slot_and_line_facts("Observation", keep_duplicates=True)
        o = V.add_concepts(o, "code", self.concept_map("Observation"), "observation_source_concept_id", "_mapped")
        o = V.map_value_concept(
            o, "observation_source_concept_id", self.vocab.concept, self.vocab.concept_relationship
        )
        coded = o.select(
            F.col("person_key").alias("person_id"),
            F.col("_mapped").cast("int").alias("observation_concept_id"),
            F.col("event_date").alias("observation_date"),
            F.col("type_id").cast("int").alias("observation_type_concept_id"),
            F.lit(None).cast("string").alias("value_as_string"),
            F.coalesce("value_as_concept_id", F.lit(0)).cast("int").alias("value_as_concept_id"),
            F.col("provider_key").alias("provider_id"),
            "visit_occurrence_id", "visit_detail_id",
            F.col("code").alias("observation_source_value"),
            F.col("observation_source_concept_id").cast("int").alias("observation_source_concept_id"),
        )
        preset = None
        for part in (self.injury_date_observations, self.employer_observations):
            p = part.select(
                "person_id",
                F.col("observation_concept_id").cast("int").alias("observation_concept_id"),
                "observation_date",
                F.col("observation_type_concept_id").cast("int").alias("observation_type_concept_id"),
                "value_as_string",
                F.lit(None).cast("int").alias("value_as_concept_id"),
                "provider_id", "visit_occurrence_id",
                F.lit(None).cast("bigint").alias("visit_detail_id"),
                F.lit(None).cast("string").alias("observation_source_value"),
                F.lit(None).cast("int").alias("observation_source_concept_id"),
            )
            preset = p if preset is None else preset.unionByName(p)
        return self._numbered(coded.unionByName(preset), "observation_id")

    # ----------------------------------------------------------------- cost

    @cached_property
    def cost_bill(self) -> DataFrame:
        drg = V.source_concepts(self.vocab.concept, ("DRG",), standard=True, valid=True).select(
            F.col("code").alias("drg_source_value"), F.col("source_concept_id").alias("drg_concept_id")
        )
        c = self.bill_visits.where(F.col("row_id").isNotNull()).join(drg, "drg_source_value", "left")
        zero = F.lit(0).cast("decimal(18,2)")
        return c.select(
            F.col("visit_occurrence_id").alias("cost_event_id"),
            F.lit("Visit").alias("cost_domain_id"),
            F.col("visit_type_concept_id").alias("cost_type_concept_id"),
            F.lit(R.CURRENCY_USD).alias("currency_concept_id"),
            "total_charge", "total_paid",
            F.col("total_paid").alias("paid_by_payer"),
            zero.alias("paid_by_patient"),
            zero.alias("paid_patient_copay"),
            zero.alias("paid_patient_coinsurance"),
            zero.alias("paid_patient_deductible"),
            F.lit(None).cast("decimal(18,2)").alias("amount_allowed"),
            F.lit(None).cast("decimal(18,2)").alias("paid_dispensing_fee"),
            F.coalesce("drg_concept_id", F.lit(0)).cast("int").alias("drg_concept_id"),
            "drg_source_value",
            F.lit(None).cast("int").alias("revenue_code_concept_id"),
            F.lit(None).cast("string").alias("revenue_code_source_value"),
            "claim_type",
            F.lit(None).cast("string").alias("row_id"),
        )

    @cached_property
    def cost_line(self) -> DataFrame:
        lines = self.raw_lines
        pharm = F.col("claim_type") == "pharmacy"
        charge_text = F.when(pharm, F.col("drugs_supplies_billed_amount")).otherwise(F.col("total_charge_per_line"))
        l = lines.where(charge_text.isNotNull() | F.col("total_amount_paid_per_line").isNotNull())
        adj = F.when(
            pharm,
            sum(F.coalesce(money(f"service_adjustment_amount_{i}"), F.lit(0)) for i in range(1, 6)),
        ).otherwise(F.coalesce(money("service_adjustment_amount"), F.lit(0)))
        l = l.select(
            "row_id", "claim_type",
            money(charge_text).alias("total_charge"),
            money("total_amount_paid_per_line").alias("total_paid"),
            adj.alias("_adj"),
            F.when(pharm, money("drugs_supplies_dispensing")).alias("paid_dispensing_fee"),
            F.when(F.col("claim_type") == "institutional", F.col("revenue_billed_code")).alias("revenue_code_source_value"),
        )
        detail = self.visit_detail.select(
            F.col("visit_detail_source_value").alias("row_id"), F.col("visit_detail_id").alias("cost_event_id")
        )
        rev = V.source_concepts(self.vocab.concept, ("Revenue Code",), standard=True, valid=True).select(
            F.col("code").alias("revenue_code_source_value"), F.col("source_concept_id").alias("revenue_code_concept_id")
        )
        c = l.join(detail, "row_id", "left").join(rev, "revenue_code_source_value", "left")
        zero = F.lit(0).cast("decimal(18,2)")
        return c.select(
            "cost_event_id",
            F.lit("Visit Detail").alias("cost_domain_id"),
            _by_claim_type(R.CLAIM_TYPE_CONCEPT).cast("int").alias("cost_type_concept_id"),
            F.lit(R.CURRENCY_USD).alias("currency_concept_id"),
            "total_charge", "total_paid",
            F.col("total_paid").alias("paid_by_payer"),
            zero.alias("paid_by_patient"),
            zero.alias("paid_patient_copay"),
            zero.alias("paid_patient_coinsurance"),
            zero.alias("paid_patient_deductible"),
            (F.col("total_charge") - F.col("_adj")).cast("decimal(18,2)").alias("amount_allowed"),
            "paid_dispensing_fee",
            F.lit(None).cast("int").alias("drg_concept_id"),
            F.lit(None).cast("string").alias("drg_source_value"),
            F.coalesce("revenue_code_concept_id", F.lit(0)).cast("int").alias("revenue_code_concept_id"),
            "revenue_code_source_value",
            "claim_type",
            "row_id",
        )

    @cached_property
    def cost(self) -> DataFrame:
        return self._numbered(self.cost_bill.unionByName(self.cost_line).drop("claim_type", "row_id"), "cost_id")

    # ------------------------------------------------------------ payer plans

    @cached_property
    def payer_plan_period(self) -> DataFrame:
        h = self.keyed_headers.where(
            (F.col("insurer_fein").isNotNull() | F.col("claim_administrator_fein").isNotNull())
            & F.col("period_start").isNotNull()
        )
        keys = ["person_key", "insurer_fein", "claim_administrator_name", "period_start"]
        h = h.withColumn(
            "stop", F.when(F.col("claim_type") == "institutional", F.col("contract_type_code"))
        )
        best = pick_best_record(
            h,
            keys,
            [F.col("period_end").isNull(), -F.datediff("period_end", F.lit("1970-01-01").cast("date")), F.col("row_id")],
            ["period_end", "claim_administrator_fein", "claim_administrator_claim", "stop"],
        ).select(*keys, F.struct("period_end", "claim_administrator_fein", "claim_administrator_claim", "stop").alias("b"))
        out = best.select(
            F.col("person_key").alias("person_id"),
            F.col("period_start").alias("payer_plan_period_start_date"),
            F.col("b.period_end").alias("payer_plan_period_end_date"),
            F.lit(0).alias("payer_concept_id"),
            F.col("insurer_fein").alias("payer_source_value"),
            F.lit(0).alias("plan_concept_id"),
            F.col("claim_administrator_name").alias("plan_source_value"),
            F.lit(0).alias("sponsor_concept_id"),
            F.col("b.claim_administrator_fein").alias("sponsor_source_value"),
            F.col("b.claim_administrator_claim").alias("family_source_value"),
            F.lit(0).alias("stop_reason_concept_id"),
            F.col("b.stop").alias("stop_reason_source_value"),
        )
        return self._numbered(out, "payer_plan_period_id")

    # ---------------------------------------------------------------- specimen

    @cached_property
    def specimen(self) -> DataFrame:
        return build_specimens(self.measurement, self.vocab)

    # ---------------------------------------------------------- relationships

    @cached_property
    def fact_relationship(self) -> DataFrame:
        slots = ["first", "second", "third", "fourth", "fifth"]
        ptr = F.col("first_diagnosis_pointer")
        code = None
        for i, s in enumerate(slots, start=1):
            hit = F.when(ptr == str(i), F.col(f"{s}_icd_9cm_or_icd_10cm"))
            code = hit if code is None else F.coalesce(code, hit)
        hdr = self.keyed_headers.select(
            "claim_type", "period", "bill_id", "visit_occurrence_id", *[f"{s}_icd_9cm_or_icd_10cm" for s in slots]
        ).where(F.col("claim_type") == "professional")
        # Only distinct links count, so copies of a line need no row id to tell them apart.
        lb = self.raw_lines.where(F.col("claim_type") == "professional").select(
            "claim_type", "period", "bill_id", "first_diagnosis_pointer", F.col("hcpcs_line_procedure_billed").alias("proc_code"),
        ).where(ptr.isin(*[str(i) for i in range(1, len(slots) + 1)]) & F.col("proc_code").isNotNull()).distinct()
        links = lb.join(hdr, ["claim_type", "period", "bill_id"]).select(
            "visit_occurrence_id", "proc_code", code.alias("dx_code")
        ).where(F.col("dx_code").isNotNull()).distinct()
        procs = self.procedure_occurrence.select(
            "visit_occurrence_id", F.col("procedure_source_value").alias("proc_code"), "procedure_occurrence_id"
        )
        conds = self.condition_occurrence.select(
            "visit_occurrence_id", F.col("condition_source_value").alias("dx_code"), "condition_occurrence_id"
        )
        # A fact has one visit and one code, so distinct links give distinct pairs.
        pairs = links.join(procs, ["visit_occurrence_id", "proc_code"]).join(conds, ["visit_occurrence_id", "dx_code"])
        edges = F.array(
            F.struct(
                F.col("procedure_occurrence_id").alias("fact_id_1"),
                F.lit(R.FACT_DOMAIN_PROCEDURE).alias("domain_concept_id_1"),
                F.col("condition_occurrence_id").alias("fact_id_2"),
                F.lit(R.FACT_DOMAIN_CONDITION).alias("domain_concept_id_2"),
                F.lit(R.REL_PROCEDURE_TO_CONDITION).alias("relationship_concept_id"),
            ),
            F.struct(
                F.col("condition_occurrence_id").alias("fact_id_1"),
                F.lit(R.FACT_DOMAIN_CONDITION).alias("domain_concept_id_1"),
                F.col("procedure_occurrence_id").alias("fact_id_2"),
                F.lit(R.FACT_DOMAIN_PROCEDURE).alias("domain_concept_id_2"),
                F.lit(R.REL_CONDITION_TO_PROCEDURE).alias("relationship_concept_id"),
            ),
        )
        return pairs.select(F.inline(edges))

    # -------------------------------------------------------- observation period

    @cached_property
    def observation_period(self) -> DataFrame:
        facts = [
            (self.visit_occurrence, "visit_start_date", "visit_end_date"),
            (self.condition_occurrence, "condition_start_date", "condition_end_date"),
            (self.drug_exposure, "drug_exposure_start_date", "drug_exposure_end_date"),
            (self.procedure_occurrence, "procedure_date", "procedure_date"),
            (self.measurement, "measurement_date", "measurement_date"),
            (self.observation, "observation_date", "observation_date"),
            (self.device_exposure, "device_exposure_start_date", "device_exposure_start_date"),
        ]
        spans = [df.select("person_id", F.least(a, b).alias("s"), F.greatest(a, b).alias("e")) for df, a, b in facts]
        span = reduce(DataFrame.unionByName, spans).where("s IS NOT NULL").groupBy("person_id").agg(F.min("s").alias("s"), F.max("e").alias("e"))
        injury = self.injury_date_observations.groupBy("person_id").agg(F.min("observation_date").alias("i"))
        out = span.join(injury, "person_id", "left")
        return out.select(
            "person_id",
            F.least("s", "i").alias("observation_period_start_date"),
            F.col("e").alias("observation_period_end_date"),
            F.lit(R.PERIOD_TYPE).alias("period_type_concept_id"),
        )


# ---------------------------------------------------------------- helpers


def recover_shifted_codes(headers: DataFrame, concept: DataFrame, domain: str) -> DataFrame:
    """(row columns..., domain, code) for column-shifted institutional rows
    whose billing last name is a code of the domain not already on the row."""
    vocabularies = {
        "Condition": ("ICD9CM", "ICD10CM"),
        "Observation": ("ICD9CM", "ICD10CM", "CPT4", "HCPCS"),
        "Procedure": ("ICD9Proc", "ICD10PCS", "CPT4", "HCPCS"),
    }[domain]
    if domain == "Procedure":
        slot_cols = [c for _, c, _ in _procedure_slot_columns()]
    else:
        slot_cols = [
            "principal_diagnosis_code", "admitting_diagnosis_code",
            "first_icd_9cm_or_icd_10cm", "second_icd_9cm_or_icd_10cm", "third_icd_9cm_or_icd_10cm",
            "fourth_icd_9cm_or_icd_10cm", "fifth_icd_9cm_or_icd_10cm",
        ]
    codes = concept.where((F.col("domain_id") == domain) & F.col("vocabulary_id").isin(*vocabularies)).select(
        F.col("concept_code").alias("code")
    ).distinct()
    shifted = headers.where(
        (F.col("claim_type") == "institutional") & (F.length("billing_provider_state_code") > 2)
    ).withColumn("code", F.col("billing_provider_last_name"))
    already = F.coalesce(F.array_contains(F.array(*[F.col(c) for c in slot_cols]), F.col("code")), F.lit(False))
    found = shifted.where(F.col("code").isNotNull() & ~already).join(codes, "code", "left_semi")
    return found.withColumn("domain", F.lit(domain))


def _procedure_slot_columns():
    from claimsmith.operators.reshape import PROCEDURE_SLOTS

    return PROCEDURE_SLOTS


def merge_records_by_min(df: DataFrame, key: str) -> DataFrame:
    """One row per key with every other column minimised independently."""
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in df.columns if c != key])


def canonical_site_name(c: str, rules: Sequence[tuple[str, str]] = R.SITE_NAME_RULES) -> F.Column:
    """Rewrite a care-site name by the first of the ordered (pattern,
    replacement) ``rules`` that matches it; other names stay."""
    name = F.col(c)
    expr = name
    for pattern, replacement in reversed(rules):
        expr = F.when(name.rlike(pattern), F.regexp_replace(name, pattern, replacement)).otherwise(expr)
    return expr


def backfill_npi(providers: DataFrame, last="last_name", first="first_name", npi="npi") -> DataFrame:
    """Add ``npi_filled``: a valid NPI is kept; otherwise the smallest valid
    NPI among providers with the same last and first name (NULL first name
    equal to empty; NULL last name never matches)."""
    from claimsmith.operators.keys import valid_npi

    named = providers.where(F.col(last).isNotNull() & valid_npi(npi)).groupBy(
        F.col(last).alias("_l"), F.coalesce(F.col(first), F.lit("")).alias("_f")
    ).agg(F.min(npi).alias("_best"))
    j = providers.join(
        named,
        (providers[last] == named["_l"]) & (F.coalesce(providers[first], F.lit("")) == named["_f"]),
        "left",
    )
    return j.withColumn("npi_filled", F.when(valid_npi(npi), F.col(npi)).otherwise(F.col("_best"))).drop(
        "_l", "_f", "_best"
    )


def build_providers(headers: DataFrame, raw_lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Providers from the rendering, referring, billing and line-level roles.

    Rendering providers (every bill, with repaired names) carry the care
    site; professional rendering rows take the referring specialty.  Billing
    and line-level providers come from current feeds only.  Rows are merged
    per key (each column minimised) and invalid NPIs are backfilled by name.
    """

    def role(df, last, first, state, npi, site, specialty, source):
        return df.select(
            F.col(last).alias("last_name") if isinstance(last, str) else last.alias("last_name"),
            (F.col(first) if isinstance(first, str) else first).alias("first_name"),
            (F.col(state) if isinstance(state, str) else state).alias("state"),
            (F.col(npi) if isinstance(npi, str) else npi).alias("npi"),
            (F.col(site) if isinstance(site, str) else site).alias("care_site_id"),
            (F.col(specialty) if isinstance(specialty, str) else specialty).alias("specialty"),
            source.alias("provider_source_value"),
        )

    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    prof = F.col("claim_type") == "professional"
    rendering = role(
        headers, "rendering_last", "rendering_first", "rendering_state", "rendering_npi", "care_site_key",
        F.when(prof, F.col("referring_provider_specialty")), F.col("rendering_state"),
    )
    referring = role(
        headers.where(F.col("referring_provider_last_name").isNotNull()),
        "referring_provider_last_name", "referring_provider_first", "referring_provider_state",
        "referring_provider_national", null_l, "referring_provider_specialty", F.col("referring_provider_state"),
    )
    current = headers.where(F.col("period") == "current")
    billing = role(
        current.where(F.col("billing_provider_national").isNotNull()),
        "billing_provider_last_name",
        F.when(F.col("claim_type") != "pharmacy", F.col("billing_provider_first_name")),
        "billing_provider_state_code", "billing_provider_national", null_l, null_s,
        F.col("billing_provider_state_code"),
    )
    from claimsmith.operators.keys import valid_npi

    line_level = role(
        raw_lines.where((F.col("period") == "current") & valid_npi("rendering_line_provider")),
        null_s, null_s, null_s, "rendering_line_provider", null_l, null_s, F.col("rendering_line_provider"),
    )
    allp = rendering.unionByName(referring).unionByName(billing).unionByName(line_level)
    allp = allp.withColumn(
        "provider_id", md5_key(F.col("last_name"), F.coalesce("first_name", F.lit("")), F.col("state"), F.col("npi"))
    )
    merged = merge_records_by_min(allp, "provider_id")
    filled = backfill_npi(merged)
    spec = V.source_concepts(vocab.concept, ("NUCC", "Medicare Specialty"), ("Visit", "Provider")).select(
        F.col("code").alias("specialty"), F.col("source_concept_id").alias("specialty_source_concept_id")
    )
    out = filled.join(spec, "specialty", "left")
    name = F.when(
        F.col("last_name").isNotNull(), F.concat_ws(", ", "last_name", F.col("first_name"))
    )
    return out.select(
        "provider_id",
        name.alias("provider_name"),
        F.col("npi_filled").alias("npi"),
        F.lit(None).cast("string").alias("dea"),
        F.coalesce("specialty_source_concept_id", F.lit(0)).cast("int").alias("specialty_concept_id"),
        "care_site_id",
        F.lit(None).cast("int").alias("year_of_birth"),
        F.lit(None).cast("int").alias("gender_concept_id"),
        "provider_source_value",
        F.col("specialty").alias("specialty_source_value"),
        F.col("specialty_source_concept_id").cast("int").alias("specialty_source_concept_id"),
        F.lit(None).cast("string").alias("gender_source_value"),
        F.lit(None).cast("int").alias("gender_source_concept_id"),
    )


def build_specimens(measurement: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One specimen per measurement: standard Specimen concepts linked by
    'Has specimen' from the measurement concept or its descendants, the
    preferred ones first, then the lowest id.  The choice is made once per
    concept inside the vocabulary and then joined to the measurements."""
    c = vocab.concept
    specimens = c.where((F.col("domain_id") == "Specimen") & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("specimen_concept_id")
    )
    links = vocab.concept_relationship.where(F.col("relationship_id") == "Has specimen").select(
        F.col("concept_id_1").alias("source_id"), F.col("concept_id_2").alias("specimen_concept_id")
    ).join(specimens, "specimen_concept_id", "left_semi")
    reach = vocab.concept_ancestor.select(
        F.col("ancestor_concept_id").alias("measurement_concept_id"), F.col("descendant_concept_id").alias("source_id")
    ).unionByName(c.select(F.col("concept_id").alias("measurement_concept_id"), F.col("concept_id").alias("source_id")))
    cands = reach.join(links, "source_id").select("measurement_concept_id", "specimen_concept_id").distinct()
    pos = F.array_position(F.array(*[F.lit(x) for x in R.SPECIMEN_PREFERENCE]), F.col("specimen_concept_id"))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(R.SPECIMEN_PREFERENCE) + 1)).cast("int")
    best = cands.groupBy("measurement_concept_id").agg(
        F.min_by("specimen_concept_id", F.struct(rank.alias("r"), F.col("specimen_concept_id").alias("i"))).alias(
            "specimen_concept_id"
        )
    )
    m = measurement.join(best, "measurement_concept_id")
    return m.select(
        "measurement_source_value",
        "person_id",
        F.col("specimen_concept_id").cast("int").alias("specimen_concept_id"),
        F.lit(R.SPECIMEN_TYPE).alias("specimen_type_concept_id"),
        F.col("measurement_date").alias("specimen_date"),
        "measurement_id",
    )


# Reference SQL (DuckDB): NPI backfill over the repaired rendering providers.
BACKFILL_NPI_SQL = f"""
WITH p AS (SELECT DISTINCT rendering_last AS last_name, rendering_first AS first_name,
                  rendering_state AS state, rendering_npi AS npi FROM ({REPAIRED_HEADERS})),
best AS (SELECT last_name, coalesce(first_name, '') AS f, min(npi) AS npi_best FROM p
         WHERE last_name IS NOT NULL AND {valid_npi('npi')} GROUP BY 1, 2)
SELECT p.last_name, p.first_name, p.state, p.npi,
       CASE WHEN {valid_npi('p.npi')} THEN p.npi ELSE best.npi_best END AS npi_filled
FROM p LEFT JOIN best ON best.last_name = p.last_name AND best.f = coalesce(p.first_name, '')
"""
