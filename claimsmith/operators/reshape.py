"""Reshaping of header and line rows: code slots, service dates, stay times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.parse import midnight, parse_clock, parse_date
from claimsmith.functions.sqltext import date_text
from claimsmith.sources.tables import drop_redelivered

DIAGNOSIS_SLOTS = ("first", "second", "third", "fourth", "fifth")
INST_DIAGNOSIS_SLOTS = (
    ("principal", "principal_diagnosis_code"),
    ("admitting", "admitting_diagnosis_code"),
) + tuple((s, f"{s}_icd_9cm_or_icd_10cm") for s in DIAGNOSIS_SLOTS)
OTHER_DIAGNOSIS_SLOTS = tuple((s, f"{s}_icd_9cm_or_icd_10cm") for s in DIAGNOSIS_SLOTS)
PROCEDURE_SLOTS = (
    ("principal", "icd_9cm_or_icd_10cm_principal", "principal_procedure_date"),
    ("first", "first_icd_9cm_or_icd_10cm_1", "first_procedure_date"),
    ("second", "second_icd_9cm_or_icd_10cm_1", "second_procedure_date"),
    ("third", "third_icd_9cm_or_icd_10cm_1", "third_procedure_date"),
    ("fourth", "fourth_icd_9cm_or_icd_10cm_1", "fourth_procedure_date"),
)


def _slot_array(slots) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("slot"), F.col(code).alias("code"), F.lit(None).cast("string").alias("date_text"))
            for name, code in slots
        ]
    )


def diagnosis_slots(headers: DataFrame, keep=()) -> DataFrame:
    """One row per filled diagnosis slot: (``keep`` columns, slot, code).

    Institutional bills keep one row per distinct code, preferring principal,
    then admitting, then the numbered slots in order.  Other bills keep every
    filled slot, repeats included.  The choice is made inside each row's own
    array, so it needs no shuffle.
    """
    inst = _slot_array(INST_DIAGNOSIS_SLOTS)
    other = _slot_array(OTHER_DIAGNOSIS_SLOTS)
    filled = F.filter(
        F.when(F.col("claim_type") == "institutional", inst).otherwise(other),
        lambda x: x["code"].isNotNull(),
    )
    first_of_code = F.filter(
        filled,
        lambda x, i: ~F.exists(F.slice(filled, 1, i), lambda y: y["code"] == x["code"]),
    )
    arr = F.when(F.col("claim_type") == "institutional", first_of_code).otherwise(filled)
    out = headers.select(*keep, F.explode(arr).alias("_x"))
    return out.select(*keep, F.col("_x.slot").alias("slot"), F.col("_x.code").alias("code"))


def procedure_slots(headers: DataFrame, keep=()) -> DataFrame:
    """One row per filled institutional procedure slot with its own date."""
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("slot"), F.col(code).alias("code"), F.col(date).alias("date_text"))
            for name, code, date in PROCEDURE_SLOTS
        ]
    )
    inst = headers.where(F.col("claim_type") == "institutional")
    out = inst.select(*keep, F.explode(F.filter(arr, lambda x: x["code"].isNotNull())).alias("_x"))
    return out.select(
        *keep,
        F.col("_x.slot").alias("slot"),
        F.col("_x.code").alias("code"),
        parse_date(F.col("_x.date_text")).alias("slot_date"),
    )


def unpivot_code_slots(headers: DataFrame) -> DataFrame:
    """Diagnosis and procedure slots of each distinct header row as rows of
    (row_id, bill_id, kind, slot, code)."""
    h = drop_redelivered(headers)
    dx = diagnosis_slots(h, ["row_id", "bill_id"]).withColumn("kind", F.lit("diagnosis"))
    px = procedure_slots(h, ["row_id", "bill_id"]).withColumn("kind", F.lit("procedure"))
    cols = ["row_id", "bill_id", "kind", "slot", "code"]
    return dx.select(*cols).unionByName(px.select(*cols))


def line_dates(lines_with_header: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date`` to lines already joined to their
    header (which must carry ``period_end``).

    Start is the line from-date, for pharmacy falling back to the
    prescription date; end is the line to-date, else the header's reporting
    period end.
    """
    start = F.coalesce(
        parse_date("service_line_from_date"),
        F.when(F.col("claim_type") == "pharmacy", parse_date("prescription_line_date")),
    )
    end = F.coalesce(parse_date("service_line_to_date"), F.col("period_end"))
    return lines_with_header.withColumns({"start_date": start, "end_date": end})


def resolve_service_dates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Start and end date of every line that has a header of the same claim
    type, period and bill; a line meets each matching header row, repeated
    deliveries included."""
    h = headers.select("claim_type", "period", "bill_id", parse_date("reporting_period_end_date").alias("period_end"))
    j = lines.join(h, ["claim_type", "period", "bill_id"])
    return line_dates(j).select("row_id", "bill_id", "claim_type", "start_date", "end_date")


def admission_stamp(date_text: str, hour_text: str, period_text: str) -> F.Column:
    """With date and hour text: the date at the clock's hour and minute (NULL
    when either does not read).  With only a date: midnight.  Without a date:
    the reporting period date at midnight."""
    d = parse_date(date_text)
    return (
        F.when(F.col(date_text).isNull(), midnight(parse_date(period_text)))
        .when(F.col(hour_text).isNull(), midnight(d))
        .otherwise(parse_clock(d, hour_text))
    )


def admission_timestamps(headers: DataFrame) -> DataFrame:
    """Admission (start) and discharge (end) timestamps of institutional rows."""
    stamp = admission_stamp
    inst = headers.where(F.col("claim_type") == "institutional")
    return inst.withColumns(
        {
            "start_ts": stamp("admission_date", "admission_hour", "reporting_period_start_date"),
            "end_ts": stamp("discharge_date", "discharge_hour", "reporting_period_end_date"),
        }
    )


# Reference SQL (DuckDB) stating what the queries above return.

def _dx_slots_sql() -> str:
    inst = [("principal", "principal_diagnosis_code", 0), ("admitting", "admitting_diagnosis_code", 1)] + [
        (s, f"{s}_icd_9cm_or_icd_10cm", i + 2) for i, s in enumerate(DIAGNOSIS_SLOTS)
    ]
    inst_u = " UNION ALL ".join(
        f"SELECT row_id, bill_id, '{s}' AS slot, {c} AS code, {p} AS prio FROM h WHERE claim_type = 'institutional'"
        for s, c, p in inst
    )
    other_u = " UNION ALL ".join(
        f"SELECT row_id, bill_id, '{s}' AS slot, {s}_icd_9cm_or_icd_10cm AS code FROM h "
        f"WHERE claim_type <> 'institutional'"
        for s in DIAGNOSIS_SLOTS
    )
    return f"""
(SELECT row_id, bill_id, slot, code FROM ({inst_u}) WHERE code IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY row_id, code ORDER BY prio) = 1)
UNION ALL
(SELECT row_id, bill_id, slot, code FROM ({other_u}) WHERE code IS NOT NULL)
"""


UNPIVOT_CODE_SLOTS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM bill_headers)
SELECT row_id, bill_id, 'diagnosis' AS kind, slot, code FROM ({_dx_slots_sql()})
UNION ALL
SELECT row_id, bill_id, 'procedure' AS kind, slot, code FROM (
  {" UNION ALL ".join(f"SELECT row_id, bill_id, '{s}' AS slot, {c} AS code FROM h WHERE claim_type = 'institutional'"
                      for s, c, _ in PROCEDURE_SLOTS)}
) WHERE code IS NOT NULL
"""

RESOLVE_SERVICE_DATES_SQL = f"""
SELECT l.row_id, l.bill_id, l.claim_type,
       coalesce({date_text('l.service_line_from_date')},
                CASE WHEN l.claim_type = 'pharmacy' THEN {date_text('l.prescription_line_date')} END) AS start_date,
       coalesce({date_text('l.service_line_to_date')}, {date_text('h.reporting_period_end_date')}) AS end_date
FROM bill_lines l JOIN bill_headers h ON l.claim_type = h.claim_type AND l.period = h.period AND l.bill_id = h.bill_id
"""
