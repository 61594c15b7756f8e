"""Trend analyses straight over the raw bill feeds; no vocabulary needed.

Each function takes the all-text ``headers`` / ``lines`` DataFrames and
returns a lazy result.  All parsing is lenient (see ``functions.parse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.parse import money, number, parse_date, year_in
from claimsmith.functions.rules import ICD10_CHAPTERS, RAW_OPIOID_WORDS
from claimsmith.functions.sqltext import date_text, money_text
from claimsmith.operators.keys import derive_entity_keys
from claimsmith.operators.stats import exact_percentiles, sum_decimal

DEFAULT_YEARS = (2010, 2025)


def _bill_amounts(headers: DataFrame) -> DataFrame:
    return headers.select(
        "row_id",
        "claim_type",
        money("total_charge_per_bill").alias("charge"),
        money("total_amount_paid_per_bill").alias("paid"),
        parse_date("date_of_bill").alias("bill_date"),
    )


def bill_totals_by_category(headers: DataFrame) -> DataFrame:
    """Bills, charged and paid per claim type, with the date range of bills."""
    return (
        _bill_amounts(headers)
        .groupBy("claim_type")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            sum_decimal("charge").alias("charged"),
            sum_decimal("paid").alias("paid"),
            F.min("bill_date").alias("first_bill"),
            F.max("bill_date").alias("last_bill"),
        )
    )


def annual_cost_trend(headers: DataFrame, max_year: int = 2025) -> DataFrame:
    """Yearly bills, charged and paid sums and means per claim type."""
    b = _bill_amounts(headers).where(year_in("bill_date", (None, max_year)))
    return b.groupBy(F.year("bill_date").alias("year"), "claim_type").agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(sum_decimal("charge"), F.lit(0).cast("decimal(38,2)")).alias("charged"),
        F.coalesce(sum_decimal("paid"), F.lit(0).cast("decimal(38,2)")).alias("paid"),
        F.avg(F.col("charge").cast("double")).alias("mean_charge"),
        F.avg(F.col("paid").cast("double")).alias("mean_paid"),
    )


def reimbursement_trend(headers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Yearly charged, paid and paid ratio per claim type over bills with a
    positive charge."""
    b = _bill_amounts(headers).where((F.col("charge") > 0) & year_in("bill_date", years))
    agg = b.groupBy(F.year("bill_date").alias("year"), "claim_type").agg(
        sum_decimal("charge").alias("charged"), sum_decimal("paid").alias("paid")
    )
    return agg.withColumn("rate", (F.col("paid").cast("double") / F.col("charged").cast("double")))


def _prof_lines(lines: DataFrame) -> DataFrame:
    return lines.where(
        (F.col("claim_type") == "professional") & F.col("hcpcs_line_procedure_billed").isNotNull()
    )


def billed_procedure_ranking(lines: DataFrame) -> DataFrame:
    """Every professional procedure code with its line count and amounts."""
    p = _prof_lines(lines).select(
        F.col("hcpcs_line_procedure_billed").alias("code"),
        money("total_charge_per_line").alias("charge"),
        money("total_amount_paid_per_line").alias("paid"),
    )
    return p.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_decimal("charge").alias("charged"),
        sum_decimal("paid").alias("paid"),
        F.avg(F.col("paid").cast("double")).alias("mean_paid"),
    )


def code_labels(concept: DataFrame, vocabularies=("CPT4", "HCPCS")) -> DataFrame:
    """One label per code: the name of the lowest concept id with that code."""
    c = concept.where(F.col("vocabulary_id").isin(*vocabularies))
    return c.groupBy(F.col("concept_code").alias("code")).agg(
        F.min_by("concept_name", "concept_id").alias("label")
    )


def top_billed_procedures(lines: DataFrame, concept: DataFrame, n: int = 15) -> DataFrame:
    """The professional procedure codes billed on the most lines."""
    top = billed_procedure_ranking(lines).orderBy(F.desc("lines"), F.asc("code")).limit(n)
    out = top.join(code_labels(concept), "code", "left")
    return out.select(
        "code", F.coalesce("label", F.lit("")).alias("label"), "lines", "charged", "paid", "mean_paid"
    )


def top_procedure_trend(lines: DataFrame, n: int = 5, max_year: int = 2025) -> DataFrame:
    """Yearly line counts of the all-time most billed professional codes."""
    top = billed_procedure_ranking(lines).orderBy(F.desc("lines"), F.asc("code")).limit(n).select("code")
    p = _prof_lines(lines).select(
        F.col("hcpcs_line_procedure_billed").alias("code"),
        parse_date("service_line_from_date").alias("d"),
    ).where(year_in("d", (None, max_year)))
    p = p.join(F.broadcast(top), "code", "left_semi")
    return p.groupBy(F.year("d").alias("year"), "code").agg(F.count(F.lit(1)).alias("lines"))


def _prof_first_diagnoses(headers: DataFrame) -> DataFrame:
    return headers.where(
        (F.col("claim_type") == "professional") & F.col("first_icd_9cm_or_icd_10cm").isNotNull()
    ).select(F.col("first_icd_9cm_or_icd_10cm").alias("code"))


def top_primary_diagnoses(headers: DataFrame, n: int = 15) -> DataFrame:
    """Most frequent first diagnoses on professional bills, with ICD version
    (ICD-10 only when the code has a dot and starts with a letter)."""
    top = (
        _prof_first_diagnoses(headers)
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("bills"))
        .orderBy(F.desc("bills"), F.asc("code"))
        .limit(n)
    )
    icd10 = F.col("code").contains(".") & F.col("code").rlike("^[A-Z]")
    return top.select("code", "bills", F.when(icd10, "ICD-10").otherwise("ICD-9").alias("version"))


def icd10_chapters(headers: DataFrame) -> DataFrame:
    """Professional first diagnoses starting with a capital letter, by chapter."""
    d = _prof_first_diagnoses(headers).where(F.col("code").rlike("^[A-Z]"))
    letter = F.substring("code", 1, 1)
    chapter = F.coalesce(
        F.create_map(*[x for k, v in ICD10_CHAPTERS.items() for x in (F.lit(k), F.lit(v))])[letter],
        F.lit("Other"),
    )
    return d.groupBy(chapter.alias("chapter")).agg(F.count(F.lit(1)).alias("bills"))


def _pharmacy_fills(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("claim_type") == "pharmacy").select(
        F.col("drug_name").alias("drug"),
        money("drugs_supplies_billed_amount").alias("billed"),
        money("total_amount_paid_per_line").alias("paid"),
        number("drugs_supplies_quantity").alias("quantity"),
        parse_date("prescription_line_date").alias("rx_date"),
    )


def drug_ranking(lines: DataFrame) -> DataFrame:
    """Every non-NULL pharmacy drug name with fills and amounts."""
    f = _pharmacy_fills(lines).where(F.col("drug").isNotNull())
    return f.groupBy("drug").agg(
        F.count(F.lit(1)).alias("fills"),
        sum_decimal("billed").alias("billed"),
        sum_decimal("paid").alias("paid"),
        F.avg(F.col("paid").cast("double")).alias("mean_paid"),
        F.sum("quantity").alias("quantity"),
    )


def top_drugs(lines: DataFrame, n: int = 15) -> DataFrame:
    """The pharmacy drug names with the most fills."""
    return drug_ranking(lines).orderBy(F.desc("fills"), F.asc("drug")).limit(n)


def top_drug_trend(lines: DataFrame, n: int = 5, years=DEFAULT_YEARS) -> DataFrame:
    """Yearly fills of the all-time most filled drug names."""
    top = top_drugs(lines, n).select("drug")
    f = _pharmacy_fills(lines).where(year_in("rx_date", years)).join(F.broadcast(top), "drug", "left_semi")
    return f.groupBy(F.year("rx_date").alias("year"), "drug").agg(F.count(F.lit(1)).alias("fills"))


def raw_opioid_flag(name_col) -> F.Column:
    """True when the upper-cased raw drug name contains an opioid word."""
    up = F.upper(F.col(name_col) if isinstance(name_col, str) else name_col)
    cond = F.lit(False)
    for w in RAW_OPIOID_WORDS:
        cond = cond | F.coalesce(F.contains(up, F.lit(w.upper())), F.lit(False))
    return cond


def opioid_class_trend(lines: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Yearly pharmacy fills and paid, opioid versus other, as columns."""
    f = _pharmacy_fills(lines).where(year_in("rx_date", years)).withColumn("opioid", raw_opioid_flag("drug"))
    zero = F.lit(0).cast("decimal(38,2)")
    agg = f.groupBy(F.year("rx_date").alias("year")).agg(
        F.count_if("opioid").alias("opioid_fills"),
        F.count_if(~F.col("opioid")).alias("other_fills"),
        F.coalesce(sum_decimal(F.when(F.col("opioid"), F.col("paid"))), zero).alias("opioid_paid"),
        F.coalesce(sum_decimal(F.when(~F.col("opioid"), F.col("paid"))), zero).alias("other_paid"),
    )
    return agg.withColumn(
        "opioid_pct", 100.0 * F.col("opioid_fills") / (F.col("opioid_fills") + F.col("other_fills"))
    )


def opioid_class_long(lines: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """The same fills in long form: one row per (year, class)."""
    f = _pharmacy_fills(lines).where(year_in("rx_date", years))
    cls = F.when(raw_opioid_flag("drug"), "Opioid").otherwise("Other")
    return f.groupBy(F.year("rx_date").alias("year"), cls.alias("drug_class")).agg(
        F.count(F.lit(1)).alias("fills"), sum_decimal("paid").alias("paid")
    )


def institutional_charge_stats(headers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Yearly institutional charge quartiles, 95th percentile, mean, sums and
    paid rate."""
    b = (
        _bill_amounts(headers)
        .where((F.col("claim_type") == "institutional") & F.col("charge").isNotNull() & year_in("bill_date", years))
        .withColumn("year", F.year("bill_date"))
    )
    sums = b.groupBy("year").agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg(F.col("charge").cast("double")).alias("mean_charge"),
        sum_decimal("charge").alias("charged"),
        sum_decimal("paid").alias("paid"),
    )
    q = exact_percentiles(b, ["year"], "charge", [0.25, 0.5, 0.75, 0.95], ["q25", "median", "q75", "p95"])
    out = sums.join(q, "year")
    return out.select(
        "year", "bills", "q25", "median", "q75", "p95", "mean_charge", "charged", "paid",
        F.try_divide(100.0 * F.col("paid").cast("double"), F.col("charged").cast("double")).alias("paid_pct"),
    )


def approx_charge_quantiles(headers: DataFrame, years=DEFAULT_YEARS, accuracy: int = 10000) -> DataFrame:
    """Approximate yearly charge quantiles per claim type from a mergeable
    sketch: one pass, bounded memory per group, rank error about 1/accuracy."""
    b = _bill_amounts(headers).where(F.col("charge").isNotNull() & year_in("bill_date", years))
    pct = F.percentile_approx(
        F.col("charge").cast("double"), F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.95)]), accuracy
    )
    agg = b.groupBy(F.year("bill_date").alias("year"), "claim_type").agg(
        F.count(F.lit(1)).alias("bills"), pct.alias("_q")
    )
    return agg.select(
        "year", "claim_type", "bills",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "median", "q75", "p95"])],
    )


def payment_lag(headers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Mean and median days from bill date to insurer payment."""
    b = headers.select(
        "claim_type",
        parse_date("date_of_bill").alias("bill_date"),
        parse_date("date_insurer_paid_bill").alias("paid_date"),
    ).where(year_in("bill_date", years) & F.col("paid_date").isNotNull())
    b = b.withColumn("lag", F.datediff("paid_date", "bill_date")).where((F.col("lag") >= 0) & (F.col("lag") < 365))
    b = b.withColumn("year", F.year("bill_date"))
    means = b.groupBy("year", "claim_type").agg(F.avg("lag").alias("mean_days"))
    med = exact_percentiles(b, ["year", "claim_type"], "lag", [0.5], ["median_days"])
    return means.join(med, ["year", "claim_type"])


def _gender_bills(headers: DataFrame, years) -> DataFrame:
    b = headers.where(F.col("employee_gender_code").isin("M", "F")).select(
        "claim_type",
        F.col("employee_gender_code").alias("gender"),
        money("total_charge_per_bill").alias("charge"),
        money("total_amount_paid_per_bill").alias("paid"),
        parse_date("date_of_bill").alias("bill_date"),
    )
    return b.where(year_in("bill_date", years))


def bills_by_gender(headers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Bills per year and gender (M and F only)."""
    b = _gender_bills(headers, years)
    return b.groupBy(F.year("bill_date").alias("year"), "gender").agg(F.count(F.lit(1)).alias("bills"))


def charges_by_gender(headers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Mean charge and paid per claim type and gender over the same bills."""
    b = _gender_bills(headers, years)
    return b.groupBy("claim_type", "gender").agg(
        F.avg(F.col("charge").cast("double")).alias("mean_charge"),
        F.avg(F.col("paid").cast("double")).alias("mean_paid"),
        F.count(F.lit(1)).alias("bills"),
    )


def injury_to_bill_lag(headers: DataFrame, bins: int = 60, max_days: int = 3650) -> DataFrame:
    """Histogram (equal bins over [0, max_days + 1)) and median of the days
    from injury to every bill, per claim type."""
    b = headers.select(
        "claim_type",
        F.datediff(parse_date("date_of_bill"), parse_date("employee_date_of_injury")).alias("days"),
    ).where((F.col("days") >= 0) & (F.col("days") <= max_days))
    b = b.withColumn("bin", (F.floor(F.col("days") * bins / (max_days + 1)) + 1).cast("int"))
    hist = b.groupBy("claim_type", "bin").agg(F.count(F.lit(1)).alias("bills"))
    med = exact_percentiles(b, ["claim_type"], "days", [0.5], ["median_days"])
    return hist.join(F.broadcast(med), "claim_type").select("claim_type", "bin", "bills", "median_days")


def billing_kpis(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One-row billing headline: bills, charged, paid, paid share, opioid share
    of pharmacy fills and distinct persons."""
    h = _bill_amounts(headers).agg(
        F.count(F.lit(1)).alias("bills"),
        sum_decimal("charge").alias("charged"),
        sum_decimal("paid").alias("paid"),
    )
    rx = lines.where(F.col("claim_type") == "pharmacy").agg(
        F.try_divide(100.0 * F.count_if(raw_opioid_flag("drug_name")), F.count(F.lit(1)).cast("double")).alias("opioid_pct")
    )
    persons = derive_entity_keys(headers).agg(F.count_distinct("person_key").alias("persons"))
    out = h.crossJoin(F.broadcast(rx)).crossJoin(F.broadcast(persons))
    return out.select(
        "bills", "charged", "paid",
        F.try_divide(100.0 * F.col("paid").cast("double"), F.col("charged").cast("double")).alias("paid_pct"),
        "opioid_pct", "persons",
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over the
# stored tables registered as views under their own names.

_d = date_text
_m = money_text


_BILLS = f"""SELECT claim_type, {_m('total_charge_per_bill')} AS charge,
    {_m('total_amount_paid_per_bill')} AS paid, {_d('date_of_bill')} AS bill_date FROM bill_headers"""

BILL_TOTALS_BY_CATEGORY_SQL = f"""
SELECT claim_type, count(*) AS bills, CAST(sum(charge) AS DECIMAL(38,2)) AS charged,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid, min(bill_date) AS first_bill, max(bill_date) AS last_bill
FROM ({_BILLS}) GROUP BY claim_type
"""

ANNUAL_COST_TREND_SQL = f"""
SELECT CAST(year(bill_date) AS INT) AS year, claim_type, count(*) AS bills,
       CAST(coalesce(sum(charge), 0) AS DECIMAL(38,2)) AS charged,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(38,2)) AS paid,
       avg(CAST(charge AS DOUBLE)) AS mean_charge, avg(CAST(paid AS DOUBLE)) AS mean_paid
FROM ({_BILLS}) WHERE bill_date IS NOT NULL AND year(bill_date) <= 2025 GROUP BY 1, 2
"""

REIMBURSEMENT_TREND_SQL = f"""
SELECT CAST(year(bill_date) AS INT) AS year, claim_type, CAST(sum(charge) AS DECIMAL(38,2)) AS charged,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid, CAST(sum(paid) AS DOUBLE) / CAST(sum(charge) AS DOUBLE) AS rate
FROM ({_BILLS}) WHERE charge > 0 AND year(bill_date) BETWEEN 2010 AND 2025 GROUP BY 1, 2
"""

_PROF_CODES = f"""SELECT hcpcs_line_procedure_billed AS code, {_m('total_charge_per_line')} AS charge,
    {_m('total_amount_paid_per_line')} AS paid, {_d('service_line_from_date')} AS d
    FROM bill_lines WHERE claim_type = 'professional' AND hcpcs_line_procedure_billed IS NOT NULL"""

TOP_BILLED_PROCEDURES_SQL = f"""
WITH r AS (SELECT code, count(*) AS lines, CAST(sum(charge) AS DECIMAL(38,2)) AS charged,
                  CAST(sum(paid) AS DECIMAL(38,2)) AS paid, avg(CAST(paid AS DOUBLE)) AS mean_paid
           FROM ({_PROF_CODES}) GROUP BY code ORDER BY lines DESC, code LIMIT 15),
     lbl AS (SELECT concept_code AS code, arg_min(concept_name, concept_id) AS label FROM concept
             WHERE vocabulary_id IN ('CPT4', 'HCPCS') GROUP BY concept_code)
SELECT r.code, coalesce(lbl.label, '') AS label, lines, charged, paid, mean_paid
FROM r LEFT JOIN lbl USING (code)
"""

TOP_PROCEDURE_TREND_SQL = f"""
WITH top AS (SELECT code FROM ({_PROF_CODES}) GROUP BY code ORDER BY count(*) DESC, code LIMIT 5)
SELECT CAST(year(d) AS INT) AS year, code, count(*) AS lines
FROM ({_PROF_CODES}) WHERE code IN (SELECT code FROM top) AND d IS NOT NULL AND year(d) <= 2025
GROUP BY 1, 2
"""

_FIRST_DX = """SELECT first_icd_9cm_or_icd_10cm AS code FROM bill_headers
    WHERE claim_type = 'professional' AND first_icd_9cm_or_icd_10cm IS NOT NULL"""

TOP_PRIMARY_DIAGNOSES_SQL = f"""
SELECT code, count(*) AS bills,
       CASE WHEN contains(code, '.') AND regexp_matches(code, '^[A-Z]') THEN 'ICD-10' ELSE 'ICD-9' END AS version
FROM ({_FIRST_DX}) GROUP BY code ORDER BY bills DESC, code LIMIT 15
"""

ICD10_CHAPTERS_SQL = f"""
SELECT CASE substr(code, 1, 1)
         WHEN 'S' THEN 'Injury/Trauma (S)' WHEN 'M' THEN 'Musculoskeletal (M)'
         WHEN 'T' THEN 'Poisoning/External (T)' WHEN 'G' THEN 'Nervous System (G)'
         WHEN 'R' THEN 'Symptoms/Signs (R)' WHEN 'H' THEN 'Eye/Ear (H)' WHEN 'K' THEN 'Digestive (K)'
         WHEN 'J' THEN 'Respiratory (J)' WHEN 'L' THEN 'Skin (L)' ELSE 'Other' END AS chapter,
       count(*) AS bills
FROM ({_FIRST_DX}) WHERE regexp_matches(code, '^[A-Z]') GROUP BY 1
"""

_FILLS = f"""SELECT drug_name AS drug, {_m('drugs_supplies_billed_amount')} AS billed,
    {_m('total_amount_paid_per_line')} AS paid, TRY_CAST(drugs_supplies_quantity AS DOUBLE) AS quantity,
    {_d('prescription_line_date')} AS rx_date FROM bill_lines WHERE claim_type = 'pharmacy'"""

TOP_DRUGS_SQL = f"""
SELECT drug, count(*) AS fills, CAST(sum(billed) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid, avg(CAST(paid AS DOUBLE)) AS mean_paid, sum(quantity) AS quantity
FROM ({_FILLS}) WHERE drug IS NOT NULL GROUP BY drug ORDER BY fills DESC, drug LIMIT 15
"""

TOP_DRUG_TREND_SQL = f"""
WITH top AS (SELECT drug FROM ({_FILLS}) WHERE drug IS NOT NULL GROUP BY drug ORDER BY count(*) DESC, drug LIMIT 5)
SELECT CAST(year(rx_date) AS INT) AS year, drug, count(*) AS fills
FROM ({_FILLS}) WHERE drug IN (SELECT drug FROM top) AND year(rx_date) BETWEEN 2010 AND 2025 GROUP BY 1, 2
"""

_OPIOID_RAW = " OR ".join(
    f"contains(upper(coalesce(drug, '')), '{w.upper()}')" for w in RAW_OPIOID_WORDS
)

OPIOID_CLASS_TREND_SQL = f"""
WITH f AS (SELECT *, ({_OPIOID_RAW}) AS op FROM ({_FILLS}) WHERE year(rx_date) BETWEEN 2010 AND 2025)
SELECT CAST(year(rx_date) AS INT) AS year, count(*) FILTER (WHERE op) AS opioid_fills,
       count(*) FILTER (WHERE NOT op) AS other_fills,
       CAST(coalesce(sum(paid) FILTER (WHERE op), 0) AS DECIMAL(38,2)) AS opioid_paid,
       CAST(coalesce(sum(paid) FILTER (WHERE NOT op), 0) AS DECIMAL(38,2)) AS other_paid,
       100.0 * count(*) FILTER (WHERE op) / count(*) AS opioid_pct
FROM f GROUP BY 1
"""

INSTITUTIONAL_CHARGE_STATS_SQL = f"""
SELECT CAST(year(bill_date) AS INT) AS year, count(*) AS bills,
       quantile_cont(CAST(charge AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(charge AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(charge AS DOUBLE), 0.75) AS q75, quantile_cont(CAST(charge AS DOUBLE), 0.95) AS p95,
       avg(CAST(charge AS DOUBLE)) AS mean_charge, CAST(sum(charge) AS DECIMAL(38,2)) AS charged,
       CAST(sum(paid) AS DECIMAL(38,2)) AS paid, 100.0 * CAST(sum(paid) AS DOUBLE) / CAST(sum(charge) AS DOUBLE) AS paid_pct
FROM ({_BILLS}) WHERE claim_type = 'institutional' AND charge IS NOT NULL AND year(bill_date) BETWEEN 2010 AND 2025
GROUP BY 1
"""

PAYMENT_LAG_SQL = f"""
WITH b AS (SELECT claim_type, {_d('date_of_bill')} AS bill_date, {_d('date_insurer_paid_bill')} AS paid_date
           FROM bill_headers),
     l AS (SELECT claim_type, bill_date, date_diff('day', bill_date, paid_date) AS lag FROM b
           WHERE year(bill_date) BETWEEN 2010 AND 2025 AND paid_date IS NOT NULL)
SELECT CAST(year(bill_date) AS INT) AS year, claim_type, avg(lag) AS mean_days,
       CAST(median(lag) AS DOUBLE) AS median_days
FROM l WHERE lag >= 0 AND lag < 365 GROUP BY 1, 2
"""

BILLS_BY_GENDER_SQL = f"""
SELECT CAST(year({_d('date_of_bill')}) AS INT) AS year, employee_gender_code AS gender, count(*) AS bills
FROM bill_headers WHERE employee_gender_code IN ('M', 'F') AND year({_d('date_of_bill')}) BETWEEN 2010 AND 2025
GROUP BY 1, 2
"""

INJURY_TO_BILL_LAG_SQL = f"""
WITH b AS (SELECT claim_type, date_diff('day', {_d('employee_date_of_injury')}, {_d('date_of_bill')}) AS days
           FROM bill_headers),
     k AS (SELECT * FROM b WHERE days BETWEEN 0 AND 3650),
     m AS (SELECT claim_type, CAST(median(days) AS DOUBLE) AS median_days FROM k GROUP BY 1)
SELECT claim_type, CAST(floor(days * 60 / 3651) + 1 AS INT) AS bin, count(*) AS bills, any_value(median_days) AS median_days
FROM k JOIN m USING (claim_type) GROUP BY 1, 2
"""

CHARGES_BY_GENDER_SQL = f"""
SELECT claim_type, employee_gender_code AS gender, avg(CAST({_m('total_charge_per_bill')} AS DOUBLE)) AS mean_charge,
       avg(CAST({_m('total_amount_paid_per_bill')} AS DOUBLE)) AS mean_paid, count(*) AS bills
FROM bill_headers WHERE employee_gender_code IN ('M', 'F') AND year({_d('date_of_bill')}) BETWEEN 2010 AND 2025
GROUP BY 1, 2
"""

OPIOID_CLASS_FILLS_SQL = f"""
SELECT CAST(year(rx_date) AS INT) AS year, CASE WHEN ({_OPIOID_RAW}) THEN 'Opioid' ELSE 'Other' END AS drug_class,
       count(*) AS fills, CAST(sum(paid) AS DECIMAL(38,2)) AS paid
FROM ({_FILLS}) WHERE year(rx_date) BETWEEN 2010 AND 2025 GROUP BY 1, 2
"""
