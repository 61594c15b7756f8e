"""Operators on small hand-built rows with hand-worked answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from claimsmith.operators import cohort
from claimsmith.operators.keys import derive_entity_keys, repair_shifted_names
from claimsmith.operators.numbering import dense_id_map, number_rows
from claimsmith.operators.quality import audit_not_null, audit_references, audit_unique
from claimsmith.operators.reshape import admission_timestamps, diagnosis_slots, resolve_service_dates
from claimsmith.operators.vocab import concept_map, route_codes_by_domain
from claimsmith.plans.cdm import backfill_npi, canonical_site_name, recover_shifted_codes
from claimsmith.schemas import CONCEPT_RELATIONSHIP_SCHEMA, CONCEPT_SCHEMA, HEADER_COLUMNS
from claimsmith.sources.feeds import merge_by_key
from claimsmith.sources.tables import as_text, conform

D0 = dt.date(2020, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def headers(spark, rows):
    """Header rows from dicts; every other feed column is NULL text."""
    cols = sorted({k for r in rows for k in r})
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    return as_text(df, HEADER_COLUMNS)


def concepts(spark, rows):
    """Concept rows: (id, name, domain, vocabulary, class, standard, code, invalid)."""
    full = [(i, n, d, v, c, s, code, D0, D0, inv) for i, n, d, v, c, s, code, inv in rows]
    return conform(spark.createDataFrame(full, CONCEPT_SCHEMA), CONCEPT_SCHEMA)


def test_merge_by_key_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "1")], "row_id string, v string")
    batch = spark.createDataFrame([("b", "2"), ("c", "1")], "row_id string, v string")
    once = merge_by_key(target, batch)
    twice = merge_by_key(once, batch)
    want = [("a", "1"), ("b", "2"), ("c", "1")]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_complex_cohort_ranks_by_bills_times_types(spark):
    rows = [{"row_id": f"p{i}", "patient_account_number": "P", "claim_type": "professional"} for i in range(5)]
    rows += [{"row_id": f"q{i}", "patient_account_number": "Q", "claim_type": "professional"} for i in range(2)]
    rows += [{"row_id": "q9", "patient_account_number": "Q", "claim_type": "pharmacy"}]
    rows += [{"row_id": "e", "patient_account_number": "", "claim_type": "pharmacy"}]
    out = cohort.select_complex_cohort(headers(spark, rows), 10).collect()
    assert [(r.account, r.score, r.bills, r.types) for r in out] == [("Q", 6, 3, 2), ("P", 5, 5, 1)]


def test_random_cohort_is_seeded_and_whole_when_small(spark):
    acc = spark.createDataFrame([(f"A{i}",) for i in range(50)], "account string")
    a = [r.account for r in cohort.sample_random_cohort(acc, 10, 7).collect()]
    b = [r.account for r in cohort.sample_random_cohort(acc.repartition(5), 10, 7).collect()]
    assert a == b and len(set(a)) == 10
    assert cohort.sample_random_cohort(acc, 500, 7).count() == 50


def test_person_key_splits_moves_and_is_60_bits(spark):
    rows = [
        {"row_id": "1", "patient_account_number": "A", "employee_mailing_postal_code": "10001"},
        {"row_id": "2", "patient_account_number": "A", "employee_mailing_postal_code": "10002"},
        {"row_id": "3", "patient_account_number": "A", "employee_mailing_postal_code": "10002"},
    ]
    k = {r.row_id: r.person_key for r in derive_entity_keys(headers(spark, rows)).collect()}
    assert k["1"] != k["2"] and k["2"] == k["3"]
    assert all(0 <= v < 2**60 for v in k.values())


def test_dense_ids_are_gap_free_in_key_order(spark):
    keys = spark.createDataFrame([(30,), (4,), (30,), (None,)], "k bigint")
    assert sorted(map(tuple, dense_id_map(keys, "k").collect())) == [(4, 1), (30, 2)]
    rnd = random.Random(3)
    vals = [rnd.randrange(-(2**40), 2**40) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "k bigint")
    got = sorted(map(tuple, dense_id_map(df, "k").collect()))
    assert got == [(v, i + 1) for i, v in enumerate(sorted(set(vals)))]


def test_number_rows_is_one_to_n(spark):
    df = spark.createDataFrame([(i % 7, "x") for i in range(200)], "a int, b string")
    ids = sorted(r.id for r in number_rows(df, "id").collect())
    assert ids == list(range(1, 201))


def test_number_rows_splits_a_hot_group_of_copies(spark):
    rows = [(1, "hot")] * 250 + [(i, None) for i in range(30)]
    df = spark.createDataFrame(rows, "a int, b string")
    out = number_rows(df, "id").collect()
    assert sorted(r.id for r in out) == list(range(1, 281))
    assert sum(1 for r in out if r.b == "hot") == 250
    again = number_rows(df, "id").collect()
    assert sorted(map(tuple, again), key=lambda r: r[2]) == sorted(map(tuple, out), key=lambda r: r[2])


def test_admission_clock_text(spark):
    base = {"claim_type": "institutional", "admission_date": "2020-03-04T00:00:00.000",
            "reporting_period_start_date": "2020-01-01T00:00:00.000"}
    rows = [
        dict(base, row_id="a", admission_hour="1:05:09 PM"),
        dict(base, row_id="b", admission_hour="13"),
        dict(base, row_id="c"),
        dict(base, row_id="d", admission_date=None),
        dict(base, row_id="e", admission_date="N", admission_hour="8:30 AM"),
    ]
    got = {r.row_id: r.start_ts for r in admission_timestamps(headers(spark, rows)).collect()}
    assert got["a"] == dt.datetime(2020, 3, 4, 13, 5)
    assert got["b"] is None
    assert got["c"] == dt.datetime(2020, 3, 4)
    assert got["d"] == dt.datetime(2020, 1, 1)
    assert got["e"] is None


def test_diagnosis_slots_keep_priority_on_inst_and_repeats_elsewhere(spark):
    rows = [
        {"row_id": "i", "claim_type": "institutional", "principal_diagnosis_code": "M54.5",
         "second_icd_9cm_or_icd_10cm": "M54.5", "first_icd_9cm_or_icd_10cm": "S13.4"},
        {"row_id": "p", "claim_type": "professional", "first_icd_9cm_or_icd_10cm": "M54.5",
         "second_icd_9cm_or_icd_10cm": "M54.5", "third_icd_9cm_or_icd_10cm": ""},
    ]
    got = sorted((r.row_id, r.slot, r.code) for r in diagnosis_slots(headers(spark, rows), ["row_id"]).collect())
    assert got == [("i", "first", "S13.4"), ("i", "principal", "M54.5"),
                   ("p", "first", "M54.5"), ("p", "second", "M54.5"), ("p", "third", "")]


def test_shifted_rows_repair_and_recovery(spark):
    h = headers(spark, [
        {"row_id": "p1", "claim_type": "professional", "rendering_bill_provider_last": "N",
         "rendering_bill_provider_first": "DOE", "rendering_bill_provider_state_1": "ALEX",
         "rendering_bill_provider_4": "12"},
        {"row_id": "p2", "claim_type": "professional", "rendering_bill_provider_last": "N",
         "rendering_bill_provider_first": "DOE", "rendering_bill_provider_4": "1234567890"},
        {"row_id": "i1", "claim_type": "institutional", "billing_provider_state_code": "GENERAL HOSPITAL",
         "billing_provider_last_name": "M54.5"},
        {"row_id": "i2", "claim_type": "institutional", "billing_provider_state_code": "GENERAL HOSPITAL",
         "billing_provider_last_name": "M54.5", "first_icd_9cm_or_icd_10cm": "M54.5"},
    ])
    rep = {r.row_id: (r.rendering_last, r.rendering_first, r.rendering_state) for r in repair_shifted_names(h).collect()}
    assert rep["p1"] == ("DOE", "ALEX", None)
    assert rep["p2"][0] == "N"
    c = concepts(spark, [(1, "Low back pain", "Condition", "ICD10CM", "Dx", None, "M54.5", None)])
    got = [r.row_id for r in recover_shifted_codes(h, c, "Condition").collect()]
    assert got == ["i1"]


def test_backfill_npi_by_name(spark):
    p = spark.createDataFrame(
        [("SMITH", "JO", "TX", "12"), ("SMITH", "JO", "CA", "2222222222"), ("SMITH", "JO", "NY", "1111111111"),
         ("LEE", None, "TX", "N"), ("LEE", "", "TX", "3333333333"), (None, "X", "TX", "9")],
        "last_name string, first_name string, state string, npi string",
    )
    got = {(r.last_name, r.state): r.npi_filled for r in backfill_npi(p).collect()}
    assert got[("SMITH", "TX")] == "1111111111"
    assert got[("SMITH", "CA")] == "2222222222"
    assert got[("LEE", "TX")] in ("3333333333",)
    assert got[(None, "TX")] is None


def test_site_name_rules(spark):
    names = ["NYTEL THERAPY #12", "BAMI CLINIC OF THE GREATER VALLEY AREA", "OLKA PHARMACY, INC.", "Olka llc", "ROUTE 12", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(canonical_site_name("n")).collect()]
    assert got == ["NYTEL THERAPY", "BAMI CLINIC", "OLKA PHARMACY", "Olka llc", "ROUTE 12", None]
    own = (("^ROUTE", "RT"), ("12$", "XII"))
    assert [r[0] for r in df.select(canonical_site_name("n", own)).collect()][4] == "RT 12"


def test_service_dates_meet_each_delivered_header(spark):
    lines = spark.createDataFrame(
        [("l1", "b1", "pharmacy", "p", None, None, "2020-01-05"), ("l2", "b2", "pharmacy", "p", "2020-01-01", None, None)],
        "row_id string, bill_id string, claim_type string, period string, service_line_from_date string, "
        "service_line_to_date string, prescription_line_date string",
    )
    headers = spark.createDataFrame(
        [("h1", "b1", "pharmacy", "p", "2020-01-31")] * 2,
        "row_id string, bill_id string, claim_type string, period string, reporting_period_end_date string",
    )
    got = [(r.row_id, str(r.start_date), str(r.end_date)) for r in resolve_service_dates(lines, headers).collect()]
    assert got == [("l1", "2020-01-05", "2020-01-31")] * 2


def test_routing_and_standard_mapping(spark):
    c = concepts(spark, [
        (10, "dx a", "Condition", "ICD9CM", "Dx", None, "V12", None),
        (11, "dx a10", "Observation", "ICD10CM", "Dx", None, "V12", None),
        (20, "std", "Condition", "ICD10CM", "Dx", "S", "S13", None),
        (30, "src", "Condition", "ICD10CM", "Dx", None, "M54", None),
        (40, "src2", "Condition", "ICD10CM", "Dx", None, "M55", None),
        (7, "t7", "Condition", "SNOMED", "Clin", "S", "7", None),
        (9, "t9", "Condition", "SNOMED", "Clin", "S", "9", None),
        (8, "t8", "Condition", "SNOMED", "Clin", "S", "8", "D"),
    ])
    rel = spark.createDataFrame(
        [(30, 9, "Maps to", D0, D0, None), (30, 7, "MAPS TO", D0, D0, None), (40, 8, "Maps to", D0, D0, None)],
        CONCEPT_RELATIONSHIP_SCHEMA,
    )
    codes = spark.createDataFrame([("V12",), ("XX",)], "code string")
    routed = route_codes_by_domain(codes, c, ("ICD9CM", "ICD10CM")).collect()
    assert [(r.code, r.domain_id) for r in routed] == [("V12", "Condition")]
    m = {r.code: (r.source_concept_id, r.standard_concept_id) for r in concept_map(c, rel, "Condition").collect()}
    assert m["S13"] == (20, 20)
    assert m["M54"] == (30, 7)
    assert m["M55"] == (40, 0)


def _brute_eras(rows, gap, mode):
    """Row-at-a-time statement of the era rule: rows (s, e, tie, v) of one
    key in (s, e, tie) order; returns sorted (start, end, rows, sum of v)."""
    out, cur, reach, last = [], None, None, None
    for s, e, _, v in sorted(rows, key=lambda r: r[:3]):
        prev = reach if mode == "reach" else last
        if prev is None or s > prev + gap:
            cur = [s, e, 0, 0]
            out.append(cur)
        cur[1], cur[2], cur[3] = max(cur[1], e), cur[2] + 1, cur[3] + v
        reach = e if reach is None else max(reach, e)
        last = e
    return sorted(tuple(x) for x in out)


def _era_rows(rnd, n, span, width, low_share):
    rows = []
    for i in range(n):
        s = rnd.randrange(0, span)
        # Some rows end before they start, as dirty fills do.
        e = s - rnd.randrange(1, 60) if rnd.random() < low_share else s + rnd.randrange(0, width)
        rows.append((s, e, i, rnd.randrange(0, 5)))
    return rows


def test_audits_find_offenders(spark):
    df = spark.createDataFrame([("a", "1", None), ("a", None, "x"), ("b", "2", "")], "row_id string, x string, y string")
    assert [(r.value, r["count"]) for r in audit_unique(df, "row_id").collect()] == [("a", 2)]
    assert sorted(map(tuple, audit_not_null(df, ["x", "y"]).collect())) == [("a", "x"), ("a", "y")]
    parent = spark.createDataFrame([("1",)], "k string")
    assert sorted(r.row_id for r in audit_references(df, ["x"], parent, ["k"]).collect()) == ["b"]


def test_exact_percentiles_match_linear_interpolation(spark):
    import numpy as np

    from claimsmith.operators.stats import exact_percentiles

    rnd = random.Random(5)
    rows = [("hot", float(rnd.randrange(0, 300))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [("one", 7.0), ("ties", 2.0), ("ties", 2.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.95]
    out = exact_percentiles(df, ["g"], "v", probs, ["a", "b", "c", "d"])
    got = {r.g: (r.a, r.b, r.c, r.d) for r in out.collect()}
    for g in ("hot", "small", "one", "ties"):
        vals = [v for k, v in rows if k == g and v is not None]
        want = tuple(float(np.percentile(vals, 100 * p)) for p in probs)
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[g], want)), (g, got[g], want)
    assert "nul" not in got
    assert exact_percentiles(df.limit(0), ["g"], "v", [0.5], ["m"]).collect() == []
