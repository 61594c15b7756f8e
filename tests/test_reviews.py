"""Reviews of bills, value sets and the CDM on small rows worked out by hand."""

import datetime
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsmith.operators.cohort import cohort_sizes, extract_cohort
from claimsmith.plans import dashboard, reviews, usage
from claimsmith.schemas import HEADER_COLUMNS, LINE_COLUMNS
from claimsmith.sources import codesets, store
from claimsmith.sources.tables import Vocabulary, as_text

D0 = datetime.date(2020, 1, 1)


def day(n):
    return (D0 + datetime.timedelta(n)).isoformat() + "T00:00:00.000"


def feed(spark, columns, rows):
    """Made-up feed rows; columns that a row doesn't name are missing."""
    names = sorted({k for r in rows for k in r})
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    return as_text(df, columns)


def headers(spark, rows):
    return feed(spark, HEADER_COLUMNS, [{"row_id": f"h{i}", "claim_type": "institutional", "period": "current", "bill_id": str(i)} | r for i, r in enumerate(rows)])


def lines(spark, rows):
    return feed(spark, LINE_COLUMNS, [{"row_id": f"l{i}", "claim_type": "professional", "period": "historical"} | r for i, r in enumerate(rows)])


def test_readmissions_follow_merged_stays(spark):
    stays = [(0, 3), (3, 5), (20, 22), (52, 54), (85, 86), (52, 54)]
    rows = [{"patient_account_number": "A", "admission_date": day(a), "discharge_date": day(b)} for a, b in stays]
    rows += [
        {"patient_account_number": "B", "admission_date": day(0), "discharge_date": day(1)},
        {"patient_account_number": "B", "admission_date": day(9), "discharge_date": day(8)},  # ends before it starts
        {"patient_account_number": "B", "admission_date": day(9), "discharge_date": "N"},
        {"patient_account_number": "B", "admission_date": day(5), "discharge_date": day(6), "claim_type": "professional"},
    ]
    got = sorted(((r.admission_date - D0).days, (r.discharge_date - D0).days, (r.readmission_date - D0).days, r.days_to_readmission)
                 for r in reviews.readmissions(headers(spark, rows)).collect())
    assert got == [(0, 5, 20, 15), (20, 22, 52, 30)]


def test_payment_development_and_reserves(spark):
    def bill(injured, paid_in, paid):
        return {"employee_date_of_injury": injured and f"{injured}-05-01", "date_insurer_paid_bill": paid_in and f"{paid_in}-06-01", "total_amount_paid_per_bill": paid}

    rows = [bill(2019, 2019, "10"), bill(2019, 2021, "5"), bill(2021, 2021, "N"), bill(2020, 2019, "7"), bill(None, 2020, "1.5"), bill(2020, None, None)]
    h = headers(spark, rows)
    got = {(r.injury_year, r.development_year): (r.bills, r.paid, r.cumulative_paid) for r in reviews.payment_development(h.union(h)).collect()}
    assert got == {
        (2019, 0): (1, 10, 10), (2019, 1): (0, 0, 10), (2019, 2): (1, 5, 15), (2021, 0): (1, 0, 0), (None, None): (3, Decimal("8.5"), None),
    }
    known = spark.createDataFrame(
        [(2019, 0, 10), (2019, 1, 15), (2019, 2, 18), (2020, 0, 20), (2020, 1, 30), (2021, 0, 8), (None, None, None)],
        "injury_year int, development_year int, cumulative_paid int",
    ).withColumn("cumulative_paid", F.col("cumulative_paid").cast("decimal(38,2)"))
    got = {r.injury_year: (r.development_year, r.paid, r.ultimate, r.reserve) for r in reviews.claim_reserves(known).collect()}
    assert got == {2019: (2, 18, 18.0, 0.0), 2020: (1, 30, 36.0, 6.0), 2021: (0, 8, 14.4, 6.4)}


def test_delivery_changes_only_affected_bills(spark):
    own = lines(spark, [{"bill_id": "1", "total_amount_paid_per_line": "10"}, {"bill_id": "1", "total_amount_paid_per_line": "20"},
                        {"bill_id": "2", "total_amount_paid_per_line": "9"}, {"bill_id": "3", "total_amount_paid_per_line": "4"}])
    new = lines(spark, [{"row_id": "l1", "bill_id": "1", "total_amount_paid_per_line": "25"}, {"row_id": "x", "bill_id": "7", "total_amount_paid_per_line": "N"},
                        {"row_id": "l3", "bill_id": "8", "total_amount_paid_per_line": "4"}, {"row_id": "l3", "bill_id": "8", "total_amount_paid_per_line": "5"}])
    got = {r.bill_id: tuple(r)[2:] for r in reviews.delivery_changes(own.union(own), new.union(new.limit(1))).collect()}
    assert got == {"1": (2, 2, 30, 35, 5), "7": (0, 1, 0, 0, 0), "3": (1, 0, 4, 0, -4), "8": (0, 2, 0, 9, 9)}


def docs(spark, sets):
    """Made-up value sets: oid -> (codes, filter values, references)."""
    def body(oid, codes, filters, refs):
        return json.dumps({"id": oid, "name": f"set {oid}", "compose": {"include": [
            {"system": "http://hl7.org/fhir/sid/icd-10-cm", "concept": [{"code": c} for c in codes],
             "filter": [{"op": "descendantOf", "system": "http://www.ama-assn.org/go/cpt", "value": v} for v in filters]},
            {"valueSet": [f"http://made.up/{r}" for r in refs]}]}})

    return spark.createDataFrame([(o, body(o, *v)) for o, v in sets.items()], "oid string, body string")


@pytest.fixture(scope="module")
def vocabulary(spark):
    concept = spark.createDataFrame(
        [(1, "P", "Procedure", "CPT4", "S", None, "top"), (2, "C1", "Procedure", "CPT4", "S", None, "below"), (3, "M54.5", "Condition", "ICD10CM", None, None, "code"),
         (4, "x", "Condition", "SNOMED", "S", None, "Low back pain")],
        "concept_id long, concept_code string, domain_id string, vocabulary_id string, standard_concept string, invalid_reason string, concept_name string",
    )
    ancestor = spark.createDataFrame([(1, 1, 0), (1, 2, 1)], "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int")
    relation = spark.createDataFrame([(3, 4, "Maps to")], "concept_id_1 long, concept_id_2 long, relationship_id string")
    return Vocabulary(concept, relation, ancestor, None)


def test_value_sets_expand_from_every_root(spark, vocabulary):
    sets = docs(spark, {"X": (["a"], [], ["Y"]), "Y": (["b", "b"], ["P"], ["X", "Z"]), "Z": ([], [], ["GONE"]), "W": ([], [], ["X", "Y"])})
    rows = codesets.expand_value_sets(sets, vocabulary.concept, vocabulary.concept_ancestor).collect()
    got = sorted((r.root_oid, r.oid, r.parent_oid or "", r.depth, r.code) for r in rows)
    assert got == [
        ("W", "X", "W", 1, "a"), ("W", "Y", "W", 1, "C1"), ("W", "Y", "W", 1, "b"),
        ("X", "X", "", 0, "a"), ("X", "Y", "X", 1, "C1"), ("X", "Y", "X", 1, "b"),
        ("Y", "X", "Y", 1, "a"), ("Y", "Y", "", 0, "C1"), ("Y", "Y", "", 0, "b"),
    ]
    assert {(r.code, r.system) for r in rows} == {("a", "ICD10CM"), ("b", "ICD10CM"), ("C1", "http://www.ama-assn.org/go/cpt")}
    chain = docs(spark, {str(i): ([f"c{i}"], [], [str(i + 1)]) for i in range(14)})
    reached = codesets.resolve_nested_value_sets(chain, spark.createDataFrame([("0",)], "oid string")).collect()
    assert max(r.depth for r in reached) == 10 and len(reached) == 11


def test_value_set_cohorts_count_bills_once(spark, vocabulary):
    sets = docs(spark, {"X": (["M1"], [], ["Y"]), "Y": (["M1", "M2"], ["P"], [])})
    codes = codesets.expand_value_sets(sets, vocabulary.concept, vocabulary.concept_ancestor)
    h = headers(spark, [
        {"patient_account_number": "A", "principal_diagnosis_code": "M1", "first_icd_9cm_or_icd_10cm": "M2", "service_bill_from_date": day(3)},
        {"patient_account_number": "A", "claim_type": "professional", "first_icd_9cm_or_icd_10cm": "none", "service_bill_from_date": day(1)},
        {"patient_account_number": "B", "first_icd_9cm_or_icd_10cm": "M1", "service_bill_from_date": "N"},
        {"patient_account_number": "C", "first_icd_9cm_or_icd_10cm": "C1", "service_bill_from_date": day(1)},  # a procedure code as diagnosis
    ])
    l = lines(spark, [{"bill_id": "1", "period": "current", "hcpcs_line_procedure_billed": "C1"}, {"bill_id": "1", "hcpcs_line_procedure_billed": "C1"}])
    rows = codesets.value_set_cohorts(h.union(h), l.union(l), codes).collect()
    first, last = D0 + datetime.timedelta(1), D0 + datetime.timedelta(3)
    assert sorted((r.oid, r.cohort_start_date or D0, r.cohort_end_date or D0, r.bills) for r in rows) == [
        ("X", D0, D0, 1), ("X", first, last, 2), ("Y", D0, D0, 1), ("Y", first, last, 2)]


def test_cohort_sizes(spark):
    h = headers(spark, [{"patient_account_number": "A", "bill_id": "1"}, {"patient_account_number": "A", "bill_id": "1"},
                        {"patient_account_number": "B", "bill_id": "1"}, {"patient_account_number": "C", "bill_id": "2"}])
    l = lines(spark, [{"bill_id": "1"}, {"bill_id": "1"}, {"bill_id": "3"}])
    own = extract_cohort(h, l, spark.createDataFrame([("A",), ("C",)], "account string"))
    assert {tuple(r) for r in cohort_sizes(*own).collect()} == {("A", 2, 2), ("C", 1, 0)}


def test_replaced_table_shows_the_newest_version(spark):
    root = tempfile.mkdtemp(prefix="claimsmith-test-")
    store.replace_table(spark, root, spark.range(3))
    assert store.replace_table(spark, root, spark.range(5)).count() == 5 == store.read_version(spark, root).count()


def test_costs_by_body_region(spark, vocabulary):
    h = headers(spark, [
        {"patient_account_number": "A", "principal_diagnosis_code": "M54.5", "total_charge_per_bill": "10", "total_amount_paid_per_bill": "4"},
        {"patient_account_number": "A", "principal_diagnosis_code": "M54.5", "total_charge_per_bill": "1", "total_amount_paid_per_bill": "2"},
        {"patient_account_number": "B", "claim_type": "pharmacy", "first_icd_9cm_or_icd_10cm": "M54.5", "total_amount_paid_per_bill": "1"},
        {"patient_account_number": "B", "first_icd_9cm_or_icd_10cm": "M54.5", "total_amount_paid_per_bill": "N"},
    ])
    rows = reviews.cost_by_body_region(h.union(h), vocabulary).collect()
    got = {r.region == "Unknown": tuple(r)[1:] for r in rows}
    assert got == {False: (3, 2, 11, 7, 3.5, 3.5), True: (1, 1, 0, 0, 0.0, 0.0)}


def test_provider_cost_index(spark):
    bills = [{"claim_type": "professional", "rendering_bill_provider_last": p, "bill_id": str(i)} for i, p in enumerate("abb")]
    own = [("0", "x", "10"), ("1", "x", "30"), ("2", "y", "5"), ("2", "y", None), ("9", "x", "99")]
    l = lines(spark, [{"bill_id": b, "period": "current", "hcpcs_line_procedure_billed": c, "service_line_from_date": "2020-02-02", "total_amount_paid_per_line": p} for b, c, p in own])
    rows = reviews.provider_cost_index(headers(spark, bills), l.union(l)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, 1, 10, 20.0, 0.5), (2, 2, 35, 25.0, 1.4)]


def test_overlapping_drugs_share_days(spark):
    d = lambda n: D0 + datetime.timedelta(n)
    episodes = [(1, 10, 0, 30), (1, 10, 60, 70), (1, 20, 20, 65), (2, 20, 0, 5), (2, 10, 5, 400), (2, 30, 100, 300), (3, 10, 0, 2), (3, 20, 0, 2), (4, 10, 3, 3), (4, 20, 1, 9)]
    df = spark.createDataFrame([(p, i, d(s), d(e)) for p, i, s, e in episodes], "person_id long, ingredient_concept_id long, start_date date, end_date date")
    names = spark.createDataFrame([(10, "a"), (20, "b")], "concept_id long, concept_name string")
    assert {tuple(r) for r in usage.overlapping_drugs(df, names).collect()} == {
        (10, 20, "a", "b", 2, 17, d(0), d(64)), (10, 30, "a", None, 1, 200, d(100), d(299))}


def test_cooccurring_conditions_match_all_pairs(spark):
    import itertools
    import random
    from collections import Counter

    rng = random.Random(2)
    held = {p: {c for c in range(1, 31) if rng.random() < 3 / c} for p in range(80)}
    rows = [(p, c, D0) for p, own in held.items() for c in own] * 2
    conditions = spark.createDataFrame(rows, "person_id long, condition_concept_id int, condition_start_date date")
    concept = spark.createDataFrame([(c, f"name {c:02}") for c in range(31)], "concept_id int, concept_name string")
    pairs = Counter(p for own in held.values() for p in itertools.combinations(sorted(f"name {c:02}" for c in own), 2))
    want = sorted(((a, b, n) for (a, b), n in pairs.items()), key=lambda x: (-x[2], x[0], x[1]))[:12]
    for seeds in (3, 64):
        assert [tuple(r) for r in dashboard.condition_cooccurrence(conditions, concept, seed_names=seeds).collect()] == want
