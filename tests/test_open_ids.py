"""Queries whose ids are gap-free but in an open order, and the approximate
quantiles: checked against the reference statements with ids set aside, and
against exact ranks."""

import bisect
import math

import pytest

from claimsmith import jobs
from claimsmith.plans import cdm_sql

from .helpers import duck, same_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _ids_and_rest(df, id_col):
    rows = df.collect()
    ids = sorted(r[id_col] for r in rows)
    rest = [tuple(v for k, v in r.asDict().items() if k != id_col) for r in rows]
    return ids, rest


def test_condition_occurrence_ids_and_rows(spark, sf001, con):
    ids, rest = _ids_and_rest(jobs.cdm_condition_occurrence(spark, sf001), "condition_occurrence_id")
    assert ids == list(range(1, len(ids) + 1))
    want = con.execute(cdm_sql.cdm_query(
        "SELECT person_id, condition_concept_id, condition_start_date, condition_end_date, condition_type_concept_id, "
        "condition_status_concept_id, provider_id, visit_occurrence_id, condition_source_value, "
        "condition_source_concept_id FROM conditions")).fetchall()
    ok, why = same_rows(rest, want)
    assert ok, why


def test_rollup_and_ingredient_fills(spark, sf001, con):
    r = jobs.rollup_to_ingredient(spark, sf001)
    ids = {row.drug_exposure_id for row in r.collect()}
    assert ids and min(ids) >= 1
    got = [(row.person_id, row.ingredient_concept_id, row.start_date, row.end_date)
           for row in jobs.ingredient_exposures(spark, sf001).collect()]
    want = con.execute(cdm_sql.drug_query(
        "SELECT person_id, ingredient_concept_id, start_date, end_date FROM fills")).fetchall()
    ok, why = same_rows(got, want)
    assert ok, why


def test_drug_exposure_ids_are_one_to_n(spark, sf001):
    from claimsmith.jobs import model

    ids = sorted(r.drug_exposure_id for r in model(spark, sf001).drug_exposure.select("drug_exposure_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_fact_relationship_edges_come_in_pairs(spark, sf001):
    edges = {tuple(r) for r in jobs.cdm_fact_relationship(spark, sf001).collect()}
    assert edges
    for a, da, b, db, rel in edges:
        back = (b, db, a, da, 46233685 if rel == 46233684 else 46233684)
        assert back in edges


def test_approximate_quantiles_within_one_percent_rank(spark, sf001, con):
    exact = {}
    for year, ct, charge in con.execute(
        "SELECT CAST(year(d) AS INT), claim_type, c FROM (SELECT claim_type, "
        "TRY_CAST(total_charge_per_bill AS DOUBLE) AS c, "
        "CAST(try_strptime(substr(date_of_bill, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM bill_headers "
        "WHERE regexp_matches(date_of_bill, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')) "
        "WHERE c IS NOT NULL AND year(d) BETWEEN 2010 AND 2025"
    ).fetchall():
        exact.setdefault((year, ct), []).append(charge)
    out = jobs.approx_charge_quantiles(spark, sf001).collect()
    assert len(out) == len(exact)
    for r in out:
        vals = sorted(exact[(r.year, r.claim_type)])
        n = len(vals)
        assert r.bills == n
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75), (0.95, r.p95)):
            target, slack = p * n, max(1, math.ceil(0.01 * n))
            lo = vals[max(0, math.floor(target - slack) - 1)]
            hi = vals[min(n - 1, math.ceil(target + slack))]
            assert lo <= v <= hi, (r.year, r.claim_type, p, v, lo, hi)
            assert bisect.bisect_left(vals, v) < n
