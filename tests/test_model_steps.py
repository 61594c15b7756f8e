"""What the claims model joins, stores and numbers on the way to its tables."""

from claimsmith import jobs
from claimsmith.plans import build, dashboard
from claimsmith.plans.cdm import ClaimsModel

from .test_reviews import day, headers, lines


def test_bill_costs_join_nothing(spark):
    """A bill's amounts and its visit come from the same header row."""
    bill = {"reporting_period_start_date": day(0), "total_charge_per_bill": "10.00", "total_amount_paid_per_bill": "4.00"}
    rows = headers(spark, [bill, bill | {"total_charge_per_bill": "0"}, bill | {"reporting_period_start_date": None}])
    costs = dashboard.bill_costs(ClaimsModel(rows, None, None, dense_ids=False).bill_visits)
    assert "Join" not in costs._jdf.queryExecution().optimizedPlan().toString()
    assert [(float(r.total_charge), float(r.total_paid)) for r in costs.collect()] == [(10.0, 4.0)]


def test_shared_lines_hold_what_tables_need(spark):
    """Re-delivered copies go, and detail ids follow the keys without a gap."""
    bills = headers(spark, [{"claim_type": "professional", "period": "historical"}] * 3)
    billed = lines(spark, [{"bill_id": str(i % 3), "procedure_description": "made up"} for i in range(20)])
    m = ClaimsModel(bills.union(bills), billed.union(billed), None, shared_steps=True)
    rows = sorted(m.line_base.collect(), key=lambda r: r.detail_key)
    assert [r.visit_detail_id for r in rows] == list(range(1, 21))
    assert "procedure_description" not in m.line_base.columns


def test_facts_are_numbered_without_id_maps(spark, sf001):
    m = jobs.model(spark, sf001, dense_ids=False, number_facts=True)
    ids = [r[0] for r in m.condition_occurrence.select("condition_occurrence_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert m.keyed_headers.where("visit_occurrence_id <> bill_key").isEmpty()


def test_dashboard_shares_its_steps(spark, sf001, monkeypatch):
    monkeypatch.setattr(build, "dashboard_for_years", lambda model, *rest: model)
    assert jobs.dashboard_for_years(spark, sf001).shared_steps


def test_linked_facts_need_no_line_ids(spark):
    """A line's pointer links its procedure to a diagnosis of its bill, once
    however often the line was delivered; lines aren't numbered for it."""
    bill = {"claim_type": "professional", "period": "historical", "first_icd_9cm_or_icd_10cm": "A1", "second_icd_9cm_or_icd_10cm": "B2"}
    billed = [{"bill_id": "0", "claim_type": "professional", "period": "historical", "hcpcs_line_procedure_billed": "P", "first_diagnosis_pointer": p} for p in ("2", "A", None)]
    rows = lines(spark, billed)
    m = ClaimsModel(headers(spark, [bill]), rows.union(rows), None, dense_ids=False)
    m.procedure_occurrence = spark.createDataFrame([(0, "P", 7), (0, "Q", 8)], "visit_occurrence_id long, procedure_source_value string, procedure_occurrence_id long")
    m.condition_occurrence = spark.createDataFrame([(0, "A1", 5), (0, "B2", 6)], "visit_occurrence_id long, condition_source_value string, condition_occurrence_id long")
    assert sorted((r.fact_id_1, r.fact_id_2) for r in m.fact_relationship.collect()) == [(6, 7), (7, 6)]
    assert "line_base" not in vars(m)


def test_shared_lines_leave_out_what_only_joins_them(spark):
    billed = lines(spark, [{"bill_id": "0", "first_diagnosis_pointer": "1"}])
    m = ClaimsModel(headers(spark, [{}]), billed, None, shared_steps=True)
    assert not {"period", "bill_id", "period_start", "first_diagnosis_pointer"} & set(m.line_base.columns)


def test_shared_steps_give_the_same_procedures(spark, sf001):
    rows = lambda m: sorted(map(str, m.procedure_occurrence.drop("procedure_occurrence_id").collect()))
    assert rows(jobs.model(spark, sf001, shared_steps=True)) == rows(jobs.model(spark, sf001))
