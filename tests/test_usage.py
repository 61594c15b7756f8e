"""Use of codes, concepts and drug classes on small made-up rows."""

from types import SimpleNamespace

import pytest

from claimsmith.plans import reviews, usage
from claimsmith.schemas import HEADER_COLUMNS, LINE_COLUMNS
from claimsmith.sources.tables import Vocabulary

from .test_reviews import feed


@pytest.fixture(scope="module")
def model(spark):
    concept = spark.createDataFrame(
        [(1, "A", "Condition", "ICD10CM", None, None, "a"), (5, "s", "Condition", "SNOMED", "S", None, "Sprain"), (6, "t", "Condition", "SNOMED", "S", None, "Injury"),
         (7, "N1", "Drug", "NDC", None, None, "pill"), (8, "rx8", "Drug", "RxNorm", "S", None, "drug")],
        "concept_id long, concept_code string, domain_id string, vocabulary_id string, standard_concept string, invalid_reason string, concept_name string",
    )
    ancestor = spark.createDataFrame([(6, 5), (6, 6), (9, 6)], "ancestor_concept_id long, descendant_concept_id long")
    relation = spark.createDataFrame([(7, 8, "Maps to")], "concept_id_1 long, concept_id_2 long, relationship_id string")

    def facts(name, rows):
        return spark.createDataFrame(rows, f"{name}_source_value string, {name}_concept_id int, person_id long")

    return SimpleNamespace(
        vocab=Vocabulary(concept, relation, ancestor, None),
        condition_occurrence=facts("condition", [("A", 0, 1), ("A", 0, 1), ("A", 0, 2), ("a", 0, 1), (None, 0, 1), ("B", 5, 1), ("B", 5, 2), ("C", 6, 2)]),
        procedure_occurrence=facts("procedure", [("B", 5, 3)]), drug_exposure=facts("drug", [("A", 0, 1)]),
        device_exposure=facts("device", []), measurement=facts("measurement", []),
    )


def test_unmapped_codes(model):
    assert {tuple(r) for r in usage.unmapped_codes(model).collect()} == {
        ("condition_occurrence", "A", 3, 2, 37.5, True), ("condition_occurrence", "a", 1, 1, 12.5, False),
        ("condition_occurrence", None, 1, 1, 12.5, False), ("drug_exposure", "A", 1, 1, 100.0, False)}


def test_concept_usage(model):
    assert {(r.concept_id, r.concept_name, *tuple(r)[4:]) for r in usage.concept_usage(model).collect()} == {
        (5, "Sprain", 3, 3, 3, 3), (6, "Injury", 1, 1, 4, 3), (9, None, 0, 0, 1, 1)}


def test_drug_class_use(spark, model):
    classes = spark.createDataFrame([("rx8", r, "M", "DISEASE", "D1", "Pain") for r in ("may_treat", "ci_with")], "rxcui string, rela string, rela_source string, class_type string, class_id string, class_name string")
    bill = {"claim_type": "pharmacy", "period": "current"}
    h = feed(spark, HEADER_COLUMNS, [bill | {"row_id": f"h{i}", "bill_id": str(i), "patient_account_number": p} for i, p in enumerate("AAB")])
    rows = [("0", "N1", "5"), ("1", "N1", "N"), ("2", "what", "2"), ("9", None, "1")]
    l = feed(spark, LINE_COLUMNS, [bill | {"row_id": f"l{i}", "bill_id": b, "ndc_billed_code": c, "total_amount_paid_per_line": p} for i, (b, c, p) in enumerate(rows)])
    got = {(r.rela, r.class_id, r.fills, r.persons, r.paid) for r in reviews.drug_class_use(h, l.union(l), model.vocab, classes).collect()}
    assert got == {("may_treat", "D1", 2, 1, 5), ("ci_with", "D1", 2, 1, 5), (None, None, 2, 1, 3)}
