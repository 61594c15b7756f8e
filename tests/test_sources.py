"""Sources, stores and the streaming upsert on small files the tests write."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from claimsmith.schemas import LINE_COLUMNS
from claimsmith.sources import codesets, feeds, store
from claimsmith.sources.vocabulary import load_vocabulary, read_vocabulary_files
from claimsmith.streaming.upsert import apply_batch, stream_upsert_lines


def scratch():
    return tempfile.mkdtemp(prefix="claimsmith-test-")


def test_json_feed_is_text_padded_and_keeps_extras(spark):
    d = scratch()
    rows = [
        {"row_id": "r1", "claim_type": "pharmacy", "period": "current", "bill_id": 7, "drug_name": " Oxy ", "extra": 1.5},
        {"row_id": "r2", "claim_type": "pharmacy", "period": "current", "bill_id": "8"},
    ]
    with open(f"{d}/feed.json", "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    df = feeds.read_feed(spark, f"{d}/feed.json", LINE_COLUMNS, fmt="json")
    assert df.columns[: len(LINE_COLUMNS)] == LINE_COLUMNS and "extra" in df.columns
    assert all(t == "string" for _, t in df.dtypes)
    got = {r.row_id: (r.bill_id, r.drug_name, r.ndc_billed_code) for r in df.collect()}
    assert got == {"r1": ("7", " Oxy ", None), "r2": ("8", None, None)}
    empty = feeds.union_claim_feeds(spark, [], LINE_COLUMNS)
    assert empty.count() == 0 and empty.columns == LINE_COLUMNS


def test_snapshot_replaces_only_current_partitions(spark):
    d = scratch()
    lines = spark.createDataFrame(
        [("a", "pharmacy", "current"), ("b", "pharmacy", "historical"), ("c", "professional", "current")],
        "row_id string, claim_type string, period string",
    )
    feeds.write_feeds(lines, f"{d}/lines")
    batch = spark.createDataFrame([("x", "pharmacy", "current")], "row_id string, claim_type string, period string")
    feeds.replace_current_snapshot(batch, f"{d}/lines")
    feeds.replace_current_snapshot(batch, f"{d}/lines")
    got = sorted(tuple(r) for r in feeds.read_stored_feeds(spark, f"{d}/lines", ["row_id", "claim_type", "period"]).collect())
    assert got == [("b", "pharmacy", "historical"), ("c", "professional", "current"), ("x", "pharmacy", "current")]


def test_vocabulary_files_load_typed_and_once(spark):
    d = scratch()
    files = {
        "concept": "concept_id\tconcept_name\tdomain_id\tvocabulary_id\tconcept_class_id\tstandard_concept\t"
        "concept_code\tvalid_start_date\tvalid_end_date\tinvalid_reason\n"
        '1\t"Quoted" name\tCondition\tICD10CM\tDx\t\tM54.5\t1970-01-01\t2099-12-31\t\n',
        "concept_relationship": "concept_id_1\tconcept_id_2\trelationship_id\tvalid_start_date\tvalid_end_date\t"
        "invalid_reason\n1\t2\tMaps to\t1970-01-01\t2099-12-31\t\n",
        "concept_ancestor": "ancestor_concept_id\tdescendant_concept_id\tmin_levels_of_separation\t"
        "max_levels_of_separation\n2\t2\t0\t0\n",
        "drug_strength": "drug_concept_id\tingredient_concept_id\tamount_value\tamount_unit_concept_id\t"
        "numerator_value\tnumerator_unit_concept_id\tdenominator_value\tdenominator_unit_concept_id\n3\t4\t5\t6\t\t\t\t\n",
    }
    for name, text in files.items():
        with open(f"{d}/{name}.csv", "w") as f:
            f.write(text)
    tables = read_vocabulary_files(spark, d)
    load_vocabulary(spark, tables, f"{d}/store")
    v = load_vocabulary(spark, tables, f"{d}/store")
    rows = v.concept.collect()
    assert len(rows) == 1 and rows[0].concept_id == 1 and rows[0].concept_name == '"Quoted" name'
    assert dict(v.concept.dtypes)["concept_id"] == "bigint"
    assert dict(v.concept.dtypes)["valid_end_date"] == "date"


def _docs(spark, docs):
    return spark.createDataFrame([(k, json.dumps(v)) for k, v in docs.items()], "oid string, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )


def test_value_sets_flatten_expand_and_resolve_cycles(spark):
    # Made-up value-set documents for the test.
    docs = _docs(spark, {
        "X": {"id": "X", "name": "Back", "status": "active", "version": "1", "meta": {"lastUpdated": "2024"},
              "compose": {"include": [
                  {"system": "http://snomed.info/sct", "concept": [{"code": "1", "display": "a"}]},
                  {"system": "urn:made:up", "concept": [{"code": "2"}],
                   "filter": [{"op": "descendantOf", "property": "concept", "system": "S", "value": "P"},
                              {"op": "is-a", "property": "concept", "system": "S", "value": "P"}]},
                  {"valueSet": ["http://x/ValueSet/Y", "http://x/ValueSet/NOPE"]}]}},
        "Y": {"id": "Y", "name": "Back", "compose": {"include": [
            {"system": "http://snomed.info/sct", "concept": [{"code": "1", "display": "a"}]},
            {"valueSet": ["http://x/ValueSet/X"]}]}},
    })
    flat = sorted(tuple(r) for r in codesets.flatten_value_sets(docs).collect())
    assert flat == [("Back", "1", "a", "SNOMED", "active", "1", "2024", "X"),
                    ("Back", "2", "", "Unknown System", "active", "1", "2024", "X")]
    concept = spark.createDataFrame([(10, "P"), (11, "C1"), (12, "C2")], "concept_id long, concept_code string")
    ancestor = spark.createDataFrame(
        [(10, 10, 0), (10, 11, 1), (10, 12, 2)], "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int"
    )
    exp = sorted(tuple(r) for r in codesets.expand_descendant_filters(docs, concept, ancestor).collect())
    assert exp == [("X", "Back", "C1", "", "S"), ("X", "Back", "C2", "", "S")]
    roots = spark.createDataFrame([("X",)], "oid string")
    nested = sorted(tuple(r) for r in codesets.resolve_nested_value_sets(docs, roots).collect())
    assert nested == [("X", None, 0), ("Y", "X", 1)]


def test_drug_classes_flatten(spark):
    concept = spark.createDataFrame(
        [(1, "drug a", "RxNorm", "Ingredient", "100"), (2, "drug b", "RxNorm", "Clinical Drug", "200")],
        "concept_id long, concept_name string, vocabulary_id string, concept_class_id string, concept_code string",
    )
    entry = {"rxclassMinConceptItem": {"classId": "C1", "className": "Opioids", "classType": "EPC"}, "relaSource": "DAILYMED"}
    docs = spark.createDataFrame(
        [("100", json.dumps({"rxclassDrugInfoList": {"rxclassDrugInfo": [entry, entry]}})), ("200", "{}")],
        "rxcui string, body string",
    )
    got = [tuple(r) for r in codesets.flatten_drug_classes(docs, concept).collect()]
    assert got == [("100", "drug a", "", "DAILYMED", "C1", "Opioids", "EPC")]


def _lines(spark, rows):
    df = spark.createDataFrame(rows, "row_id string, v string")
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in LINE_COLUMNS + ["v"]])


def _write_delivery(path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = {c: [None] * len(rows) for c in LINE_COLUMNS}
    cols["row_id"] = [r[0] for r in rows]
    cols["v"] = [r[1] for r in rows]
    pq.write_table(pa.table({k: pa.array(v, pa.string()) for k, v in cols.items()}), path)


def test_stream_upsert_survives_restart_and_replay(spark):
    d = scratch()
    root, src, ckpt = f"{d}/store", f"{d}/incoming", f"{d}/ckpt"
    os.makedirs(src)
    store.commit_version(spark, root, _lines(spark, [("a", "0"), ("b", "0"), ("c", "0")]))
    schema = _lines(spark, [("z", "z")]).schema
    _write_delivery(f"{src}/p1.parquet", [("b", "1"), ("b", "1")])
    _write_delivery(f"{src}/p2.parquet", [("c", "2")])
    stream_upsert_lines(spark, src, root, ckpt, "*.parquet", schema=schema)
    # A third delivery arrives after the stream stopped; the restart applies only it.
    _write_delivery(f"{src}/p3.parquet", [("c", "3"), ("d", "3")])
    stream_upsert_lines(spark, src, root, ckpt, "*.parquet", schema=schema)
    got = sorted((r.row_id, r.v) for r in store.read_version(spark, root).collect())
    assert got == [("a", "0"), ("b", "1"), ("b", "1"), ("c", "3"), ("d", "3")]
    before = store.current_version(spark, root)
    apply_batch(root)(_lines(spark, [("a", "9")]), 0)
    assert store.current_version(spark, root) == before


def test_drop_redelivered_keeps_one_copy_per_row_id(spark):
    from claimsmith.sources.tables import drop_redelivered

    rows = [
        ("r1", "7", "a"), ("r1", "7", "a"), ("r1", "7", "a"),  # one row delivered three times
        ("r2", "7", None), ("r2", "7", None),
        ("r3", "8", "b"),
        ("r4", "8", "b"),  # another row with the same values but its own id
    ]
    df = spark.createDataFrame(rows, "row_id string, bill_id string, code string")
    got = sorted(tuple(r) for r in drop_redelivered(df).collect())
    assert got == [("r1", "7", "a"), ("r2", "7", None), ("r3", "8", "b"), ("r4", "8", "b")]
    narrow = drop_redelivered(df, ["bill_id"])
    assert narrow.columns == ["row_id", "bill_id"]
    assert sorted(tuple(r) for r in narrow.collect()) == [("r1", "7"), ("r2", "7"), ("r3", "8"), ("r4", "8")]
