"""Drug classes and value sets from stored JSON documents.

Documents are parsed with explicit schemas (``from_json``) and flattened with
``explode``; value-set references are followed level by level with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from claimsmith.config import materialize
from claimsmith.functions.parse import parse_date
from claimsmith.functions.rules import CODE_SYSTEM_NAMES, UNKNOWN_SYSTEM
from claimsmith.operators.keys import person_key
from claimsmith.operators.reshape import INST_DIAGNOSIS_SLOTS, diagnosis_slots


def _s(*names) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


CLASS_RESPONSE_SCHEMA = StructType(
    [
        StructField(
            "rxclassDrugInfoList",
            StructType(
                [
                    StructField(
                        "rxclassDrugInfo",
                        ArrayType(
                            StructType(
                                [
                                    StructField("minConcept", _s("rxcui", "name", "tty")),
                                    StructField("rxclassMinConceptItem", _s("classId", "className", "classType")),
                                    StructField("rela", StringType()),
                                    StructField("relaSource", StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

VALUE_SET_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("status", StringType()),
        StructField("version", StringType()),
        StructField("meta", _s("lastUpdated")),
        StructField(
            "compose",
            StructType(
                [
                    StructField(
                        "include",
                        ArrayType(
                            StructType(
                                [
                                    StructField("system", StringType()),
                                    StructField("concept", ArrayType(_s("code", "display"))),
                                    StructField("filter", ArrayType(_s("op", "property", "system", "value"))),
                                    StructField("valueSet", ArrayType(StringType())),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


def flatten_drug_classes(docs: DataFrame, concept: DataFrame) -> DataFrame:
    """One row per drug and class entry of its stored response."""
    drugs = concept.where(
        (F.col("vocabulary_id") == "RxNorm") & F.col("concept_class_id").isin("Ingredient", "Clinical Drug")
    ).select(F.col("concept_code").alias("rxcui"), F.col("concept_name").alias("name"))
    parsed = docs.select("rxcui", F.from_json("body", CLASS_RESPONSE_SCHEMA).alias("b"))
    entries = parsed.select("rxcui", F.explode("b.rxclassDrugInfoList.rxclassDrugInfo").alias("e"))
    out = drugs.join(entries, "rxcui").select(
        "rxcui",
        "name",
        F.coalesce("e.rela", F.lit("")).alias("rela"),
        F.coalesce("e.relaSource", F.lit("")).alias("rela_source"),
        F.col("e.rxclassMinConceptItem.classId").alias("class_id"),
        F.col("e.rxclassMinConceptItem.className").alias("class_name"),
        F.col("e.rxclassMinConceptItem.classType").alias("class_type"),
    )
    return out.distinct()


def system_name(uri) -> F.Column:
    m = F.create_map(*[x for k, v in CODE_SYSTEM_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[uri], F.lit(UNKNOWN_SYSTEM))


def _includes(docs: DataFrame) -> DataFrame:
    parsed = docs.select("oid", F.from_json("body", VALUE_SET_SCHEMA).alias("b"))
    return parsed.select(
        "oid",
        F.col("b.id").alias("set_id"),
        F.coalesce("b.name", F.lit("")).alias("value_set_name"),
        F.coalesce("b.status", F.lit("")).alias("status"),
        F.coalesce("b.version", F.lit("")).alias("version"),
        F.coalesce("b.meta.lastUpdated", F.lit("")).alias("last_updated"),
        F.explode("b.compose.include").alias("inc"),
    )


def flatten_value_sets(docs: DataFrame) -> DataFrame:
    """One row per listed code with set metadata and a short system name;
    unique on (set name, code, display), the lowest oid winning."""
    inc = _includes(docs)
    rows = inc.select(
        "value_set_name", "status", "version", "last_updated",
        F.coalesce("set_id", F.lit("")).alias("oid"),
        system_name(F.col("inc.system")).alias("system"),
        F.explode("inc.concept").alias("c"),
    ).select(
        "value_set_name",
        F.coalesce("c.code", F.lit("")).alias("code"),
        F.coalesce("c.display", F.lit("")).alias("display"),
        "system", "status", "version", "last_updated", "oid",
    )
    best = rows.groupBy("value_set_name", "code", "display").agg(
        F.min_by(F.struct("system", "status", "version", "last_updated", "oid"), F.struct("oid", "system")).alias("r")
    )
    return best.select("value_set_name", "code", "display", "r.system", "r.status", "r.version", "r.last_updated", "r.oid")


def expand_descendant_filters(docs: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Codes added by ``descendantOf`` filters: strict descendants in the
    hierarchy of every concept whose code equals the filter value."""
    inc = _includes(docs)
    filters = inc.select("oid", "value_set_name", F.explode("inc.filter").alias("f")).where(
        F.col("f.op") == "descendantOf"
    ).select("oid", "value_set_name", F.col("f.value").alias("value"), F.col("f.system").alias("system"))
    codes = concept.select(F.col("concept_code").alias("value"), F.col("concept_id").alias("ancestor_concept_id"))
    desc = ancestor.where(F.col("min_levels_of_separation") > 0).select("ancestor_concept_id", "descendant_concept_id")
    names = concept.select(F.col("concept_id").alias("descendant_concept_id"), F.col("concept_code").alias("code"))
    j = filters.join(codes, "value").join(desc, "ancestor_concept_id").join(names, "descendant_concept_id")
    out = j.groupBy("oid", "code").agg(
        F.min("value_set_name").alias("value_set_name"), F.min("system").alias("system")
    )
    return out.select("oid", "value_set_name", "code", F.lit("").alias("display"), "system")


def value_set_references(docs: DataFrame) -> DataFrame:
    """(oid, target) edges: the last URL segment of each referenced set,
    kept only when that set has a document."""
    inc = _includes(docs)
    refs = inc.select("oid", F.explode("inc.valueSet").alias("url")).select(
        "oid", F.regexp_extract("url", r"([^/]*)$", 1).alias("target")
    )
    known = docs.select(F.col("oid").alias("target"))
    return refs.join(known, "target", "left_semi").distinct()


def reach_value_sets(docs: DataFrame, roots: DataFrame, max_depth: int = 10) -> DataFrame:
    """Sets reachable from each start: ``start``, ``oid``, ``parent_oid``, ``depth``.

    ``roots`` holds pairs (``start``, ``oid``); a start may have several sets.
    All starts advance together, a level of references at a time: what a level
    finds is stored, and the search ends when a level finds nothing new or at
    ``max_depth``.  A set appears once per start, at its least depth, with the
    lowest oid among the sets one level up that refer to it.  Cycles end, as
    sets already reached are never entered again.
    """
    edges = materialize(value_set_references(docs))
    known = roots.join(docs.select("oid"), "oid", "left_semi").select("start", "oid").distinct()
    level = materialize(known.select("start", "oid", F.lit(None).cast("string").alias("parent_oid"), F.lit(0).alias("depth")))
    reached = level
    for depth in range(1, max_depth + 1):
        step = level.select("start", "oid").join(edges, "oid").groupBy("start", F.col("target").alias("found")).agg(
            F.min("oid").alias("parent_oid")
        ).withColumnRenamed("found", "oid")
        new = step.join(reached.select("start", "oid"), ["start", "oid"], "left_anti")
        level = materialize(new.select("start", "oid", "parent_oid", F.lit(depth).alias("depth")))
        if level.isEmpty():
            break
        reached = reached.unionByName(level)
    return reached


def resolve_nested_value_sets(docs: DataFrame, roots: DataFrame | None = None, max_depth: int = 10) -> DataFrame:
    """Every set reachable from the ``roots`` (``oid``; default: all sets)
    taken together, once, with its depth and the set that reached it."""
    one_start = (docs if roots is None else roots).select(F.lit(0).alias("start"), "oid")
    return reach_value_sets(docs, one_start, max_depth).drop("start")


def value_set_codes(docs: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """The codes that each set holds itself: those listed, and descendants
    named by its filters.  ``oid``, ``value_set_name``, ``system``, ``code``,
    ``display``; equal rows once, missing text empty."""
    listed = _includes(docs).select(
        "oid", "value_set_name", system_name(F.col("inc.system")).alias("system"), F.explode("inc.concept").alias("c")
    ).select("oid", "value_set_name", "system", *[F.coalesce(f"c.{x}", F.lit("")).alias(x) for x in ("code", "display")])
    named = expand_descendant_filters(docs, concept, ancestor)
    named = named.withColumns({c: F.coalesce(c, F.lit("")) for c in ("system", "code")})
    return listed.unionByName(named).distinct()


def expand_value_sets(docs: DataFrame, concept: DataFrame, ancestor: DataFrame, max_depth: int = 10) -> DataFrame:
    """Every code that each set stands for, its own and those of the sets it
    refers to, with the set that holds the code, that set's parent and depth."""
    reached = reach_value_sets(docs, docs.select(F.col("oid").alias("start"), "oid"), max_depth)
    return reached.withColumnRenamed("start", "root_oid").join(value_set_codes(docs, concept, ancestor), "oid").select(
        "root_oid", "oid", "parent_oid", "depth", "value_set_name", "system", "code", "display"
    )


#: Code systems that diagnoses and billed lines are compared with.
DIAGNOSIS_SYSTEMS, LINE_SYSTEMS = ("ICD10CM", "ICD9CM"), ("CPT", "HCPCS")


def value_set_cohorts(headers: DataFrame, lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Who was billed a code of each set, from when to when.

    ``codes`` is the result of ``expand_value_sets``.  A bill matches a set by
    one of its diagnoses or by a procedure code of its lines.  Codes are matched
    with bills before sets come in: each bill keeps its distinct codes only, so
    repeated rows and common codes are small by the time a code fans out to the
    sets that hold it.
    """
    short = F.when(F.col("system").isin(*DIAGNOSIS_SYSTEMS, *LINE_SYSTEMS), F.col("system")).otherwise(system_name(F.col("system")))
    kind = F.when(short.isin(*DIAGNOSIS_SYSTEMS), "diagnosis").when(short.isin(*LINE_SYSTEMS), "line")
    members = codes.select(F.col("root_oid").alias("set_oid"), kind.alias("kind"), "code").where("kind IS NOT NULL").distinct()
    wanted = members.select("kind", "code").distinct()

    bill = ["claim_type", "period", "bill_id"]
    bills = headers.select(
        *bill, person_key().alias("person_id"), parse_date("service_bill_from_date").alias("day"),
        *[c for _, c in INST_DIAGNOSIS_SLOTS],
    )
    diagnoses = diagnosis_slots(bills, [*bill, "person_id", "day"]).select(
        "person_id", "bill_id", "day", F.lit("diagnosis").alias("kind"), "code"
    ).join(wanted, ["kind", "code"], "left_semi")
    billed = lines.select(*bill, F.lit("line").alias("kind"), F.col("hcpcs_line_procedure_billed").alias("code"))
    billed = billed.join(wanted, ["kind", "code"], "left_semi").distinct()
    services = billed.join(bills.select(*bill, "person_id", "day").distinct(), bill).select("person_id", "bill_id", "day", "kind", "code")
    found = diagnoses.unionByName(services).groupBy("person_id", "bill_id", "kind", "code").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    return found.join(members, ["kind", "code"]).groupBy(F.col("set_oid").alias("oid"), "person_id").agg(
        F.min("first").alias("cohort_start_date"), F.max("last").alias("cohort_end_date"), F.count_distinct("bill_id").alias("bills")
    )
