"""Vocabulary lookups: routing billed codes to domains and mapping them to
standard concepts.

Every lookup is first reduced to one row per key inside the vocabulary, so a
join with fact rows can never fan out.  The reduced maps are bounded by the
vocabulary, not by the claims, and Spark's size-checked broadcast (or AQE)
decides how to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.functions.parse import first_match
from claimsmith.functions.rules import DOMAIN_VOCABULARIES, ROUTE_RULES


def _valid(c: str = "invalid_reason") -> F.Column:
    return F.col(c).isNull()


def code_domains(concept: DataFrame, vocabularies) -> DataFrame:
    """(code, domain_id, vocabulary_id) taken from the lowest concept id per
    code among the allowed vocabularies; no validity test."""
    c = concept.where(F.col("vocabulary_id").isin(*vocabularies))
    return c.groupBy(F.col("concept_code").alias("code")).agg(
        F.min_by(F.struct("domain_id", "vocabulary_id"), "concept_id").alias("_d")
    ).select("code", F.col("_d.domain_id").alias("domain_id"), F.col("_d.vocabulary_id").alias("vocabulary_id"))


def route_codes_by_domain(codes: DataFrame, concept: DataFrame, vocabularies, code_col: str = "code") -> DataFrame:
    """Keep rows whose code is in an allowed vocabulary and add its
    ``domain_id`` (and ``code_vocabulary``); unknown codes drop out."""
    m = code_domains(concept, vocabularies).withColumnRenamed("code", code_col).withColumnRenamed(
        "vocabulary_id", "code_vocabulary"
    )
    return codes.join(m, code_col)


def source_concepts(concept: DataFrame, vocabularies, domains=None, standard=False, valid=False) -> DataFrame:
    """(code, source_concept_id): the lowest concept id with that code under
    the given filters."""
    c = concept.where(F.col("vocabulary_id").isin(*vocabularies))
    if domains is not None:
        c = c.where(F.col("domain_id").isin(*([domains] if isinstance(domains, str) else domains)))
    if standard:
        c = c.where(F.col("standard_concept") == "S")
    if valid:
        c = c.where(_valid())
    return c.groupBy(F.col("concept_code").alias("code")).agg(F.min("concept_id").alias("source_concept_id"))


def standard_targets(
    concept: DataFrame, relationship: DataFrame, vocabularies, target_vocabularies, relationship_id: str = "Maps to"
) -> DataFrame:
    """(concept_id_1, target_id): the lowest valid standard target in the
    target vocabularies of the named relationship (case-insensitive)."""
    src = concept.where(F.col("vocabulary_id").isin(*vocabularies)).select(F.col("concept_id").alias("concept_id_1"))
    tgt = concept.where(
        F.col("vocabulary_id").isin(*target_vocabularies) & (F.col("standard_concept") == "S") & _valid()
    ).select(F.col("concept_id").alias("concept_id_2"))
    rel = relationship.where(F.lower("relationship_id") == relationship_id.lower()).select("concept_id_1", "concept_id_2")
    return (
        rel.join(src, "concept_id_1", "left_semi")
        .join(tgt, "concept_id_2", "left_semi")
        .groupBy("concept_id_1")
        .agg(F.min("concept_id_2").alias("target_id"))
    )


def concept_map(
    concept: DataFrame,
    relationship: DataFrame,
    domain: str,
    vocabularies=None,
    target=None,
    relationship_id: str = "Maps to",
) -> DataFrame:
    """One row per code: (code, source_concept_id, standard_concept_id).

    The source concept is the lowest id with the code in the domain and
    source vocabularies.  The standard concept is the source itself when it
    is standard and valid, else its lowest valid standard target in the
    target vocabulary (any domain), else 0.
    """
    dv, dt = DOMAIN_VOCABULARIES.get(domain, ((), None))
    vocabularies = tuple(vocabularies or dv)
    target = target or dt
    targets = (target,) if isinstance(target, str) else tuple(target)
    src = source_concepts(concept, vocabularies, domain)
    info = concept.select(
        F.col("concept_id").alias("source_concept_id"),
        ((F.col("standard_concept") == "S") & _valid() & (F.col("domain_id") == domain)).alias("_self"),
    )
    mapped = standard_targets(concept, relationship, vocabularies, targets, relationship_id).withColumnRenamed(
        "concept_id_1", "source_concept_id"
    )
    m = src.join(info, "source_concept_id", "left").join(mapped, "source_concept_id", "left")
    std = F.when(F.coalesce("_self", F.lit(False)), F.col("source_concept_id")).otherwise(
        F.coalesce("target_id", F.lit(0).cast("bigint"))
    )
    return m.select("code", "source_concept_id", std.alias("standard_concept_id"))


def add_concepts(df: DataFrame, code_col: str, cmap: DataFrame, source_name: str, standard_name: str) -> DataFrame:
    """Left-join a one-row-per-code map; unmapped codes get source NULL and
    standard 0.  The row count never changes."""
    m = cmap.select(
        F.col("code").alias(code_col),
        F.col("source_concept_id").alias(source_name),
        F.col("standard_concept_id").alias(standard_name),
    )
    out = df.join(m, code_col, "left")
    return out.withColumn(standard_name, F.coalesce(F.col(standard_name), F.lit(0).cast("bigint")))


def map_standard_concept(codes: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Source and standard concept for each distinct (code, domain)."""
    maps = []
    pairs = codes.select("code", F.col("domain_id").alias("domain")).distinct()
    for domain in ("Condition", "Procedure", "Drug", "Device", "Measurement", "Observation"):
        part = pairs.where(F.col("domain") == domain)
        maps.append(add_concepts(part, "code", concept_map(concept, relationship, domain), "source_concept_id", "standard_concept_id"))
    out = maps[0]
    for m in maps[1:]:
        out = out.unionByName(m)
    return out.select("code", "domain", "source_concept_id", "standard_concept_id")


def lowest_concept_by_code(concept: DataFrame, vocabularies, domains=None, standard=False, valid=False) -> DataFrame:
    """Alias of ``source_concepts`` for single lookups such as DRG, revenue
    code and modifier concepts."""
    return source_concepts(concept, vocabularies, domains, standard, valid)


def rollup_to_ingredient(exposures: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Each mapped exposure once per RxNorm ingredient ancestor; drugs with
    several ingredients fan out on purpose."""
    ingredients = concept.where(
        (F.col("vocabulary_id") == "RxNorm") & (F.col("concept_class_id") == "Ingredient")
    ).select(F.col("concept_id").alias("ancestor_concept_id"))
    links = ancestor.select("ancestor_concept_id", "descendant_concept_id").join(
        ingredients, "ancestor_concept_id", "left_semi"
    ).distinct()
    e = exposures.where(F.col("drug_concept_id") != 0)
    out = e.join(links, e["drug_concept_id"] == links["descendant_concept_id"])
    return out.drop("descendant_concept_id").withColumnRenamed("ancestor_concept_id", "ingredient_concept_id")


def infer_drug_route(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """(drug_concept_id, route_concept_id, route_source_value) per standard
    RxNorm drug: the dose form's route link, else keyword rules on the form
    name."""
    drugs = concept.where((F.col("vocabulary_id") == "RxNorm") & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("drug_concept_id")
    )
    forms = (
        relationship.where(F.col("relationship_id") == "RxNorm has dose form")
        .groupBy(F.col("concept_id_1").alias("drug_concept_id"))
        .agg(F.min("concept_id_2").alias("form_id"))
    )
    names = concept.select(F.col("concept_id").alias("form_id"), F.col("concept_name").alias("form_name"))
    routes = concept.where((F.col("domain_id") == "Route") & (F.col("standard_concept") == "S")).select(
        F.col("concept_id").alias("route_id")
    )
    linked = (
        relationship.where(F.col("relationship_id") == "Has route of admin")
        .select(F.col("concept_id_1").alias("form_id"), F.col("concept_id_2").alias("route_id"))
        .join(routes, "route_id", "left_semi")
        .groupBy("form_id")
        .agg(F.min("route_id").alias("linked_route"))
    )
    out = drugs.join(forms, "drug_concept_id", "left").join(names, "form_id", "left").join(linked, "form_id", "left")
    rule = first_match("form_name", [(str(cid), words) for cid, words in ROUTE_RULES]).cast("bigint")
    return out.select(
        "drug_concept_id",
        F.coalesce(F.col("linked_route").cast("bigint"), rule).alias("route_concept_id"),
        F.col("form_name").alias("route_source_value"),
    )


def drug_strength_label(strength: DataFrame, concept: DataFrame) -> DataFrame:
    """(drug_concept_id, dose_unit_source_value, unit_concept_id) from the
    strength row with the lowest ingredient per drug."""
    row = strength.groupBy("drug_concept_id").agg(
        F.min_by(
            F.struct(
                "amount_unit_concept_id", "numerator_unit_concept_id", "denominator_unit_concept_id", "denominator_value"
            ),
            "ingredient_concept_id",
        ).alias("s")
    )
    names = concept.select("concept_id", "concept_name")

    def unit(alias: str, col: str) -> tuple:
        n = names.select(F.col("concept_id").alias(col), F.col("concept_name").alias(alias))
        return n, col

    r = row.select(
        "drug_concept_id",
        F.col("s.amount_unit_concept_id").alias("a_id"),
        F.col("s.numerator_unit_concept_id").alias("n_id"),
        F.col("s.denominator_unit_concept_id").alias("d_id"),
        F.col("s.denominator_value").alias("d_val"),
    )
    for alias, col in (("a_name", "a_id"), ("n_name", "n_id"), ("d_name", "d_id")):
        n, c = unit(alias, col)
        r = r.join(n, c, "left")
    label = (
        F.when(F.col("a_id").isNotNull(), F.col("a_name"))
        .when(
            F.col("n_id").isNotNull(),
            F.when(F.col("d_val").isNotNull(), F.concat_ws("/", "n_name", "d_name")).otherwise(F.col("n_name")),
        )
    )
    return r.select(
        "drug_concept_id",
        label.alias("dose_unit_source_value"),
        F.coalesce("a_id", "n_id").alias("unit_concept_id"),
    )


def filter_any_code_in_domain(headers: DataFrame, concept: DataFrame, columns, domain="Condition", vocabularies=("ICD9CM", "ICD10CM")) -> DataFrame:
    """Header rows, once each and unchanged, where any listed column holds a
    code of the domain.

    Each column is left-joined to the domain's distinct codes (one flag per
    column) and the flags are OR-ed; no OR-join, no fan-out, repeats kept."""
    codes = (
        concept.where((F.col("domain_id") == domain) & F.col("vocabulary_id").isin(*vocabularies))
        .select(F.col("concept_code").alias("_code"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = headers
    flags = []
    for i, c in enumerate(columns):
        flag = f"_hit{i}"
        m = codes.select(F.col("_code").alias(f"_code{i}"), F.col("_hit").alias(flag))
        out = out.join(m, out[c] == m[f"_code{i}"], "left").drop(f"_code{i}")
        flags.append(F.coalesce(F.col(flag), F.lit(False)))
    cond = flags[0]
    for f in flags[1:]:
        cond = cond | f
    return out.where(cond).drop(*[f"_hit{i}" for i in range(len(columns))])


# Reference SQL (DuckDB) stating what the queries above return.

def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_CODE_DOMAIN = """(SELECT concept_code AS code, arg_min(domain_id, concept_id) AS domain_id
                   FROM concept WHERE vocabulary_id IN ({v}) GROUP BY concept_code)"""

ROUTE_CODES_BY_DOMAIN_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM bill_headers),
dx AS (
  (SELECT row_id, slot, code FROM (
     {" UNION ALL ".join(f"SELECT row_id, '{s}' AS slot, {c} AS code, {p} AS prio FROM h WHERE claim_type = 'institutional'"
                         for p, (s, c) in enumerate([("principal", "principal_diagnosis_code"), ("admitting", "admitting_diagnosis_code")]
                                                   + [(s, s + "_icd_9cm_or_icd_10cm") for s in ("first", "second", "third", "fourth", "fifth")]))}
   ) WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_id, code ORDER BY prio) = 1)
  UNION ALL
  (SELECT row_id, slot, code FROM (
     {" UNION ALL ".join(f"SELECT row_id, '{s}' AS slot, {s}_icd_9cm_or_icd_10cm AS code FROM h WHERE claim_type <> 'institutional'"
                         for s in ("first", "second", "third", "fourth", "fifth"))}
   ) WHERE code IS NOT NULL)),
ln AS (SELECT DISTINCT row_id, 'line' AS slot, hcpcs_line_procedure_billed AS code FROM bill_lines
       WHERE hcpcs_line_procedure_billed IS NOT NULL)
SELECT dx.row_id, dx.slot, dx.code, m.domain_id FROM dx JOIN {_CODE_DOMAIN.format(v=_in(("ICD9CM", "ICD10CM")))} m USING (code)
UNION ALL
SELECT ln.row_id, ln.slot, ln.code, m.domain_id FROM ln JOIN {_CODE_DOMAIN.format(v=_in(("CPT4", "HCPCS")))} m USING (code)
"""

DRUG_STRENGTH_LABEL_SQL = """
WITH s AS (SELECT drug_concept_id, amount_unit_concept_id AS a_id, numerator_unit_concept_id AS n_id,
                  denominator_unit_concept_id AS d_id, denominator_value AS d_val
           FROM drug_strength
           QUALIFY row_number() OVER (PARTITION BY drug_concept_id ORDER BY ingredient_concept_id) = 1)
SELECT s.drug_concept_id,
       CASE WHEN a_id IS NOT NULL THEN a.concept_name
            WHEN n_id IS NOT NULL THEN CASE WHEN d_val IS NOT NULL THEN concat_ws('/', n.concept_name, d.concept_name)
                                            ELSE n.concept_name END END AS dose_unit_source_value
FROM s LEFT JOIN concept a ON a.concept_id = s.a_id LEFT JOIN concept n ON n.concept_id = s.n_id
       LEFT JOIN concept d ON d.concept_id = s.d_id
"""


def _route_rules_sql() -> str:
    parts = []
    for cid, words in ROUTE_RULES:
        cond = " OR ".join(f"contains(lower(f.concept_name), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN {cid}")
    return "CASE " + " ".join(parts) + " END"


INFER_DRUG_ROUTE_SQL = f"""
WITH drugs AS (SELECT concept_id AS drug_concept_id FROM concept WHERE vocabulary_id = 'RxNorm' AND standard_concept = 'S'),
forms AS (SELECT concept_id_1 AS drug_concept_id, min(concept_id_2) AS form_id FROM concept_relationship
          WHERE relationship_id = 'RxNorm has dose form' GROUP BY 1),
routes AS (SELECT r.concept_id_1 AS form_id, min(r.concept_id_2) AS route_id FROM concept_relationship r
           JOIN concept c ON c.concept_id = r.concept_id_2 AND c.domain_id = 'Route' AND c.standard_concept = 'S'
           WHERE r.relationship_id = 'Has route of admin' GROUP BY 1)
SELECT d.drug_concept_id, CAST(coalesce(routes.route_id, {_route_rules_sql()}) AS BIGINT) AS route_concept_id,
       f.concept_name AS route_source_value
FROM drugs d LEFT JOIN forms USING (drug_concept_id) LEFT JOIN concept f ON f.concept_id = forms.form_id
LEFT JOIN routes ON routes.form_id = forms.form_id
"""

FILTER_CONDITION_CODES_SQL = """
SELECT row_id, bill_id FROM bill_headers h
WHERE EXISTS (SELECT 1 FROM concept c WHERE c.domain_id = 'Condition' AND c.vocabulary_id IN ('ICD9CM', 'ICD10CM')
              AND c.concept_code IN (h.first_icd_9cm_or_icd_10cm, h.second_icd_9cm_or_icd_10cm,
                                     h.third_icd_9cm_or_icd_10cm, h.fourth_icd_9cm_or_icd_10cm,
                                     h.fifth_icd_9cm_or_icd_10cm))
"""


def _map_sql(domain: str) -> str:
    vocabs, target = DOMAIN_VOCABULARIES[domain]
    return f"""
SELECT p.code, p.domain, src.id AS source_concept_id,
  CASE WHEN sc.standard_concept = 'S' AND sc.invalid_reason IS NULL AND sc.domain_id = '{domain}' THEN src.id
       ELSE coalesce(t.target_id, 0) END AS standard_concept_id
FROM (SELECT * FROM pairs WHERE domain = '{domain}') p
LEFT JOIN (SELECT concept_code, min(concept_id) AS id FROM concept
           WHERE domain_id = '{domain}' AND vocabulary_id IN ({_in(vocabs)}) GROUP BY 1) src ON src.concept_code = p.code
LEFT JOIN concept sc ON sc.concept_id = src.id
LEFT JOIN (SELECT r.concept_id_1, min(r.concept_id_2) AS target_id FROM concept_relationship r
           JOIN concept c1 ON c1.concept_id = r.concept_id_1 AND c1.vocabulary_id IN ({_in(vocabs)})
           JOIN concept c2 ON c2.concept_id = r.concept_id_2 AND c2.vocabulary_id = '{target}'
                AND c2.standard_concept = 'S' AND c2.invalid_reason IS NULL
           WHERE lower(r.relationship_id) = 'maps to' GROUP BY 1) t ON t.concept_id_1 = src.id"""


MAP_STANDARD_CONCEPT_SQL = (
    f"WITH routed AS ({ROUTE_CODES_BY_DOMAIN_SQL}), pairs AS (SELECT DISTINCT code, domain_id AS domain FROM routed)\n"
    + "\nUNION ALL\n".join(
        _map_sql(d) for d in ("Condition", "Procedure", "Drug", "Device", "Measurement", "Observation")
    )
)


def lookup_source_concept(
    df: DataFrame, code_col: str, concept: DataFrame, vocabularies, domains=None, standard=False, valid=False,
    default=None, out_col: str = "source_concept_id",
) -> DataFrame:
    """Add ``out_col``: the lowest concept id with the row's code under the
    filters, else ``default`` (NULL when not given).  Never changes the row
    count: the lookup is reduced to one row per code first."""
    m = source_concepts(concept, vocabularies, domains, standard, valid).select(
        F.col("code").alias(code_col), F.col("source_concept_id").alias(out_col)
    )
    out = df.join(m, code_col, "left")
    if default is not None:
        out = out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(default).cast("bigint")))
    return out


def map_value_concept(df: DataFrame, source_col: str, concept: DataFrame, relationship: DataFrame, domain: str = "Observation",
                      out_col: str = "value_as_concept_id") -> DataFrame:
    """Add the 'Maps to value' standard concept of each source concept (the
    source itself when standard), else 0."""
    m = concept_map(concept, relationship, domain, relationship_id="Maps to value").select(
        F.col("source_concept_id").alias(source_col), F.col("standard_concept_id").alias(out_col)
    ).distinct()
    out = df.join(m, source_col, "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0).cast("bigint")))
