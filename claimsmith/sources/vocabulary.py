"""Loading the clinical vocabulary into declared, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.schemas import VOCABULARY_SCHEMAS
from claimsmith.sources.tables import Vocabulary, conform


def read_vocabulary_files(spark: SparkSession, directory: str, sep: str = "\t", suffix: str = "csv") -> dict:
    """Delimited vocabulary files (one per table, named by its lower-cased
    stem) read as text with quoting off, then cast to the declared types."""
    out = {}
    for name, schema in VOCABULARY_SCHEMAS.items():
        raw = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("quote", "")
            .csv(f"{directory.rstrip('/')}/{name}.{suffix}")
        )
        out[name] = conform(raw, schema)
    return out


def load_vocabulary(spark: SparkSession, tables: dict, store: str) -> Vocabulary:
    """Store each vocabulary table in its declared schema, replacing any
    earlier copy (overwrite, never append), and return the stored tables."""
    for name, schema in VOCABULARY_SCHEMAS.items():
        conform(tables[name], schema).write.mode("overwrite").parquet(f"{store}/{name}")
    return Vocabulary(**{name: spark.read.parquet(f"{store}/{name}") for name in VOCABULARY_SCHEMAS})


def stored_vocabulary(spark: SparkSession, store: str) -> Vocabulary:
    return Vocabulary(**{name: spark.read.parquet(f"{store}/{name}") for name in VOCABULARY_SCHEMAS})


def typed(tables: dict) -> dict:
    return {name: conform(df, VOCABULARY_SCHEMAS[name]) for name, df in tables.items()}


def vocabulary_tables(v: Vocabulary) -> dict[str, DataFrame]:
    return {
        "concept": v.concept,
        "concept_relationship": v.concept_relationship,
        "concept_ancestor": v.concept_ancestor,
        "drug_strength": v.drug_strength,
    }
