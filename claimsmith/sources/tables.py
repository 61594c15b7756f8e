"""Readers for the stored claims, vocabulary and code-set tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.schemas import HEADER_COLUMNS, LINE_COLUMNS, VOCABULARY_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_text(df: DataFrame, columns) -> DataFrame:
    """Every expected column as text, absent ones padded with NULL; extra
    columns are kept (as text) after the expected ones."""
    present = set(df.columns)
    own = [f"CAST({f'`{c}`' if c in present else 'NULL'} AS STRING) AS `{c}`" for c in columns]
    extra = [f"CAST(`{c}` AS STRING) AS `{c}`" for c in df.columns if c not in set(columns)]
    return df.selectExpr(*own, *extra)


def drop_redelivered(df: DataFrame, columns=None) -> DataFrame:
    """Remove re-delivered copies of feed rows.

    Rows of a header or line feed that share a ``row_id`` are exact copies,
    so a whole-row ``distinct`` removes them: a hash aggregation, partial on
    the map side, where a first-row-per-id choice would sort the wide rows
    twice.  With ``columns`` only ``row_id`` and those columns are kept,
    which narrows the shuffle to what the caller reads.
    """
    if columns is not None:
        df = df.select("row_id", *[c for c in columns if c != "row_id"])
    return df.distinct()


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text(read_table(spark, data_dir, "bill_headers"), HEADER_COLUMNS)


def read_lines(spark: SparkSession, data_dir: str, name: str = "bill_lines") -> DataFrame:
    return as_text(read_table(spark, data_dir, name), LINE_COLUMNS)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to a declared schema (lenient casts)."""
    present = set(df.columns)
    return df.selectExpr(*[
        f"TRY_CAST({f'`{f.name}`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields
    ])


@dataclass(frozen=True)
class Vocabulary:
    """The four vocabulary tables in their declared types."""

    concept: DataFrame
    concept_relationship: DataFrame
    concept_ancestor: DataFrame
    drug_strength: DataFrame


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary(
        **{
            name: conform(read_table(spark, data_dir, name), schema)
            for name, schema in VOCABULARY_SCHEMAS.items()
        }
    )
