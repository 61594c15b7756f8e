"""Prepares documents for training: low quality and near duplicates go,
secrets are masked, sources are mixed to their shares, and texts are encoded.

Each stage takes the session, the documents that the stage before it left and
the data folder; its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.config import materialize
from claimsmith.llm.bpe import encode_texts
from claimsmith.llm.mixing import mix_documents
from claimsmith.llm.near_duplicates import keep_one_of_each
from claimsmith.llm.quality import keep_good
from claimsmith.llm.queries import documents, tokenizer_file
from claimsmith.llm.secrets import redact_secrets


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from trusted sources."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, live credentials masked."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document of the mix."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the prepared corpus, from the stored documents."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
