"""Jobs over the stored corpus tables: each reads its whole table from a data
folder and returns the operator's result in digest form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimsmith.llm.bpe import digest_tokens
from claimsmith.llm.divergence import compare_sources
from claimsmith.llm.languages import name_languages, train
from claimsmith.llm.licences import find_licences
from claimsmith.llm.mixing import plan_mix
from claimsmith.llm.near_duplicates import group_near_duplicates
from claimsmith.llm.quality import judge_documents
from claimsmith.llm.repeated_bytes import remove_repeated_bytes
from claimsmith.llm.repeated_words import remove_repeated_words
from claimsmith.llm.secrets import find_secrets
from claimsmith.llm.similar_vectors import group_similar_vectors


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 35-word sequences that occur twice."""
    return remove_repeated_words(documents(spark, data_dir), 35)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur twice."""
    return remove_repeated_bytes(documents(spark, data_dir), 200)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it and its source are good enough."""
    return judge_documents(documents(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, as a whole or in a line."""
    return find_licences(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with set source shares."""
    return plan_mix(documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return find_secrets(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return group_near_duplicates(documents(spark, data_dir), 4, 85)


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and their decoded text, as digests."""
    return digest_tokens(documents(spark, data_dir), tokenizer_file())


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a network trained on three quarters of them."""
    docs = documents(spark, data_dir)
    return name_languages(docs, train(docs))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return group_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.9)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return compare_sources(documents(spark, data_dir))
