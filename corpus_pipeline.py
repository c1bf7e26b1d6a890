"""Turn raw documents into training tokens, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns
the next stage's documents; the last returns token ids. ``run`` writes every stage's
result as Parquet and reads it again, so a lost executor costs one stage at most.
Tables that a stage needed on its way are deleted after it; the stages' results stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import bpe, language, mixing, secret_scan, simhash
from payscope.llm.storage import temporary_tables, written
from payscope.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that can be told; fill in missing language labels.

    Without any labels to learn from, only documents without a letter are dropped.
    """
    model = language.fit_language_model(docs)
    if model is None:
        return language.with_letters(docs)
    taken = "_" * max(map(len, docs.columns))  # longer than any column of the documents
    found = language.predict_languages(docs, model, f"{taken}language", f"{taken}score")
    predicted = F.col(f"{taken}language")
    return found.where(predicted != language.UNKNOWN).withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target share."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", replace_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = written(stage(spark, docs, data_dir), name, keep=True)
    return docs
