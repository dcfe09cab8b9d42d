"""Raw documents to packed training sequences, in stages that are written one by one.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps;
its result is written as Parquet and read again as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.llm import language_id, queries, simhash, toxicity
from siteworks.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones are in."""
    return language_id.in_known_language(docs, queries.language_model(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labels of those still there."""
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(model)(F.col("text")) < queries.TOXIC_SCORE)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token pieces of every document in sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results lie in a new folder under the shared checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
