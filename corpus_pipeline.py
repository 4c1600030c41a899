"""The text corpus from raw documents to token ids, stage by stage.

Every stage reads all rows that the stage before it kept, and its result is
stored before the next one starts, so a failed run loses one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popcover.llm import bpe, jobs, mixing, quality, secrets, simhash, spans
from popcover.llm.words import words
from popcover.session import scratch_path
from popcover.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive or unlike the trusted ones."""
    ratio = quality.learn_ratio(docs, jobs.quality_labels(spark, sf_dir))
    return quality.only_kept(quality.judge(docs, ratio)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class."""
    return simhash.keep_one_per_class(docs, shingle_words=3, max_bits=2)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces keys and credentials in the texts by the kind of secret."""
    found = secrets.find_secrets(docs, secrets.common_words(docs))
    clean = spans.with_redacted(found, "text", "secrets")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources until the mixture is flat enough."""
    return mixing.mix(docs, F.size(words(F.col("text")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with its id, language and source."""
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks(jobs.ranks_path()))
    return tokens.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", without_secrets),
    ("source mixture", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored under the
    session's checkpoint folder and read again."""
    folder, docs = scratch_path(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
