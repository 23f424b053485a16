"""From raw documents to training tokens.

Each stage takes the session, the rows that the stage before it kept and the
folder of tables, and returns the rows for the next one.  All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, mixing, pii, quality, simhash
from tidemark.llm.jobs import vocabulary
from tidemark.llm.shared import pseudonym_key, read, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality.with_verdicts(docs, output="quality_verdict").where("quality_verdict.kept").drop("quality_verdict")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With personal data replaced by pseudonyms."""
    return pii.pseudonymised(docs, pseudonym_key(spark))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With sources repeated to their target weights."""
    return mixing.mixed(docs, temperature=0.5)


def token_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of what they decode to."""
    encoded = bpe.round_trip(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), keep_ids=True)
    return docs.select("doc_id", "lang", "source", encoded.alias("e")).select("doc_id", "lang", "source", "e.*")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("personal data", private_documents),
    ("source mixing", mixed_documents),
    ("byte-pair encoding", token_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents, each written before the next one reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
