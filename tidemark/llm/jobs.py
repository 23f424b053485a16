"""Corpus jobs over a folder of tables.

Each job applies one operator to a whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, language, mixing, pages, phrases, pii, quality, simhash, token_store, top_vectors, vectors, warc
from tidemark.llm.shared import pseudonym_key, read
from tidemark.session import new_run_folder


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, with their digests and revisits."""
    path = new_run_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.page_inventory(spark, path)


def bpe_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents encoded to token ids and decoded again: counts and checksums of both."""
    docs = read(spark, folder, "documents")
    digests = bpe.round_trip(docs, vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.n_tokens", "d.ids_sha256", "d.decoded_sha256")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The index of a token table written in document order: where each document starts, its length and checksum."""
    path = new_run_folder(spark, "tokens")
    token_store.write_tokens(read(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json", tokenizers), end_id=2)
    return token_store.token_index(token_store.read_tokens(spark, path))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated more than large ones, shuffled."""
    return mixing.mixed(read(spark, folder, "documents"), temperature=0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out fifth."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predicted(docs, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.confident")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return quality.with_verdicts(read(spark, folder, "documents")).select("doc_id", "quality.*")


def private_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Documents with personal data replaced by pseudonyms; ``key`` is the secret that links them (see ``shared.pseudonym_key``)."""
    return pii.pseudonymised(read(spark, folder, "documents"), key or pseudonym_key(spark), count="n_replaced").select("doc_id", "text", "n_replaced")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the number of near duplicates of their label, and their group."""
    found = vectors.near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.with_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return phrases.collocations(read(spark, folder, "documents"), max_words=3, min_count=10, cover_percent=50, top=2000)


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth embedding, in steps of 1/256."""
    component = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256)))
    rows = read(spark, folder, "embeddings").select("vec_id", component.alias("vector"))
    found = top_vectors.top_inner_products(rows, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
