"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import secrets
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts the lineage (a lost executor costs no recomputation
    of what came before) and tells the planner the table's true size, so a
    small one is broadcast and a large one is shuffled.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run inside hand Python at most ``rows`` rows at once.

    Long texts take an executor's memory twice, as a batch in the JVM and in
    Python, and the JVM doubles its buffers while a batch grows.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The values of an Arrow string column as bytes, without decoding them."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def pseudonym_key(spark: SparkSession) -> str:
    """The session's setting ``spark.tidemark.pseudonymKey``, or a new random key where it is unset.

    Pseudonyms link across runs only if the runs share a key; those made with
    a random key can't be undone by anyone later.
    """
    return spark.conf.get("spark.tidemark.pseudonymKey", None) or secrets.token_hex(32)


def release_memory() -> None:
    """Gives memory that a finished task no longer uses back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
