"""Token ids in ORC files, in document order.

ORC keeps integers run-length encoded in stripes that tasks read on their own.
Row indexes and a Bloom filter on the document id let a reader skip the stripes
and row groups that cannot hold an id; rows are sorted by id, so a lookup or a
range of ids touches few of them.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.chunks import ChunkEncoder
from tidemark.llm.shared import saved
from tidemark.session import ship_package

#: Ids are small, so the run-length encoding is followed by a byte-wise codec.
ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}

#: Texts whose ids a task holds as Python objects at once.
TEXTS_AT_ONCE = 1000


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True  # a special token's name in a text is plain text

    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    # A byte-level vocabulary writes each byte as one character.
    lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def encode(chunks: list[str], joinable: bool) -> list[bytes]:
        """Joinable chunks are encoded as one text; their ends are where the tokens' bytes add up to theirs."""
        if not joinable:
            return [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        ids = np.array(tokenizer.encode_batch_fast(["".join(chunks)], add_special_tokens=False)[0].ids, "<i4")
        chunk_ends = np.cumsum(pc.binary_length(pa.array(chunks, pa.string())).to_numpy())
        ends = (4 * np.searchsorted(np.cumsum(lengths[ids]), chunk_ends, "right")).tolist()
        joined = ids.tobytes()
        return [joined[start:end] for start, end in zip([0, *ends], ends)]

    return ChunkEncoder(encode, kept=900_000, at_once=4_000_000)


def token_ids(spark: SparkSession, text_column: str, tokenizer_file: str, end_id: int | None) -> Column:
    """The ids of a text column by a byte-level tokenizer, ``end_id`` appended; a null text counts as empty."""
    ship_package(spark)
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    kind = json.loads(definition).get("pre_tokenizer") or {}
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space"):
        raise ValueError("the tokenizer must split texts at byte level and add no space")
    shared = spark.sparkContext.broadcast(definition)
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()

    @arrow_udf(ArrayType(IntegerType()))
    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([some(texts.slice(at, TEXTS_AT_ONCE)) for at in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])

    def some(texts: pa.Array) -> pa.Array:
        ids = [i + end for i in _encoder(shared.value)([t or "" for t in texts.to_pylist()])]
        edges = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return ids_of(text_column)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes ``doc_id`` and ``ids`` of every row to a new ORC table, in ascending order of id over its files.

    Texts are sorted, not ids, which are larger.  Rows with a null id come
    first; rows that share an id lie side by side, in the order of their texts.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.orderBy("doc_id", F.xxhash64("text"))
    ids = token_ids(docs.sparkSession, "text", tokenizer_file, end_id)
    ordered.select("doc_id", ids.alias("ids")).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The table of :func:`write_tokens`; filters on ``doc_id`` skip stripes and row groups."""
    schema = StructType([StructField("doc_id", LongType()), StructField("ids", ArrayType(IntegerType()))])
    return spark.read.schema(schema).orc(path)


@arrow_udf(LongType())
def crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of each row's ids as little-endian 32-bit integers."""
    values = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<i4").tobytes()
    edges = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]) * 4
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges.tolist(), edges[1:].tolist())], pa.int64())


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids start in the whole sequence: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``tokens`` comes from :func:`read_tokens`, unfiltered.  Files follow each
    other by the number in their names.  Only one row per file, its total, is
    summed in one place; starts within a file are summed file by file.
    """
    ship_package(tokens.sparkSession)
    name = F.col("_metadata.file_name")
    rows = saved(tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), crc32("ids").alias("ids_crc32"), name.alias("file"),
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("part"), F.monotonically_increasing_id().alias("place")), "token_rows")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    files = saved(files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start")), "token_files")
    within = Window.partitionBy("file").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
