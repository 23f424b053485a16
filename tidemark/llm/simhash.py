"""Near-duplicate texts by SimHash.

A fingerprint has one bit per bit position of the 64-bit hashes of a text's
word shingles: 1 where more than half of the hashes have a 1.  Texts whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked texts
form groups.

Candidates come from the pigeonhole principle.  A fingerprint is cut into
``blocks`` blocks; two fingerprints that differ in at most ``max_bits`` bits
agree in at least ``blocks - max_bits`` of them.  Every choice of that many
blocks is a join key, so a join on (choice, bits of those blocks) meets every
close pair, and the join condition verifies the distance.  A pair that agrees
in more blocks than needed is made only for the first choice it meets.

Joins of tables with a row per fingerprint ask for a merge join.  The planner
would send such a table whole through the driver when its files are small,
although it holds a copy of each fingerprint for every choice.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tidemark.llm.components import connected_components
from tidemark.llm.shared import free_name, saved, utf8
from tidemark.session import ship_package

BITS = 64
SEED = 42
_LOWER = bytes(range(256)).lower()
#: The set bits of each byte value, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 if it has no word.

    A-Z are lower-cased, words are cut at ASCII white space, and a text
    shorter than a shingle is one shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel()
    ones = np.stack([c @ _BYTE_BITS for c in np.bincount(places, minlength=2048).reshape(8, 256)]).ravel()
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int):
    """The fingerprint of a text column as a signed BIGINT with the same bits."""

    @arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle_words) for t in utf8(texts)), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(F.col(text))


def _block_masks(blocks: int) -> list[int]:
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, column: str, max_bits: int, blocks: int = 7) -> DataFrame:
    """All pairs of different fingerprints at most ``max_bits`` bits apart, once each.

    ``blocks`` must exceed ``max_bits``.  More blocks make longer join keys
    (fewer chance candidates) and more copies of each fingerprint: 7 blocks and
    4 bits give 35 keys of about 27 bits.
    """
    if not 0 <= max_bits < blocks <= BITS:
        raise ValueError("max_bits must be below blocks, and blocks at most 64")
    masks = _block_masks(blocks)
    choices = list(combinations(range(blocks), blocks - max_bits))
    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("p").bitwiseAND(F.lit(_signed(sum(masks[b] for b in c)))).alias("part"))
        for i, c in enumerate(choices)])
    spread = prints.where(F.col(column).isNotNull()).select(F.col(column).alias("p")).distinct()
    spread = spread.select("p", F.explode(keys).alias("k")).select("p", "k.choice", "k.part")
    left, right = spread.alias("l"), spread.alias("r")
    differ = F.col("l.p").bitwiseXOR(F.col("r.p"))
    # Choices are listed in order, so the first one met is made of the lowest equal blocks.
    equal = [differ.bitwiseAND(F.lit(_signed(m))) == 0 for m in masks]
    seen = [F.lit(0)]
    for e in equal:
        seen.append(seen[-1] + F.when(e, 1).otherwise(0))
    lowest = sum((F.when(e & (seen[i] < blocks - max_bits), 1 << i).otherwise(0) for i, e in enumerate(equal)), F.lit(0))
    chosen = F.element_at(F.array(*[F.lit(sum(1 << b for b in c)) for c in choices]), F.col("l.choice") + 1)
    return left.join(
        right.hint("merge"),
        (F.col("l.choice") == F.col("r.choice")) & (F.col("l.part") == F.col("r.part")) & (F.col("l.p") < F.col("r.p"))
        & (F.bit_count(differ) <= max_bits) & (lowest == chosen),
    ).select(F.col("l.p").alias("a"), F.col("r.p").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                          shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns one row per input row: ``id``, ``text_hash`` (which tells apart
    rows that share an id), ``fingerprint`` (BIGINT), ``root`` (the smallest
    fingerprint of the group, its key) and ``component``, the smallest id of
    the group, nulls left out.  Texts without a word, and null texts, have
    fingerprint 0 and are linked like any other.
    """
    ship_package(docs.sparkSession)
    prints = saved(
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                    fingerprint_column(text_column, shingle_words).alias("fingerprint")),
        "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(close_pairs(prints, "fingerprint", max_bits, blocks))
    by_print = smallest.join(linked.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce(linked["component"], "fingerprint").alias("root"))
    firsts = by_print.groupBy("root").agg(F.min("first_id").alias("component"))
    named = saved(by_print.join(firsts.hint("merge"), "root").select("fingerprint", "root", "component"), "groups")
    return prints.join(named.hint("merge"), "fingerprint").select("id", "text_hash", "fingerprint", "root", "component")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    A row with a null id stays only in a group that has no other; of rows that
    share the id, the one with the smallest text hash stays.  All columns are
    kept.
    """
    groups = saved(near_duplicate_groups(docs, id_column, text_column, **options), "membership")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("first")
    kept = groups.groupBy("root").agg(first).select(
        F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    texts = groups.groupBy("id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    is_kept = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    texts = texts.join(kept.hint("merge"), is_kept, "left").withColumn("stays", F.col("kept_hash").isNotNull())

    # Most rows stay and are unique, so only the others are joined with the texts.
    others = saved(texts.where("NOT stays OR copies > 1").select("id", "text_hash", "stays"), "others")
    text_hash = free_name(docs, "text_hash")
    named = docs.withColumn(text_hash, F.xxhash64(text_column))

    def same_text(other: DataFrame):
        return named[id_column].eqNullSafe(other["id"]) & (named[text_hash] == other["text_hash"])

    kept_rows = named.join(others, same_text(others), "left_anti")
    repeated = others.where("stays")
    if not repeated.isEmpty():
        first_copies = named.join(repeated, same_text(repeated), "left_semi").dropDuplicates([id_column, text_hash])
        kept_rows = kept_rows.unionByName(first_copies)
    return kept_rows.drop(text_hash)
