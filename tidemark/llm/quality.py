"""Quality rules for documents, with thresholds that follow the data.

Two base rules are fixed: a text needs ``MIN_WORDS`` words, and at most
``MAX_REPEATED`` percent of its words may lie in repeated 8-word windows.
The other rules compare a text with its peers: for every (language, source),
mergeable quantile sketches of each measure are built in one pass over all
documents, and a text is rejected when a measure lies far outside its group's
middle half.  No source may go further than its language, so that one full of
junk doesn't set its own norm.  A group with few documents borrows the
thresholds of its language, and a small language those of the whole table, by
merging the same sketches.
"""

from __future__ import annotations

from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.shared import free_name, saved, utf8
from tidemark.session import ship_package

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8
#: Texts that are Python objects at once.
TEXTS_AT_ONCE = 500
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
_SPACE = b" \t\n\v\f\r"
#: Bytes that start no visible character: white space and UTF-8 continuation bytes.
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters"]

#: Shares compared with a text's peers: part, whole, and the least distance between quartiles, for measures that are the same in most texts.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.005),
    "capital_share": ("n_capitals", "word_chars", 0.005),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.06),
    "repeated_share": ("n_repeat_words", "n_words", 0.048),
    "stutter_share": ("n_stutters", "n_words", 0.008),
}


def _repeated_words(words: list[bytes], window: int) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    # Equal windows have equal sums of hashes: without a repeated sum there is no repeated window.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for i in range(window):
        sums += hashes[i:i + n] * np.uint64(2 * i + 1)
    ordered = np.sort(sums)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words])
    size, names = 1, ids
    while size < window:  # the names of windows of twice the length are pairs of names
        step = min(size, window - size)
        pairs = names[:-step] * (len(words) + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        size += step
    repeated = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes | None, window: int = WINDOW) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text; null counts as empty.

    Words are cut at ASCII white space.  n_symbols counts the characters of
    ``SYMBOLS``; n_lines the lines with a word, n_dup_lines those that equal an
    earlier one; n_capitals the letters A-Z; n_stutters the words equal to the
    word before.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words, window),
            len(lines), len(text) - len(text.translate(None, CAPITALS)), sum(map(eq, words, words[1:])))


@arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    some = (texts.slice(at, TEXTS_AT_ONCE) for at in range(0, len(texts), TEXTS_AT_ONCE))
    rows = np.array([text_counts(t) for part in some for t in utf8(part)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)


def base_failed(counts: str) -> Column:
    n = F.col(f"{counts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED * n)


def _share(counts: str, measure: str) -> Column:
    part, whole, _ = MEASURES[measure]
    return F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))


def thresholds(profiles: DataFrame, counts: str, lang: str, source: str, *, spread: float = 6.0, min_rows: int = 200) -> DataFrame:
    """The highest accepted value of every measure, per language and source.

    It is the upper quartile plus ``spread`` times the distance between the
    quartiles, of the source or of the language, whichever is lower.  Texts that
    fail a base rule are no peers and don't count.
    """
    peers = profiles.where(~base_failed(counts))
    sketches = peers.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(_share(counts, m)).alias(m) for m in MEASURES])
    sketches = saved(sketches, "sketches")

    def merged(*keys: str) -> DataFrame:
        suffix = "_".join(["by", *keys]) if keys else "in_all"
        aggregates = [F.sum("n").alias(f"n_{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}_{suffix}") for m in MEASURES]]
        return sketches.groupBy(*[F.col(k).alias(f"{k}_key") for k in keys]).agg(*aggregates)

    def limit(measure: str) -> Column:
        def far_out(sketch: Column) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + spread * F.greatest(high - low, F.lit(MEASURES[measure][2]))

        of_language = far_out(F.when(F.col("n_by_lang") >= min_rows, F.col(f"{measure}_by_lang")).otherwise(F.col(f"{measure}_in_all")))
        return F.when(F.col("n") >= min_rows, F.least(far_out(F.col(measure)), of_language)).otherwise(of_language)

    return (sketches.join(merged("lang"), F.col("lang").eqNullSafe(F.col("lang_key")))
            .join(merged(), F.lit(True))  # one row
            .select("lang", "source", *[limit(m).alias(m) for m in MEASURES]))


def with_verdicts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  *, output: str = "quality", **options) -> DataFrame:
    """``docs`` with a struct column ``output``: ``COUNTS``, base_failed and kept.

    Null languages and sources are groups of their own.  Rows are neither
    added nor dropped; an existing column named ``output`` is an error.
    """
    if free_name(docs, output) != output:
        raise ValueError(f"the table already has a column {output}")
    ship_package(docs.sparkSession)
    counts = free_name(docs, "text_counts")
    profiles = docs.select(lang_column, source_column, counts_of(text_column).alias(counts))
    limits = saved(thresholds(profiles, counts, lang_column, source_column, **options), "thresholds")
    names = {c: free_name(docs, f"limit_{c}") for c in limits.columns}
    limits = limits.select(*[F.col(c).alias(n) for c, n in names.items()])
    joined = docs.withColumn(counts, counts_of(text_column)).join(
        limits, F.col(lang_column).eqNullSafe(F.col(names["lang"])) & F.col(source_column).eqNullSafe(F.col(names["source"])), "left")
    within = reduce(Column.__and__, [F.coalesce(_share(counts, m) <= F.col(names[m]), F.lit(True)) for m in MEASURES])
    fields = [*[F.col(f"{counts}.{c}").alias(c) for c in COUNTS], base_failed(counts).alias("base_failed"),
              (~base_failed(counts) & within).alias("kept")]
    return joined.withColumn(output, F.struct(*fields)).select(*docs.columns, output)
