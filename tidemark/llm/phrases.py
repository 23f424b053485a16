"""Collocations from a weighted graph of word sequences.

The longest phrases asked for are the edges of a de Bruijn graph: an edge of
``max_words`` words leads from the node of its first words to the node of its
last ones.  Every word of a text starts one phrase, which is shorter only where
its piece of text ends.  So the number of times that a node occurs is the sum
of the edges that leave it and of the pieces that end with it; the same holds
one word shorter, down to the empty phrase, which counts all words.  One pass
over the texts therefore gives the exact counts of every length.

Frequent edges that follow each other with nothing else entering or leaving
between them are joined to passages.  A node inside a passage occurs only
there, so it is never a collocation of its own.

Counting works on Arrow tables in tasks: they are dealt by the hash of the whole
phrase, so that no word or word pair, however common, gathers in one task,
and travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import release_memory, saved, small_batches, utf8
from tidemark.session import ship_package

UNKNOWN = "und"
#: A byte that UTF-8 never uses marks where a piece of text ends.
END = b"\xff"
_FOLD = bytes(range(256)).lower().translate(bytes(0xFF if c in b".,;:!?\n\v\f\r" else c for c in range(256)))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes of text that are counted at once.
LOT = 4 << 20
#: Texts, and phrases, that are Python objects at once.
ROWS, FEW = 500, 1 << 16
#: Bytes of text for each group in which counts are added up.
SHARE = 8 << 20

PARTS = "length int, bucket int, part binary"
COUNTED = f"lang string, words array<string>, n bigint, {PARTS}"


def _packed(phrases: pa.Array, n: pa.Array) -> bytes:
    """Counts and joined phrases, compressed, after the number of phrases and the size.

    The more text there is, the fewer phrases a part has, so it carries no schema.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), phrases), END)[0].as_py()
    raw = n.to_numpy().astype("<i8").tobytes() + joined
    return np.array([len(n), len(raw)], "<i8").tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(part: bytes) -> pa.Table:
    count, size = np.frombuffer(part, "<i8", 2).tolist()
    raw = pa.decompress(part[16:], size, "zstd", asbytes=True)
    return pa.table([pa.array(raw[8 * count:].split(END), pa.binary()), np.frombuffer(raw, "<i8", count)], names=["phrase", "n"])


def _added(tables: list[pa.Table]) -> pa.Table:
    """The sums of all ``tables``, a list that is emptied so that their memory is free again."""
    grouped = pa.concat_tables(tables).group_by("phrase", use_threads=False)
    tables.clear()
    summed = grouped.aggregate([("n", "sum")])
    del grouped
    return summed.rename_columns({"n_sum": "n"}).select(["phrase", "n"]).combine_chunks()


def _dealt(table: pa.Table, length: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """``table``, whose rows are phrases of ``length`` words, cut by the hash of the phrase."""
    bucket = np.empty(len(table), np.int32)
    for at in range(0, len(table), FEW):
        hashed = pd.util.hash_array(table["phrase"].slice(at, FEW).to_numpy(), categorize=False)
        bucket[at:at + FEW] = hashed % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    table, bucket = table.take(order).combine_chunks(), bucket[order]
    phrases, n = (table[c].chunk(0) for c in ("phrase", "n"))
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for at, end in zip(starts, [*starts[1:], len(bucket)]):
        yield length, int(bucket[at]), _packed(phrases.slice(at, end - at), n.slice(at, end - at))


def _words(text: bytes) -> pa.Array:
    """The words of a text as an Arrow column, made without an object for each."""
    raw = np.frombuffer(text, np.uint8)
    inside = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    offsets = np.concatenate([[0], np.cumsum(edges[1::2] - edges[::2])]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])


def phrase_table(text: bytes, lang: str, max_words: int) -> dict[int, pa.Table]:
    """The phrase that each word of a folded text starts, counted, by length in words.

    Phrases have ``max_words`` words; those cut off by the end of a piece are
    shorter.  A phrase is written as its language and its words, with tabs
    between them.
    """
    words = _words(text + b" " + END).dictionary_encode()
    names, ids = words.dictionary, words.indices.to_numpy()
    del text, words
    end, size = ids[-1], len(names)
    ids = np.concatenate([ids, np.full(max_words, end, np.int32)])
    starts = np.flatnonzero(ids[:-max_words] != end)
    code, length, kinds = ids[starts].astype(np.int64), np.ones(len(starts), np.int32), size
    for i in range(1, max_words):
        if kinds * size >= 1 << 63:
            known, code = np.unique(code, return_inverse=True)
            kinds = len(known)
        following = np.where(length == i, ids[starts + i], end)
        length += following != end
        code, kinds = code * size + following, kinds * size
    del following
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    del code
    starts, length = starts[first], length[first]
    tables = {}
    for k in range(1, max_words + 1):
        of_length = length == k
        if of_length.any():
            at = starts[of_length]
            joined = [pc.binary_join_element_wise(pa.scalar(lang.encode()), *(names.take(pa.array(ids[some + i])) for i in range(k)), b"\t")
                      for some in np.split(at, range(FEW, len(at), FEW))]
            tables[k] = pa.table([pa.chunked_array(joined), pa.array(n[of_length])], names=["phrase", "n"])
    return tables


def _slices(text: bytes) -> Iterator[bytes]:
    """A folded text in slices of about a lot, cut where pieces end."""
    at = 0
    while at < len(text):
        cut = text.find(END, at + LOT)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut]
        at = cut


def _phrases_of(max_words: int, buckets: int):
    schema = pa.schema([("length", pa.int32()), ("bucket", pa.int32()), ("part", pa.binary())])

    def counted(lot: dict[str, list[bytes]]) -> pa.RecordBatch:
        found: dict[int, list[pa.Table]] = {}
        while lot:
            lang, texts = lot.popitem()
            text = END.join(texts)
            del texts
            for k, table in phrase_table(text.replace(END, b" " + END + b" "), lang, max_words).items():
                found.setdefault(k, []).append(table)
            del text
        rows = []
        while found:
            k, tables = found.popitem()
            rows += _dealt(pa.concat_tables(tables), k, buckets)
            del tables
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else None

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, size = {}, 0
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                for piece in _slices(text.translate(_FOLD)):
                    lot.setdefault(lang, []).append(piece)
                    size += len(piece)
                    if size >= LOT:
                        if done := counted(lot):
                            yield done
                        lot, size = {}, 0
                        release_memory()
        if lot and (done := counted(lot)):
            yield done

    return phrases


def _added_up(length: int, min_count: int, buckets: int):
    """Adds up the counts of phrases of one length: returns the frequent ones, and the counts of what they begin with."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64()),
                        ("length", pa.int32()), ("bucket", pa.int32()), ("part", pa.binary())])

    def rows_of(rows: list[tuple], first: int) -> pa.Table:
        """``rows`` as columns of the schema from number ``first`` on; the others are null."""
        given = dict(enumerate(zip(*rows), first)) if rows else {}
        return pa.table([pa.array(given[i], t) if i in given else pa.nulls(len(rows), t) for i, t in enumerate(schema.types)], schema=schema)

    def added_up(parts: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        table = _added([_unpacked(p) for p in parts["part"].to_pylist()])
        frequent = table.filter(pc.greater_equal(table["n"], min_count if length else 0))
        named = [p.decode().rsplit("\t", length) for p in frequent["phrase"].to_pylist()]
        out = rows_of([(lang, words, n) for (lang, *words), n in zip(named, frequent["n"].to_pylist())], 0)
        if not length:
            return out
        begins = [pa.table([pc.list_element(pc.split_pattern(some["phrase"], "\t", max_splits=1, reverse=True), 0), some["n"]], names=["phrase", "n"])
                  for some in (table.slice(at, FEW) for at in range(0, len(table), FEW))]
        del table, frequent, named
        begins = _added(begins)
        return pa.concat_tables([out, rows_of([*_dealt(begins, length - 1, buckets)], 3)])

    return added_up


def phrase_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", *,
                  max_words: int = 3, min_count: int = 10) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur at least ``min_count`` times in their language.

    Returns ``lang``, ``words`` (an array) and ``n``; the row with no words
    holds the number of all words of the language.  A-Z are lower-cased, texts
    are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs.  A null text has no words, a null language is ``und``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // SHARE) + 1
    carried = texts.mapInArrow(_phrases_of(max_words, buckets), PARTS)
    with small_batches(docs.sparkSession):
        shorter = saved(carried, "phrases")
    carried, levels = shorter.where(F.col("length") == max_words), []
    for length in range(max_words, -1, -1):
        done = saved(carried.groupBy("bucket").applyInArrow(_added_up(length, min_count, buckets), COUNTED), "phrase_counts")
        levels.append(done.where("part IS NULL").select("lang", "words", "n"))
        carried = done.where("part IS NOT NULL").select("length", "bucket", "part")
        if length > 1:
            carried = carried.union(shorter.where(F.col("length") == length - 1))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    return counts


def _first(words: str | Column, n: int | Column) -> Column:
    return F.slice(words, 1, n)


def _last(words: str | Column, n: int | Column) -> Column:
    return F.slice(words, F.size(words) - n + 1, n)


def passages(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """Frequent phrases joined where each is the only way on from the one before.

    ``counts`` is the result of :func:`phrase_counts`.  Returns ``lang``,
    ``words`` and ``n``: every occurrence of a passage's first ``max_words``
    words goes on to its last word.  A passage lies within one piece of text,
    which bounds its length.  Each frequent phrase of ``max_words`` words is in
    exactly one passage.
    """
    inner = max_words - 1
    edges = counts.where(F.size("words") == max_words)
    nodes = counts.where(F.size("words") == inner)
    exits = edges.select("lang", _first("words", inner).alias("node"), "words", "n")
    entries = edges.select("lang", _last("words", inner).alias("node"), F.col("words").alias("before"), "n")
    only = nodes.select("lang", F.col("words").alias("node"), "n")
    # An edge as frequent as its node is the only one there.
    links = exits.join(only, ["lang", "node", "n"]).join(entries, ["lang", "node", "n"]).select("lang", "words", "before")
    steps = saved(links.select("lang", "words", F.col("before").alias("head"), F.lit(1).alias("steps")), "passage_steps")
    while True:
        # Each pass doubles the distance over which a phrase knows its predecessor.
        ahead = steps.select("lang", F.col("words").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        joined = saved(steps.join(ahead, ["lang", "head"], "left"), "passage_steps")
        if joined.where("more IS NOT NULL").isEmpty():
            break
        steps = joined.select("lang", "words", F.coalesce("further", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    tails = steps.groupBy("lang", "head").agg(F.array_sort(F.collect_list(F.struct("steps", F.element_at("words", -1).alias("word")))).alias("tail"))
    heads = edges.join(steps.select("lang", "words"), ["lang", "words"], "left_anti")
    return heads.join(tails.withColumnRenamed("head", "words"), ["lang", "words"], "left").select(
        "lang", F.concat("words", F.coalesce(F.col("tail.word"), F.array().cast("array<string>"))).alias("words"), "n")


def candidates(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """The phrases of two words or more that may be collocations: those inside a passage are left out, save its longest ones."""
    joined = saved(passages(counts, max_words), "passages")
    size = F.size("words")
    windows = joined.select("lang", F.explode(F.transform(
        F.sequence(F.lit(1), size - max_words + 1), lambda i: F.slice("words", i, max_words))).alias("words"), "n")
    inner = joined.where(size > max_words).select("lang", F.explode(F.transform(
        F.sequence(F.lit(2), size - max_words + 1), lambda i: F.slice("words", i, max_words - 1))).alias("words"))
    shorter = counts.where((size >= 2) & (size < max_words))
    return windows.union(shorter.join(inner, ["lang", "words"], "left_anti"))


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", *, max_words: int = 3,
                 min_count: int = 10, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together most often for how often they occur.

    A phrase of two to ``max_words`` words found ``a`` times is cut in two
    parts, found ``l`` and ``r`` times; its score is the whole part of
    1,000,000 a^2 / (l r) for the cut with the least score (the first, if equal).
    A phrase is left out if a longer one that holds it has at least
    ``cover_percent`` of its occurrences.  Returns the first ``top`` of each
    language by score, count and phrase: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Without
    texts there are no rows.
    """
    if max_words < 2:
        raise ValueError("a collocation has two words or more")
    counts = saved(phrase_counts(docs, text_column, lang_column, max_words=max_words, min_count=min_count), "counts")
    found = saved(candidates(counts, max_words), "candidates").withColumn("size", F.size("words"))

    spans = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.slice("words", i, k)))))
    covers = found.where("size > 2").select("lang", spans.alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("cover"))
    left = found.join(covers, ["lang", "words"], "left").where(
        F.col("cover").isNull() | (F.col("cover") * 100 < F.col("n") * cover_percent))

    cuts = left.select("lang", "words", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "words", "n", "k", _first("words", F.col("k")).alias("first"), _last("words", F.size("words") - F.col("k")).alias("rest"))
    part = counts.where(F.size("words") < max_words)
    cuts = (cuts.join(part.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("n", "l", "r")}
    squares = (exact["n"] * exact["n"] * F.lit(1_000_000)).alias("squares")
    cuts = cuts.select("*", squares, (exact["l"] * exact["r"]).alias("chance")).withColumn("score", F.expr("squares div chance"))
    best = cuts.groupBy("lang", "words", F.col("n").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
