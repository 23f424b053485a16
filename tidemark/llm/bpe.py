"""Byte-level BPE as recursive queries over token positions.

A vocabulary gives every token's bytes and rank.  A word starts as one row per
byte; the rows of neighbouring tokens join the merge table, and each word's
leftmost pair of least rank is contracted until no pair joins.  DuckDB runs the
recursion inside each Spark task, on the different words of a batch of texts;
an ordered aggregation of token bytes decodes ids again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm.chunks import ChunkEncoder
from tidemark.llm.shared import release_memory
from tidemark.session import ship_package

#: How texts are cut into words before BPE.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words of more bytes keep one state per position instead of one per step; at most 256.
LONG_WORD = 64
#: Words, and tokens to decode, handed to DuckDB at once.
WORDS_AT_ONCE, TOKENS_AT_ONCE = 50_000, 500_000
#: Texts whose ids are held at once.
TEXTS_AT_ONCE = 500

#: Each step contracts one pair of every word that still has one, and repeats the word's other rows.
#: A row knows the token after it, and positions stay dense, so that a step needs no sorting.
ENCODE = """
WITH RECURSIVE parts(step, word, pos, token, next_token) AS (
    SELECT 0, word, pos, token, next_token FROM bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged * 256::BIGINT + pos) AS pair
            FROM parts JOIN merges ON token = left_token AND next_token = right_token GROUP BY word),
        chosen AS (SELECT word, (pair % 256)::INT AS place, (pair // 256)::INT AS merged FROM best)
        SELECT step + 1, word, CASE WHEN pos > place THEN pos - 1 ELSE pos END,
               CASE WHEN pos = place + 1 THEN merged ELSE token END,
               CASE WHEN pos = place - 1 THEN merged ELSE next_token END
        FROM parts JOIN chosen USING (word) WHERE pos <> place)),
last AS (SELECT word, max(step) AS step FROM parts GROUP BY word)
SELECT word, token FROM parts JOIN last USING (word, step) ORDER BY word, pos
"""

#: For long words: rows are replaced in place (-1: contracted away), and a step contracts every
#: occurrence of the least rank, from the left.  A contraction makes no pair of lower rank, because
#: every token of a trained vocabulary is what its own bytes encode to.
ENCODE_LONG = """
WITH RECURSIVE parts(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes
    UNION (
        WITH neighbours AS (
            SELECT word, pos, token, row_number() OVER later AS place, lead(token) OVER later AS next_token, lead(pos) OVER later AS next_pos
            FROM recurring.parts WHERE token >= 0 AND word IN (SELECT word FROM parts)
            WINDOW later AS (PARTITION BY word ORDER BY pos)),
        best AS (
            SELECT word, pos, next_pos, place, merged
            FROM neighbours JOIN merges ON token = left_token AND next_token = right_token
            QUALIFY merged = min(merged) OVER (PARTITION BY word)),
        runs AS (SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM best),
        chosen AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1)
        SELECT word, pos, merged FROM chosen UNION ALL SELECT word, next_pos, -1 FROM chosen))
SELECT word, token FROM parts WHERE token >= 0 ORDER BY word, pos
"""

#: Bytes travel as the characters of the same code, since DuckDB aggregates strings.
DECODE = """
SELECT text, string_agg(characters, '' ORDER BY pos) AS characters
FROM tokens JOIN vocabulary USING (token) GROUP BY text
"""


class BytePairs:
    """Encodes and decodes with one vocabulary, in one process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._pattern = regex.compile(pattern)
        self._single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        merges = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                           if t[:i] in ranks and t[i:] in ranks], np.int32).reshape(-1, 3)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._load("merges", pa.table({"left_token": merges[:, 0], "right_token": merges[:, 1], "merged": merges[:, 2]}))
        self._load("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                           "characters": [t.decode("latin-1") for t in ranks]}))
        self._texts = ChunkEncoder(self._encode_chunks)

    def close(self) -> None:
        self._texts.clear()
        self._db.close()

    def _load(self, name: str, table: pa.Table) -> None:
        self._db.register("given", table)
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _run(self, query: str, name: str, table: pa.Table) -> pa.Table:
        self._db.register(name, table)
        try:
            return self._db.sql(query).to_arrow_table()
        finally:
            self._db.unregister(name)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        out = [b""] * len(words)
        short = [i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD]
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        for query, chosen in [(ENCODE, short[at:at + WORDS_AT_ONCE]) for at in range(0, len(short), WORDS_AT_ONCE)] + [(ENCODE_LONG, long)]:
            if not chosen:
                continue
            lengths = np.array([len(words[i]) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            joined = np.frombuffer(b"".join(words[i] for i in chosen), np.uint8)
            tokens = self._single[joined]
            next_tokens = np.append(tokens[1:], np.int32(-1))
            next_tokens[starts + lengths - 1] = -1
            found = self._run(query, "bytes", pa.table({
                "word": np.repeat(np.arange(len(chosen), dtype=np.int32), lengths),
                "pos": (np.arange(len(joined)) - np.repeat(starts, lengths)).astype(np.int32),
                "token": tokens, "next_token": next_tokens}))
            ids = found["token"].to_numpy().astype("<i4").tobytes()
            ends = 4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(chosen)))
            for i, start, end in zip(chosen, [0, *ends.tolist()], ends.tolist()):
                out[i] = ids[start:end]
        return out

    def _encode_chunks(self, chunks: list[str], joinable: bool) -> Iterator[bytes]:
        split = [self._pattern.findall(c) for c in chunks]
        words = {w: i for i, w in enumerate(dict.fromkeys(w for s in split for w in s))}
        ids = self.encode_words([w.encode() for w in words])
        return (b"".join(ids[words[w]] for w in s) for s in split)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        return self._texts(texts)

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        out, at = [b""] * len(ids), 0
        while at < len(ids):
            end, size = at, 0
            while end < len(ids) and (end == at or size + len(ids[end]) // 4 <= TOKENS_AT_ONCE):
                size += len(ids[end]) // 4
                end += 1
            lengths = np.array([len(i) // 4 for i in ids[at:end]])
            found = self._run(DECODE, "tokens", pa.table({
                "text": np.repeat(np.arange(at, end, dtype=np.int32), lengths),
                "pos": np.arange(size, dtype=np.int32),
                "token": np.frombuffer(b"".join(ids[at:end]), "<i4")}))
            for text, characters in zip(found["text"].to_pylist(), found["characters"].to_pylist()):
                out[text] = characters.encode("latin-1")
            at = end
        return out


@contextmanager
def task_coder(rank_file: bytes) -> Iterator[BytePairs]:
    """The coder for one task; its database and the chunks it keeps go with the task, since workers live on."""
    coder = byte_pairs(rank_file)
    try:
        yield coder
    finally:
        coder.close()
        release_memory()


def byte_pairs(rank_file: bytes) -> BytePairs:
    """The coder of a rank file: a line for each token, its bytes in base 64 and its rank."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def _shared_file(spark: SparkSession, path: str):
    """A vocabulary file of the driver's machine, for all tasks; a few MB at most."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(texts: pa.Array, coder: BytePairs) -> list[bytes]:
    return coder.encode([t or "" for t in texts.to_pylist()])


def _as_lists(ids: list[bytes]) -> pa.Array:
    edges = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encoded(docs: DataFrame, rank_file: str, text_column: str = "text") -> Column:
    """The token ids of a text column as ARRAY<INT>; none for an empty or null text."""
    shared = _shared_file(docs.sparkSession, rank_file)

    @arrow_udf(ArrayType(IntegerType()))
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_coder(shared.value) as coder:
            for texts in batches:
                yield _as_lists(_encoded(texts, coder))

    return token_ids(text_column)


def decoded(docs: DataFrame, rank_file: str, ids_column: str = "token_ids") -> Column:
    """The bytes that a column of token ids stands for; empty for no ids or null."""
    shared = _shared_file(docs.sparkSession, rank_file)

    @arrow_udf(BinaryType())
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_coder(shared.value) as coder:
            for ids in batches:
                yield pa.array(coder.decode([np.array(i or [], "<i4").tobytes() for i in ids.to_pylist()]), pa.binary())

    return text_bytes(ids_column)


DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def round_trip(docs: DataFrame, rank_file: str, text_column: str = "text", *, keep_ids: bool = False) -> Column:
    """A struct of digests of a text's ids and of what they decode to, in one pass.

    n_tokens; ids_sha256, of the ids as little-endian 32-bit integers;
    decoded_sha256, of the decoded bytes, which equals the text's own digest.
    With ``keep_ids`` it holds token_ids too.  A null text counts as empty.
    """
    shared = _shared_file(docs.sparkSession, rank_file)
    fields = [*DIGESTS.fields, *[StructField("token_ids", ArrayType(IntegerType()))] * keep_ids]

    @arrow_udf(StructType(fields))
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_coder(shared.value) as coder:
            for texts in batches:
                yield pa.concat_arrays([some(texts.slice(at, TEXTS_AT_ONCE), coder) for at in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])

    def some(texts: pa.Array, coder: BytePairs) -> pa.Array:
        ids = _encoded(texts, coder)
        columns = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                   pa.array([hashlib.sha256(t).hexdigest() for t in coder.decode(ids)], pa.string())]
        return pa.StructArray.from_arrays([*columns, *[_as_lists(ids)] * keep_ids], [f.name for f in fields])

    return digests(text_column)
