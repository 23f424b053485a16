"""Spelling variants: words one letter apart, led back to the form that is used most.

Letters are put into groups, and a word is described by how many letters of
each group it has.  Words in the order of these counts form a trie, one level
for each group.  One changed letter moves at most one count up by one and one
count down by one, so a search for near words goes down the trie depth first
and may spend a surplus of one and a deficit of one on its way.  The words of
the leaves that it reaches are compared letter by letter.

The first levels (length and two groups) are the keys by which Spark deals the
words: each word lives under its own key, and visits every greater key that
lies within the budget, where a pair counts for both words.  Keys with many
words or visitors are dealt over several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import release_memory, saved, small_batches
from tidemark.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 12
#: Moves the frequent letter e to the first group.
SHIFT = 7
#: Ranges of trie rows this short are compared at once.
LEAF = 32
#: Different words that a task counts before it hands them on.
KEPT = 50_000
#: Words, and visitors, that one task takes at most.
TILE = 10_000
VISITORS = 40_000

FOUND = "word string, n_near bigint, form string, form_n bigint"


def _counts_of(letters: int):
    pattern = re.compile(f"[{LETTERS}]{{{letters},}}")

    def batch_of(found: Counter) -> pa.RecordBatch:
        words = pc.ascii_lower(pa.array(found.keys(), pa.string()))  # changes A-Z only
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(pattern.findall(text.as_py() or ""))
                if len(found) >= KEPT:
                    yield batch_of(found)
                    found = Counter()
        if found:
            yield batch_of(found)
        del found
        release_memory()  # the worker lives on

    return counts


def word_counts(docs: DataFrame, text_column: str = "text", *, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z lower-cased, with the length and frequency asked for."""
    ship_package(docs.sparkSession)
    found = docs.select(F.col(text_column).alias("text")).mapInArrow(_counts_of(min_letters), "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def group_counts(letters: np.ndarray) -> np.ndarray:
    """For each row of code points, how many lie in each letter group."""
    row = np.arange(len(letters))[:, None] * GROUPS
    return np.bincount(((letters + SHIFT) % GROUPS + row).ravel(), minlength=len(letters) * GROUPS).reshape(-1, GROUPS)


#: What one changed letter can do to the length and to the counts of the first two groups, half of it: the rest is the reverse.
MOVES = [(1, 0, 0), (1, 1, 0), (1, 0, 1), (0, 1, 0), (0, 0, 1), (0, 1, -1)]
#: Roles of a word in a group.
HOME, OWN_VISIT, VISIT = 0, 1, 2


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word under its own key, at home and as a visitor, and as a visitor under every greater key where near words may be."""
    names = ["key", "word", "n", "role"]
    for batch in batches:
        words = np.array(batch["word"].to_pylist(), object)
        n = batch["n"].to_numpy()
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            first, second = group_counts(letter_matrix(words[at].tolist()))[:, :2].astype(np.int64).T
            some, some_n = pa.array(words[at], pa.string()), pa.array(n[at])
            for role, (longer, up, over) in [(HOME, (0, 0, 0)), (OWN_VISIT, (0, 0, 0)), *((VISIT, m) for m in MOVES)]:
                key = (int(length + longer) << 42) + ((first + up) << 21) + second + over
                yield pa.RecordBatch.from_arrays([pa.array(key), some, some_n, pa.array(np.full(len(at), role, np.int32))], names=names)


def one_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each pair of rows of code points, whether one letter was replaced, or inserted into the shorter row."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    if words.shape[1] > others.shape[1]:
        words, others = others, words
    same = words == others[:, :-1]
    after = (words == others[:, 1:])[:, ::-1]
    width = words.shape[1]
    begins = np.where(same.all(axis=1), width, same.argmin(axis=1))
    ends = np.where(after.all(axis=1), width, after.argmin(axis=1))
    return begins + ends >= width


def count_marks(counts: np.ndarray) -> np.ndarray:
    """Each row of counts as 64 bits, with a bit per letter (five at most per group), so that counts which differ by m differ in at most m bits."""
    bits = (np.uint64(1) << np.minimum(counts, 5).astype(np.uint64)) - np.uint64(1)
    return (bits << (np.arange(GROUPS, dtype=np.uint64) * np.uint64(5))).sum(axis=1, dtype=np.uint64)


class CountTrie:
    """Words of one length, in the order of their group counts."""

    def __init__(self, letters: np.ndarray):
        counts = group_counts(letters)
        self.order = np.lexsort(counts.T[::-1])
        self.counts, self.letters = counts[self.order], letters[self.order]
        self.marks = count_marks(self.counts)

    def near(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of visitors, rows of code points of one length, with those of the words one letter away."""
        longer = self.letters.shape[1] - letters.shape[1]
        everyone = np.arange(len(letters))
        budget = np.full(len(letters), 1, np.int8)
        counts = group_counts(letters)
        marks = count_marks(counts)
        # Each entry: level, range of words, visitors with the surplus and the deficit that they may still spend.
        stack = [(0, 0, len(self.counts), everyone, budget * (longer >= 0), budget * (longer <= 0))]
        while stack:
            level, low, high, who, surplus, deficit = stack.pop()
            if level == GROUPS or high - low <= LEAF:
                yield from self._verified(low, high, who, letters, marks, 1 + (longer == 0))
                continue
            steps = self.counts[low:high, level]
            cuts = low + np.flatnonzero(np.diff(steps, prepend=steps[0] - 1))
            for at, end in zip(cuts, [*cuts[1:], high]):
                more = self.counts[at, level] - counts[who, level]
                goes = (more == 0) | ((more == 1) & (surplus > 0)) | ((more == -1) & (deficit > 0))
                if goes.any():
                    more = more[goes]
                    stack.append((level + 1, at, end, who[goes], surplus[goes] - (more == 1), deficit[goes] - (more == -1)))

    def _verified(self, low, high, who, letters, marks, budget):
        """Pairs of the visitors with the words of a range that are one letter apart."""
        at_once = max(1, (1 << 20) // (high - low))
        for start in range(0, len(who), at_once):
            some = who[start:start + at_once]
            visitor, word = np.nonzero(np.bitwise_count(marks[some, None] ^ self.marks[None, low:high]) <= budget)
            visitor, word = some[visitor], word + low
            near = one_apart(letters[visitor], self.letters[word])
            if near.any():
                yield visitor[near], self.order[word[near]]


class _Best:
    """Words with the number of their near words, and the most frequent of these."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
        self.words, self.n = words[order], n[order]
        self.near = np.zeros(len(words), np.int64)
        self.best = np.full(len(words), np.iinfo(np.int64).max)

    def meet(self, which: np.ndarray, others: np.ndarray) -> None:
        np.add.at(self.near, which, 1)
        np.minimum.at(self.best, which, others)

    def rows(self, others: _Best) -> list[np.ndarray]:
        met = np.flatnonzero(self.near)
        best = self.best[met]
        return [self.words[met], self.near[met], others.words[best], others.n[best]]


def _near_words(group: pa.Table) -> pa.Table:
    """For each word with near words in the group: their number, and the most frequent of them."""
    role = group["role"].to_numpy()
    words, n = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    home = _Best(words[role == HOME], n[role == HOME])
    trie = CountTrie(letter_matrix(home.words.tolist()))
    lengths = np.array([len(w) for w in words])
    out = []
    for kind, length in {*zip(role.tolist(), lengths.tolist())}:
        if kind == HOME:
            continue
        some = (role == kind) & (lengths == length)
        guests = _Best(words[some], n[some])
        home.near[:], home.best[:] = 0, np.iinfo(np.int64).max
        for visitor, word in trie.near(letter_matrix(guests.words.tolist())):
            guests.meet(visitor, word)
            if kind == VISIT:
                home.meet(word, visitor)
        out += [guests.rows(home), home.rows(guests)]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "form", "form_n"])


def near_words(counts: DataFrame, tile: int = TILE, visitors: int = VISITORS) -> DataFrame:
    """Words with others one letter away: their number ``n_near``, and the most frequent as ``form`` with its ``form_n``.

    ``counts`` has one row for each ``word`` with its ``n``.  Of equally
    frequent near words, ``form`` is the first in code-point order.
    """
    ship_package(counts.sparkSession)
    placed = counts.select("word", "n").mapInArrow(_placed, "key bigint, word string, n bigint, role int")
    visits = F.col("role") != HOME
    sizes = placed.groupBy("key").agg(F.ceil(F.count_if(~visits) / tile).cast("int").alias("tiles"),
                                      F.ceil(F.count_if(visits) / visitors).cast("int").alias("blocks")).where("tiles > 0")
    dealt = placed.join(sizes, "key")
    own = F.pmod(F.xxhash64("word"), F.when(visits, F.col("blocks")).otherwise(F.col("tiles"))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.when(visits, F.col("tiles")).otherwise(F.col("blocks")) - 1))
    dealt = dealt.select("key", "word", "n", "role", own.alias("own"), every.alias("other"))
    tile_of = F.when(visits, F.col("other")).otherwise(F.col("own"))
    block_of = F.when(visits, F.col("own")).otherwise(F.col("other"))
    found = dealt.groupBy("key", tile_of.alias("tile"), block_of.alias("block")).applyInArrow(_near_words, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it; each pass doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = saved(steps.join(ahead, "root", "left"), "forms")
        if joined.where("further IS NOT NULL").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_column: str = "text", *, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the form that it is a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of at least
    ``min_letters`` letters and ``min_count`` occurrences.  Two words are near
    if one inserted, removed or replaced letter turns one into the other.
    Returns ``word``, ``n``, ``n_near`` (how many words are near), ``form`` (the
    most frequent near word, the first in code-point order if equal, given that it
    occurs at least ``ratio`` times as often; else null), ``form_n``, and
    ``root``, the end of the chain of forms (the word itself if it has none).
    Null and empty texts have no words.
    """
    with small_batches(docs.sparkSession):
        counts = saved(word_counts(docs, text_column, min_letters=min_letters, min_count=min_count), "words")
    found = counts.join(near_words(counts), "word", "left")
    is_form = F.col("form_n") >= F.col("n") * ratio
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "near_words")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
