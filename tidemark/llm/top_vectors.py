"""The vectors with the highest inner product with each query, from an impact-ordered index.

Vectors are cut into shards, queries into blocks, and each pair of them is one
group of work.  A shard's index lists, for every dimension, its vectors in the
order of their component, so that those with a high impact on a score (the
product of the two components) are a run at one end of the list.

A query takes the runs of all dimensions together, from the highest impact
down, level by level, and adds impacts up per vector.  What a vector may still
gain is then known: at most the current level for each dimension in which it
has not been met.  Vectors whose bound lies below the k-th best sum can't be
results.  Once few others are left, these are scored exactly; so the result
never depends on where the search stopped.

Dense vectors have many small impacts, which rule out little.  So the search
also stops where going on would cost more than exact scores of all that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import saved
from tidemark.session import ship_package

SHARD = 16384
BLOCK = 4096
LEVELS = 12
#: Adding up one impact takes about as long as this many products in an exact score.
PRODUCTS_PER_IMPACT = 64
MOST_TASKS = 10_000
#: Components beyond this size could push a score out of 64 bits.
LARGEST = 1 << 26


class ImpactIndex:
    """Postings of one shard: per dimension, its vectors ordered by component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)
        self.members = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(self.vectors, self.members.T, axis=0).T.copy()

    def possible(self, query: np.ndarray, k: int, few: int, most_impacts: int | None = None) -> np.ndarray:
        """Row numbers that hold every vector among the ``k`` best for ``query``, ties included.

        Impacts are counted from each dimension's lowest one, so sums only grow.
        The search stops once ``few`` rows are left, or before it takes more
        than ``most_impacts``.
        """
        n, width = self.vectors.shape
        everything = np.arange(n)
        if n <= max(k, few):
            return everything
        dims = np.flatnonzero(query)
        low, high = self.values[dims, 0] * query[dims], self.values[dims, -1] * query[dims]
        least, most = np.minimum(low, high), np.maximum(low, high)
        top = int((most - least).max(initial=0))
        sums, met = np.zeros(n, np.int64), np.zeros(n, np.int32)
        taken = np.zeros(len(dims), np.int64)
        left = everything
        for step in range(1, LEVELS):
            level = top * (LEVELS - step) // LEVELS
            runs = []
            for j, d in enumerate(dims):
                # Impacts above the level: q x > level + least, a run at the end of the list where q > 0, else at its start.
                q, values = int(query[d]), self.values[d]
                if q > 0:
                    count = n - int(np.searchsorted(values, (level + int(least[j])) // q, "right"))
                    run = slice(n - count, n - int(taken[j]))
                else:
                    count = int(np.searchsorted(values, -((level + int(least[j])) // -q), "left"))
                    run = slice(int(taken[j]), count)
                if count > taken[j]:
                    runs.append((j, d, q, run))
                    taken[j] = count
            if most_impacts is not None and taken.sum() > most_impacts:
                return left
            for j, d, q, run in runs:
                rows = self.members[d, run]
                sums[rows] += self.values[d][run] * q - least[j]
                met[rows] += 1
            kth = np.partition(sums, n - k)[n - k]
            left = np.flatnonzero(sums + (len(dims) - met) * level >= kth)
            if len(left) <= few:
                return left
        return everything

    def best(self, queries: np.ndarray, k: int, few: int = 256, together: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, row numbers and exact scores of vectors that hold its ``k`` best, ties included.

        Queries for which the search rules out less than half are scored ``together``.
        """
        n, width = self.vectors.shape
        # Sums below 2^53 are exact in double precision, whose products are much faster.
        exact = self.largest * int(np.abs(queries).max(initial=0)) * width < 1 << 53
        vectors, queries = (self.floats, queries.astype(np.float64)) if exact else (self.vectors, queries)
        for start in range(0, len(queries), together):
            part = queries[start:start + together]
            left = [self.possible(q.astype(np.int64), k, few, n * width // PRODUCTS_PER_IMPACT) for q in part]
            whole = [2 * len(rows) > n for rows in left]
            scored = iter(part[whole] @ vectors.T)
            for query, rows, is_whole in zip(part, left, whole):
                scores = next(scored) if is_whole else vectors[rows] @ query
                if is_whole:
                    rows = _at_least_kth(scores, k)
                    scores = scores[rows]
                yield rows, scores.astype(np.int64)


def _at_least_kth(scores: np.ndarray, k: int, group: int = 64) -> np.ndarray:
    """Places of few scores, among them the ``k`` highest with ties: the k-th highest of group maxima is no more than the k-th score."""
    groups = len(scores) // group
    if groups <= k:
        return np.arange(len(scores))
    highest = scores[:groups * group].reshape(groups, group).max(axis=1)
    return np.flatnonzero(scores >= np.partition(highest, groups - k)[groups - k])


def _best_of(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def best(group: pa.Table) -> pa.Table:
        rows = np.asarray(group["vector"].combine_chunks().flatten(), np.int64).reshape(len(group), -1)
        ids, asks = group["id"].to_numpy(), group["asks"].to_numpy()
        index, members = ImpactIndex(rows[~asks]), ids[~asks]
        found = []
        # One more than k, since the query may be in the shard itself.
        for query_id, (at, scores) in zip(ids[asks], index.best(rows[asks], k + 1)):
            others = members[at] != query_id
            near, scores = members[at][others], scores[others]
            order = np.lexsort((near, -scores))[:k]
            found.append((np.full(len(order), query_id), near[order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return best


def top_inner_products(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "vector", *,
                       k: int = 5, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` other rows with the highest inner product with each row for which ``is_query`` holds.

    ``vector_column`` holds arrays of whole numbers.  Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; equal scores go to the smaller id.
    Every row is compared, those with the same vector too.  Rows whose id is null
    and vectors that are null, empty, or hold a null or a component of 2^26 or
    more in size take no part; vectors of different length are not compared.
    Ids must be unique.
    """
    ship_package(vectors.sparkSession)
    fits = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & (F.size("vector") > 0) & fits)
    rows = saved(rows.withColumn("width", F.size("vector")), "vectors")

    parts = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / F.lit(shard)).cast("int").alias("shards"),
                                      F.greatest(F.ceil(F.count_if("asks") / F.lit(block)), F.lit(1)).cast("int").alias("blocks"))
    dealt = rows.join(parts, "width")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = dealt.select("width", own("shards").alias("shard"), every("blocks").alias("block"), "id", "vector", F.lit(False).alias("asks"))
    queries = dealt.where("asks").select("width", every("shards").alias("shard"), own("blocks").alias("block"), "id", "vector", "asks")
    groups = parts.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1
    # The work of a group grows with the square of its bytes, so tasks aren't merged by size.
    dealt = members.union(queries).repartition(min(2 * groups, MOST_TASKS), "width", "shard", "block")
    found = dealt.groupBy("width", "shard", "block").applyInArrow(_best_of(k), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
