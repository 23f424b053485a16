"""Near-duplicate vectors by cosine, compared tile by tile in 8 bits.

Vectors are compared within their label.  The vectors of a label are dealt
into tiles of bounded size, and every pair of tiles is one group of work.  In
it, vectors are scaled to length one and rounded to 8-bit integers; the tile
product then gives every cosine up to an error that is bounded for each
vector.  Only pairs that may reach the threshold are computed again in double
precision.

A tile pair returns a number of links for each vector, and a spanning forest of
its links, not the links themselves, so a group of n similar vectors costs n
rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shared import saved
from tidemark.session import ship_package

TILE = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length one as 8-bit integers, their scales, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine is at least ``threshold``.

    For unit vectors x = q + e and y = r + f (q and r the quantised ones),
    x.y - q.r = x.f + e.r, which is at most |f| + |e| (1 + |f|) in size.
    """
    norms = [np.linalg.norm(v, axis=1, keepdims=True) for v in (left, right)]
    (q, q_scale, e), (r, r_scale, f) = (quantised(v / n) for v, n in zip((left, right), norms))
    # Sums of products of 8-bit integers are exact in single precision up to 1,040 components, in double beyond.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    cosine = (q.astype(exact) @ r.astype(exact).T) * (q_scale[:, None] * r_scale)
    error = f + e[:, None] * (1 + f) + 1e-6
    i, j = np.nonzero(cosine + error >= threshold)
    found = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):  # bounded memory when nearly all pairs are close
        a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        dots = np.einsum("ij,ij->i", left[a], right[b])
        found[at:at + (1 << 16)] = dots / (norms[0][a, 0] * norms[1][b, 0]) >= threshold
    return i[found], j[found]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of n nodes to the smallest node number that it reaches."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = np.flatnonzero(low != np.arange(n))
    return moved, low[moved]


def _links_of(threshold: float):
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])

    def links(tiles: pa.Table) -> pa.Table:
        width = len(tiles["vector"][0])
        vectors = np.asarray(tiles["vector"].combine_chunks().flatten(), np.float64).reshape(-1, width)
        ids, copies, side = (tiles[c].to_numpy() for c in ("id", "copies", "side"))
        order = np.argsort(ids, kind="stable")
        vectors, ids, copies, side = vectors[order], ids[order], copies[order], side[order]
        if (side == 0).all():  # a tile with itself
            i, j = similar_pairs(vectors, vectors, threshold)
            i, j = i[i < j], j[i < j]
        else:
            first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            i, j = similar_pairs(vectors[first], vectors[second], threshold)
            i, j = first[i], second[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        node, root = _forest(i, j, len(ids))
        counted = np.flatnonzero(links)
        return pa.table([
            np.concatenate([ids[counted], ids[node]]),
            np.concatenate([links[counted].astype(np.int64), np.zeros(len(node), np.int64)]),
            pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(ids[root], pa.int64())])], schema=schema)

    return links


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", *, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """Links and groups of similar vectors that share a label.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (the other rows
    with a cosine of at least ``threshold``) and ``component`` (the smallest id
    reachable by links, its own included).  A vector that is null, empty, zero
    or holds null or non-finite components links with nothing; so does one
    whose label is null, and vectors of different length never link.  Equal
    vectors are compared once.  Ids must be unique integers; rows with a null
    id come back without links.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    groups = saved(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    tiles = groups.groupBy("label", F.size("vector").alias("width")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(tile)).cast("int").alias("tiles"))
    dealt = groups.withColumn("width", F.size("vector")).join(tiles, ["label", "width"]).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    pairs = dealt.select("label", "width", "id", "copies", "vector", "own", other).select(
        "label", "width", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "copies", "vector")
    found = saved(
        pairs.groupBy("label", "width", "low", "high").applyInArrow(_links_of(threshold), "id bigint, links bigint, other bigint"), "similar")

    component = connected_components(found.where("other IS NOT NULL").select("id", "other"))
    linked = (groups.select("id", "copies", "label", "vector")
              .join(found.where("other IS NULL").groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(component, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    matched = rows.withColumn("usable", usable).alias("r").join(
        linked.alias("g"), F.col("usable") & (F.col("r.label") == F.col("g.label")) & (F.col("r.vector") == F.col("g.vector")), "left")
    return matched.select("r.id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "r.id").alias("component"))
