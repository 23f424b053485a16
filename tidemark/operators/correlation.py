"""Pairwise return correlation as a blocked matrix product.

For symbols a and b, Pearson correlation over the dates both have a return
needs six sums over the shared dates: n, sum x, sum y, sum x^2, sum y^2 and
sum xy.  With dates as rows and symbols as columns, a mask matrix M (1 where
a return exists) and a value matrix X (0 where it does not), all six are
matrix products: M'M, X'M, M'X, (X*X)'M, M'(X*X) and X'X.

The returns of a symbol travel as one row.  Symbols are hashed into blocks, and
every pair of blocks (i <= j) is one Spark group that receives the rows of both
and multiplies the two dense blocks with numpy, a slice of dates after the
other.  A pair of symbols thus leaves its group with its final sums: nothing
per pair is shuffled or added up afterwards, however long the history.
Each symbol is routed to one group per block, so shuffle volume grows with the
number of blocks; larger blocks trade task memory for less shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
OUT_SCHEMA = "symbol_a string, symbol_b string, " + ", ".join(f"{c} double" for c in SUMS)


def _pair_sums(min_overlap: int, dates_at_once: int = 1024):
    """A function giving the six sums of every symbol pair of two blocks that shares enough dates."""

    def sums_of(group: pa.Table) -> pa.Table:
        returns = group["returns"].combine_chunks()
        day, r = (returns.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        lengths = returns.value_lengths().to_numpy()
        symbol = np.repeat(np.arange(len(group)), lengths)
        # A shift per symbol leaves every correlation unchanged and keeps the sums exact.
        r = r - (np.bincount(symbol, r, len(group)) / lengths)[symbol]
        dates, date = np.unique(day, return_inverse=True)
        block, bi, bj = (group[c].to_numpy() for c in ("block", "bi", "bj"))
        in_a, in_b = block == bi, block == bj
        sums = np.zeros((len(SUMS), in_a.sum(), in_b.sum()))
        for start in range(0, len(dates), dates_at_once):
            now = (date >= start) & (date < start + dates_at_once)
            wide = np.full((min(dates_at_once, len(dates) - start), len(group)), np.nan)
            wide[date[now] - start, symbol[now]] = r[now]
            known, wide = (~np.isnan(wide)).astype(float), np.nan_to_num(wide)
            ma, mb, xa, xb = known[:, in_a], known[:, in_b], wide[:, in_a], wide[:, in_b]
            for total, part in zip(sums, ((ma, mb), (xa, mb), (ma, xb), (xa * xa, mb), (ma, xb * xb), (xa, xb))):
                total += part[0].T @ part[1]
        names = np.asarray(group["symbol"].to_pylist(), dtype=object)
        a, b = names[in_a], names[in_b]
        ia, ib = np.nonzero((sums[0] >= max(min_overlap, 1)) & ((a[:, None] < b) if bi[0] == bj[0] else True))
        return pa.table({"symbol_a": pa.array(a[ia], pa.string()), "symbol_b": pa.array(b[ib], pa.string())}
                        | {name: total[ia, ib] for name, total in zip(SUMS, sums)})

    return sums_of


def return_correlation(returns: DataFrame, min_overlap: int = 60, blocks: int | None = None,
                       block_size: int = 512) -> DataFrame:
    """Correlation of daily returns for every symbol pair with enough shared dates.

    ``returns`` has ``symbol``, ``trade_date`` and ``daily_return``; NULL
    returns are ignored.  ``blocks`` defaults to the number of distinct
    symbols divided by ``block_size`` (one small aggregate is run to count
    them).
    """
    ship_package(returns.sparkSession)
    known = returns.where(F.col("daily_return").isNotNull() & F.col("trade_date").isNotNull() & F.col("symbol").isNotNull())
    r = known.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), F.col("daily_return").alias("r"))).alias("returns"))
    if blocks is None:
        n_symbols = returns.select(F.approx_count_distinct("symbol")).first()[0] or 0
        blocks = max(1, math.ceil(n_symbols / block_size))
    b = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    routed = r.withColumn("block", b).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    routed = routed.withColumns({
        "bi": F.least("block", "other"), "bj": F.greatest("block", "other"),
    }).drop("other")
    parts = routed.groupBy("bi", "bj").applyInArrow(_pair_sums(min_overlap), OUT_SCHEMA)
    low, high = F.least("symbol_a", "symbol_b"), F.greatest("symbol_a", "symbol_b")
    swapped = F.col("symbol_a") > F.col("symbol_b")
    x, y, xx, yy = [F.when(swapped, F.col(o)).otherwise(F.col(c)) for c, o in (("sx", "sy"), ("sy", "sx"), ("sxx", "syy"), ("syy", "sxx"))]
    totals = parts.select(
        low.alias("symbol_a"), high.alias("symbol_b"), "n", x.alias("sx"), y.alias("sy"), xx.alias("sxx"), yy.alias("syy"), "sxy",
    )
    n = F.col("n")
    vx, vy = n * F.col("sxx") - F.col("sx") * F.col("sx"), n * F.col("syy") - F.col("sy") * F.col("sy")
    varies = (vx > 1e-12 * n * F.col("sxx")) & (vy > 1e-12 * n * F.col("syy"))
    corr = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / F.sqrt(vx * vy)
    return totals.select(
        "symbol_a", "symbol_b", n.cast("bigint").alias("overlap"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
    )
