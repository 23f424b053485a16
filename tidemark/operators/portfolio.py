"""Portfolio and cross-symbol analytics on the Gold tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, ts_lit
from tidemark.operators import indicators

PORTFOLIO_COLUMNS = [
    "symbol", "trade_date", "sector", "industry", "close", "daily_return", "volume",
    "vol_30d", "rsi_14", "avg_vol_30d", "market_cap", "processed_at",
]


def portfolio(daily: DataFrame, current_dim: DataFrame, run_ts: _dt.datetime | str | None = None,
              rolling: DataFrame | None = None) -> DataFrame:
    """Each symbol-day bar with its 30-bar volatility, RSI, average volume and today's company.

    When ``rolling`` is not given, the three rolling columns are computed in
    place over ``daily`` (same window as the rolling table), so no join of
    the two Gold tables is needed.  The company side has one row per
    symbol; Spark broadcasts it when its measured size allows and falls back
    to a sort-merge join otherwise.
    """
    if rolling is None:
        r = F.col("daily_return")
        bars = daily.select(
            "symbol", "trade_date", "close", "daily_return", "volume",
            indicators.annualised_volatility(r, 30).alias("vol_30d"),
            indicators.rsi(r, 14).alias("rsi_14"),
            indicators.average_volume(F.col("volume"), 30).alias("avg_vol_30d"),
        )
    else:
        bars = daily.select("symbol", "trade_date", "close", "daily_return", "volume").join(
            rolling.select("symbol", "trade_date", "vol_30d", "rsi_14", "avg_vol_30d"),
            ["symbol", "trade_date"], "left",
        )
    company = current_dim.select("symbol", "sector", "industry", "market_cap")
    out = bars.join(company, "symbol", "left").withColumn("processed_at", ts_lit(run_ts))
    return out.select(*PORTFOLIO_COLUMNS)


def sector_exposure(pf: DataFrame) -> DataFrame:
    """Each sector's share of the day's total market cap (NULL sector is a group)."""
    g = pf.groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("market_cap").alias("sector_cap")
    )
    day_cap = F.sum("sector_cap").over(Window.partitionBy("trade_date"))
    share = F.when(F.col("sector_cap").isNotNull() & (day_cap != 0), F.col("sector_cap") / day_cap)
    return g.select("trade_date", "sector", "symbols", "sector_cap", share.alias("share"))


def latest_per_symbol(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Each symbol's row with its latest date."""
    w = Window.partitionBy("symbol").orderBy(F.col(date_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def sector_latest_summary(pf: DataFrame, high: float = 70, low: float = 30) -> DataFrame:
    """Sector analytics on each symbol's latest day."""
    latest = latest_per_symbol(pf)
    return latest.groupBy("sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("market_cap").alias("total_market_cap"),
        F.avg("rsi_14").alias("mean_rsi_14"),
        F.avg("vol_30d").alias("mean_vol_30d"),
        F.count_if(F.col("rsi_14") > high).alias("overbought"),
        F.count_if(F.col("rsi_14") < low).alias("oversold"),
    )


def listed_on(universe: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Watch-list symbols listed on ``as_of``: added on or before it and not yet removed."""
    d = date_lit(as_of)
    return universe.where(
        (F.col("added_on") <= d) & (F.col("removed_on").isNull() | (F.col("removed_on") > d))
    ).select("symbol")


def symbol_latest_snapshot(pf: DataFrame, universe: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Each listed symbol's latest bar before ``as_of`` with its signal and sector."""
    d = date_lit(as_of)
    listed = listed_on(universe, as_of)
    before = pf.where(F.col("trade_date") < d).join(listed, "symbol", "left_semi")
    latest = latest_per_symbol(before)
    return latest.select(
        "symbol", "trade_date", "close", "daily_return", "vol_30d", "rsi_14",
        indicators.rsi_label(F.col("rsi_14")).alias("signal"),
        "sector",
        F.datediff(d, F.col("trade_date")).alias("lag_days"),
    )


def top_movers(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k largest gainers and losers by daily return per trading day.

    Each side is a top-k per day, planned as a window group limit that keeps
    only k rows per day before the full sort.
    """
    r = daily.where(F.col("daily_return").isNotNull()).select("trade_date", "symbol", "daily_return", "close")
    sides = []
    for side, order in (("gainer", F.col("daily_return").desc()), ("loser", F.col("daily_return").asc())):
        w = Window.partitionBy("trade_date").orderBy(order, F.col("symbol").asc())
        sides.append(
            r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn("side", F.lit(side))
        )
    out = sides[0].unionByName(sides[1])
    return out.select("trade_date", "side", "rank", "symbol", "daily_return", "close")


def rolling_beta(daily: DataFrame, benchmark: str = "XQIDX", rows: int = 60) -> DataFrame:
    """Beta and correlation of each symbol's daily returns against a benchmark symbol.

    Over each symbol's trailing ``rows`` bars, only dates on which both the
    symbol and the benchmark have a return count: beta = covariance /
    benchmark variance, both sample statistics; NULL with fewer than two
    such dates or a constant benchmark.  The benchmark series has one row per
    trading day, so joining it by date never grows with the number of
    symbols (adaptive execution broadcasts it once measured small).
    """
    idx = daily.where(F.col("symbol") == F.lit(benchmark)).select(
        "trade_date", F.col("daily_return").alias("_rm")
    )
    j = daily.select("symbol", "trade_date", F.col("daily_return").alias("_r")).join(idx, "trade_date", "left")
    both = F.col("_r").isNotNull() & F.col("_rm").isNotNull()
    x, m = F.when(both, F.col("_r")), F.when(both, F.col("_rm"))
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - rows, 0)
    cov = F.covar_samp(x, m).over(w)
    var_m = F.var_samp(m).over(w)
    var_x = F.var_samp(x).over(w)
    pairs = F.count(m).over(w)
    beta = F.when((pairs >= 2) & (var_m > 0), cov / var_m)
    corr = F.when((pairs >= 2) & (var_m > 0) & (var_x > 0), cov / F.sqrt(var_m * var_x))
    return j.select("symbol", "trade_date", pairs.alias("pairs"), beta.alias("beta"), corr.alias("corr"))


def sector_rotation(exposure: DataFrame) -> DataFrame:
    """Each sector's mean daily market-cap share per month and its change from the previous month.

    ``exposure`` is the output of :func:`sector_exposure`.  Days on which a
    sector has no share (no market cap) do not count toward its mean; the
    previous month is the sector's previous month with a mean, so a sector
    that vanishes for a month is compared with its last month present.
    """
    monthly = exposure.groupBy(
        F.year("trade_date").alias("year"), F.month("trade_date").alias("month"), "sector"
    ).agg(F.avg("share").alias("mean_share"), F.count("share").alias("days"))
    monthly = monthly.where(F.col("mean_share").isNotNull())
    w = Window.partitionBy("sector").orderBy("year", "month")
    prev = F.lag("mean_share").over(w)
    return monthly.select(
        "year", "month", "sector", "days", "mean_share", prev.alias("prev_mean_share"),
        (F.col("mean_share") - prev).alias("share_change"),
    )
