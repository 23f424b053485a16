"""Approximate jobs against exact answers, within the error each one promises."""

import math

import pandas as pd

from tests.conftest import data_dir
from tidemark.plans import bars, ticks


def _rank_ok(values: list, estimate: float, q: float, tol_share: float) -> bool:
    """The estimate is a value whose rank span (1-based, ties spanning) comes within tol of q * n."""
    s = sorted(values)
    n = len(s)
    tol = max(1.0, tol_share * n)
    if estimate not in s:
        return False
    lo = s.index(estimate) + 1
    hi = n - s[::-1].index(estimate)
    target = q * n
    return lo - tol <= target <= hi + tol


def test_trade_size_quantiles(spark):
    root = data_dir("sf0.01")
    got = ticks.trade_size_quantiles_approx(spark, root).toPandas()
    clean = ticks.clean(spark, root).where("volume IS NOT NULL").selectExpr(
        "symbol", "to_date(event_timestamp) AS date", "volume").toPandas()
    groups = {k: g["volume"].tolist() for k, g in clean.groupby(["symbol", "date"])}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        vals = groups[(r["symbol"], r["date"])]
        assert r["trades"] == len(vals)
        assert _rank_ok(vals, r["p50_volume"], 0.5, 0.01)
        assert _rank_ok(vals, r["p99_volume"], 0.99, 0.01)


def test_value_at_risk(spark):
    root = data_dir("sf0.01")
    got = bars.return_var_approx(spark, root).toPandas()
    daily = bars.gold_daily_ohlcv(spark, root).select("symbol", "daily_return").toPandas().dropna()
    groups = {k: g["daily_return"].tolist() for k, g in daily.groupby("symbol") if len(g) >= 20}
    assert set(got["symbol"]) == set(groups)
    for _, r in got.iterrows():
        vals = groups[r["symbol"]]
        assert r["returns"] == len(vals)
        assert _rank_ok(vals, -r["var_95"], 0.05, 0.005)


def test_distinct_symbols_per_hour(spark):
    root = data_dir("sf0.01")
    got = ticks.distinct_symbols_hourly_approx(spark, root).toPandas()
    raw = ticks.raw_ticks(spark, root).selectExpr("symbol", "date_trunc('hour', event_timestamp) AS h").toPandas()
    exact = raw.groupby("h").agg(n=("symbol", "nunique"), rows=("symbol", "size"))
    merged = got.merge(exact, left_on="hour_start", right_index=True)
    assert len(merged) == len(exact)
    assert (merged["ticks"] == merged["rows"]).all()
    err = (merged["approx_symbols"] - merged["n"]).abs() / merged["n"]
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95
