"""Gold portfolio and cross-symbol analytics jobs over a folder of input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark.operators import calendar, correlation, portfolio, risk
from tidemark.plans import audits, bars, companies
from tidemark.sources.tables import saved

AS_OF = "2026-03-02"


def gold_portfolio_analytics(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Each symbol-day with rolling risk columns and the company's current attributes."""
    daily = bars.gold_daily_ohlcv(spark, root, run_ts)
    current = companies.company_dim_current(spark, root, run_ts)
    return portfolio.portfolio(daily, current, run_ts)


def sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's share of total market cap per trading day."""
    return portfolio.sector_exposure(gold_portfolio_analytics(spark, root))


def sector_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sector analytics on each symbol's latest day."""
    return portfolio.sector_latest_summary(gold_portfolio_analytics(spark, root))


def symbol_latest_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Watch-list view: latest close, return, risk, RSI signal and sector per listed symbol."""
    return portfolio.symbol_latest_snapshot(gold_portfolio_analytics(spark, root), bars.universe(spark, root), as_of)


def top_movers_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k largest gainers and losers per trading day."""
    return portfolio.top_movers(bars.gold_daily_ohlcv(spark, root), k)


def return_correlation(spark: SparkSession, root: str, min_overlap: int = 60, block_size: int = 512) -> DataFrame:
    """Return correlation for every pair of watch-list symbols over shared dates.

    The number of symbol blocks comes from the size of the watch list (a
    small table), so the return pipeline runs once.
    """
    daily = bars.gold_daily_ohlcv(spark, root)
    listed = bars.universe(spark, root).select("symbol").distinct()
    blocks = max(1, math.ceil(listed.count() / block_size))
    returns = daily.join(listed, "symbol", "left_semi").select("symbol", "trade_date", "daily_return")
    return correlation.return_correlation(returns, min_overlap, blocks=blocks)


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing from each symbol's Silver history."""
    return calendar.bar_gaps(bars.silver_ohlcv_build(spark, root))


def universe_lookback(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """Silver bars of listed symbols over the lookback window before the run date."""
    listed = portfolio.listed_on(bars.universe(spark, root), as_of)
    out = calendar.lookback(bars.silver_ohlcv_build(spark, root), listed, as_of, days)
    return out.select("symbol", "trade_date", "open", "high", "low", "close", "volume")


def stale_symbols(spark: SparkSession, root: str, as_of: str = AS_OF, max_lag: int = 3) -> DataFrame:
    """Freshness per listed symbol: latest bar date, lag and PASS / FAIL."""
    listed = portfolio.listed_on(bars.universe(spark, root), as_of)
    return calendar.freshness_by_symbol(bars.silver_ohlcv_build(spark, root), listed, as_of, max_lag)


def rolling_beta(spark: SparkSession, root: str, benchmark: str = "XQIDX", rows: int = 60) -> DataFrame:
    """60-bar beta and correlation of each symbol's daily returns against the index-like benchmark."""
    return portfolio.rolling_beta(bars.gold_daily_ohlcv(spark, root), benchmark, rows)


def sector_rotation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each sector's mean share of market cap."""
    return portfolio.sector_rotation(sector_exposure(spark, root))


def ingest_repair_plan(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """The date ranges to download again so that each listed symbol's last year of bars is complete."""
    landed = audits.objects(spark, root).select(F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date"))
    silver = saved(bars.silver_ohlcv_build(spark, root).select("symbol", "trade_date"), "silver-keys")
    return calendar.repair_ranges(silver, portfolio.listed_on(bars.universe(spark, root), as_of), landed, as_of, days)


def portfolio_risk_contributions(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 252) -> DataFrame:
    """Volatility of the watch list held by market cap, and each symbol's share of that risk."""
    daily = saved(bars.gold_daily_ohlcv(spark, root).select("symbol", "trade_date", "daily_return"), "daily-returns")
    dates, returns = risk.latest_returns(daily, as_of, days)
    listed = portfolio.listed_on(bars.universe(spark, root), as_of)
    caps = companies.company_dim_current(spark, root).select("symbol", "market_cap").join(listed, "symbol", "left_semi")
    return risk.risk_contributions(saved(dates, "risk-dates"), returns, saved(caps, "market-caps"))


def volatility_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility over the next trading month, forecast at every month end, beside what came."""
    months = risk.month_end_volatility(bars.gold_daily_ohlcv(spark, root))
    return risk.volatility_forecasts(saved(months, "month-end-volatility"))
