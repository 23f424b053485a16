"""Daily bar jobs over a folder of input tables.

Each job takes the Spark session and the folder holding the tables
(``bar_files``, ``universe``, ``company_profiles``, ...), plus its
parameters, and returns a DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark.operators import adjust, backtest, clean, indicators
from tidemark.session import use_utc
from tidemark.sources import bar_files as bf
from tidemark.sources.tables import read_table, table_path


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return bf.read_bar_table(spark, f"{root.rstrip('/')}/bar_files.parquet")


def parsed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar objects with typed raw columns and path keys."""
    return bf.with_path_keys(bf.parse_bar_bodies(raw_bars(spark, root)))


def bar_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar object as typed raw columns, flagged when unparsable."""
    return bf.bar_file_scan(raw_bars(spark, root))


def silver_ohlcv_build(spark: SparkSession, root: str, run_ts: _dt.datetime | str | None = RUN_TS) -> DataFrame:
    """Cleaned Silver bars: typed, validated, latest valid copy per symbol and day."""
    return clean.silver_bars(parsed_bars(spark, root), run_ts)


def gold_daily_ohlcv(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Silver bars with daily return, price range and typical price."""
    return indicators.daily_bars(silver_ohlcv_build(spark, root, run_ts), run_ts)


def gold_rolling_metrics(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Rolling volatility, average volume and RSI per symbol and day."""
    return indicators.rolling_metrics(gold_daily_ohlcv(spark, root, run_ts), run_ts)


def rsi_signal(spark: SparkSession, root: str, high: float = 70, low: float = 30) -> DataFrame:
    """Overbought / oversold / neutral label per symbol-day from the 14-bar RSI."""
    return indicators.rsi_signal(gold_rolling_metrics(spark, root), high, low)


def vwap_bars_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted typical price per symbol and month."""
    return indicators.vwap_bars_monthly(silver_ohlcv_build(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall in close per symbol."""
    return indicators.max_drawdown(silver_ohlcv_build(spark, root))


def return_var_approx(spark: SparkSession, root: str, level: float = 0.95) -> DataFrame:
    """Approximate one-day historical value at risk per symbol."""
    return indicators.value_at_risk(gold_daily_ohlcv(spark, root), level)


def dq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw bar with its failure reasons and a validity flag."""
    return clean.quarantine(parsed_bars(spark, root))


def rsi_signal_backtest(spark: SparkSession, root: str, high: float = 70, low: float = 30) -> DataFrame:
    """Every trade of buying oversold and selling overbought, with its return."""
    rolling = gold_rolling_metrics(spark, root)
    label = indicators.rsi_label(F.col("rsi_14"), high, low)
    return backtest.signal_trades(rolling.select("symbol", "trade_date", "close", label.alias("signal")))


def _with_actions(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Typed raw bars of the named tables, with their dividends and splits."""
    use_utc(spark)
    raw = reduce(DataFrame.unionByName, [bf.read_bar_table(spark, table_path(root, n)) for n in names])
    return clean.type_bars(bf.parse_bar_bodies(raw, more_numbers=adjust.ACTION_FIELDS))


def bar_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividends and splits per symbol and date, from adjusted and as-traded bars alike."""
    return adjust.corporate_actions(_with_actions(spark, root, "bar_files", "unadjusted_bar_files"))


def adjusted_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """As-traded bars adjusted for the splits and dividends after them."""
    return adjust.adjusted_history(_with_actions(spark, root, "unadjusted_bar_files"))


def universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universe")
