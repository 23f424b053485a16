"""Gold indicators computed per symbol over its trade-date order.

Windows are ``ROWS`` frames over ``partitionBy(symbol).orderBy(trade_date)``:
"7d", "14d" and "30d" count bars, the current one included, and short frames
at the start of a history still give values.  All frames share one
partitioning and ordering, so Spark evaluates them after one shuffle and one
sort.  A symbol's daily history is bounded by the trading calendar, so one
symbol per task cannot skew.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators.clean import calendar_columns

TRADING_DAYS = 252
#: Bars in the longest window; the first one's return needs the bar before it, which makes as many earlier bars.
LONGEST_WINDOW = 30
CONTINUED_SCHEMA = ("symbol string, trade_date date, close double, volume bigint, daily_return double, vol_7d double, vol_30d double, "
                    "avg_vol_7d bigint, avg_vol_30d bigint, rsi_14 double")

DAILY_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume",
    "daily_return", "price_range", "vwap_approx", "year", "month", "processed_at",
]
ROLLING_COLUMNS = [
    "symbol", "trade_date", "close", "daily_return", "vol_7d", "vol_30d",
    "avg_vol_7d", "avg_vol_30d", "rsi_14", "processed_at",
]


def by_symbol(symbol: str = "symbol", order: str = "trade_date") -> Window:
    return Window.partitionBy(symbol).orderBy(order)


def trailing(rows: int, symbol: str = "symbol", order: str = "trade_date") -> Window:
    """The current row and the ``rows - 1`` rows before it."""
    return by_symbol(symbol, order).rowsBetween(1 - rows, 0)


def simple_return(close: Column, prev: Column) -> Column:
    """(close - prev) / prev; NULL without a previous close or when it is 0."""
    return F.when(prev != 0, (close - prev) / prev)


def typical_price(high: Column, low: Column, close: Column, scale: int | None = 4) -> Column:
    tp = (high + low + close) / 3
    return F.round(tp, scale) if scale is not None else tp


def daily_bars(silver: DataFrame, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Silver bars with simple daily return, price range and typical price."""
    prev = F.lag("close").over(by_symbol())
    out = silver.withColumns({
        "daily_return": simple_return(F.col("close"), prev),
        "price_range": F.col("high") - F.col("low"),
        "vwap_approx": typical_price(F.col("high"), F.col("low"), F.col("close")),
    })
    out = calendar_columns(out).withColumn("processed_at", ts_lit(run_ts))
    return out.select(*DAILY_COLUMNS)


def annualised_volatility(ret: Column, rows: int, periods: int = TRADING_DAYS) -> Column:
    """round(sample deviation of returns over ``rows`` bars x sqrt(periods), 6)."""
    return F.round(F.stddev_samp(ret).over(trailing(rows)) * F.lit(math.sqrt(periods)), 6)


def average_volume(volume: Column, rows: int) -> Column:
    """Mean of non-NULL volume over ``rows`` bars, rounded half up to a long."""
    return F.round(F.avg(volume).over(trailing(rows))).cast("bigint")


def gain(ret: Column) -> Column:
    return F.when(ret > 0, ret).otherwise(F.lit(0.0))


def loss(ret: Column) -> Column:
    return F.when(ret < 0, -ret).otherwise(F.lit(0.0))


def rsi(ret: Column, rows: int = 14) -> Column:
    """Relative strength from plain means of gains and losses in returns.

    A NULL return counts as zero gain and zero loss; no losses give 100.
    """
    g = F.avg(gain(ret)).over(trailing(rows))
    lo = F.avg(loss(ret)).over(trailing(rows))
    return F.when(lo == 0, F.lit(100.0)).otherwise(F.round(100 - 100 / (1 + g / lo), 2))


def rolling_metrics(daily: DataFrame, run_ts: _dt.datetime | str | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """7/30-bar volatility and average volume and 14-bar RSI per symbol and day; ``carried`` names columns to keep besides."""
    r = F.col("daily_return")
    out = daily.select(
        "symbol", "trade_date", "close", "daily_return", *carried,
        annualised_volatility(r, 7).alias("vol_7d"),
        annualised_volatility(r, 30).alias("vol_30d"),
        average_volume(F.col("volume"), 7).alias("avg_vol_7d"),
        average_volume(F.col("volume"), 30).alias("avg_vol_30d"),
        rsi(r, 14).alias("rsi_14"),
    )
    return out.withColumn("processed_at", ts_lit(run_ts)).select(*ROLLING_COLUMNS, *carried)


def last_bars(bars: DataFrame, rows: int = LONGEST_WINDOW) -> DataFrame:
    """The last ``rows`` bars of each symbol: all that the metrics of later bars depend on."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    return bars.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= rows).drop("_n")


def continued_metrics(stored: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Metrics of new bars that follow stored ones, as if the whole history were there.

    ``stored`` needs the last bars of each symbol only (see :func:`last_bars`).
    """
    columns = ["symbol", "trade_date", "close", "volume"]
    bars = stored.select(*columns, F.lit(False).alias("is_new")).unionByName(new_bars.select(*columns, F.lit(True).alias("is_new")))
    daily = bars.withColumn("daily_return", simple_return(F.col("close"), F.lag("close").over(by_symbol())))
    names = [field.split()[0] for field in CONTINUED_SCHEMA.split(", ")]
    return rolling_metrics(daily, carried=("volume", "is_new")).where("is_new").select(*names)


def rsi_label(rsi_col: Column, high: float = 70, low: float = 30) -> Column:
    """overbought above ``high``, oversold below ``low``, otherwise (and NULL) neutral."""
    return (
        F.when(rsi_col > high, F.lit("overbought"))
        .when(rsi_col < low, F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def rsi_signal(rolling: DataFrame, high: float = 70, low: float = 30) -> DataFrame:
    return rolling.select("symbol", "trade_date", "rsi_14", rsi_label(F.col("rsi_14"), high, low).alias("signal"))


def vwap(df: DataFrame, keys: list[str], price: Column, volume: str = "volume",
         qualifies: Column | None = None) -> DataFrame:
    """True volume-weighted price per group: sum(p x v) / sum(v) over qualifying rows."""
    ok = F.col(volume).isNotNull() & price.isNotNull()
    if qualifies is not None:
        ok = ok & qualifies
    pv = F.sum(F.when(ok, price * F.col(volume)))
    vv = F.sum(F.when(ok, F.col(volume)))
    return df.groupBy(*keys).agg(F.when(vv != 0, pv / vv).alias("vwap"))


def vwap_bars_monthly(silver: DataFrame) -> DataFrame:
    """Volume-weighted typical price per symbol and calendar month."""
    tp = typical_price(F.col("high"), F.col("low"), F.col("close"), scale=None)
    ok = F.col("volume").isNotNull() & tp.isNotNull()
    pv = F.sum(F.when(ok, tp * F.col("volume")))
    vv = F.sum(F.when(ok, F.col("volume")))
    return (
        calendar_columns(silver)
        .groupBy("symbol", "year", "month")
        .agg(
            F.when(vv != 0, pv / vv).alias("vwap"),
            F.sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close over each symbol's whole history.

    The running peak carries the earliest date it was reached (the minimum of
    ``(-close, trade_date)`` over the history so far), so no join is needed.
    """
    w_run = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.min(F.struct((-F.col("close")).alias("neg"), F.col("trade_date").alias("d"))).over(w_run)
    dd = silver.select("symbol", "trade_date", "close").withColumn("_peak", peak)
    dd = dd.withColumn("drawdown", F.col("close") / (-F.col("_peak.neg")) - 1)
    worst = F.min(F.struct(F.col("drawdown"), F.col("trade_date"), F.col("_peak.d").alias("peak_date")))
    per_symbol = dd.groupBy("symbol").agg(
        worst.alias("w"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("close", "trade_date").alias("last_close"),
    )
    return per_symbol.select(
        "symbol",
        F.col("w.drawdown").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.trade_date").alias("trough_date"),
        "days", "last_close",
    )


def value_at_risk(daily: DataFrame, level: float = 0.95, min_returns: int = 20,
                  accuracy: int = 10000) -> DataFrame:
    """One-day historical value at risk per symbol from its daily returns.

    ``percentile_approx`` keeps a bounded quantile sketch per symbol, merged
    map-side, so a symbol with a very long history never gathers its returns
    in one place.  The estimate is one of the symbol's returns.
    """
    q = 1 - level
    r = daily.where(F.col("daily_return").isNotNull())
    agg = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("returns"),
        F.percentile_approx("daily_return", q, accuracy).alias("v"),
    )
    return agg.where(F.col("returns") >= min_returns).select("symbol", "returns", (-F.col("v")).alias("var_95"))
