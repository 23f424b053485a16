"""Risk of the watch list as a portfolio, and forecasts of each symbol's volatility."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.operators.indicators import TRADING_DAYS, by_symbol

YEARLY = math.sqrt(TRADING_DAYS)
#: The least forecast, for symbols whose price hardly ever moved.
LEAST_VOLATILITY = 1e-4


def latest_returns(daily: DataFrame, as_of: _dt.date | str, days: int) -> tuple[DataFrame, DataFrame]:
    """The latest ``days`` trading dates before ``as_of``, and the returns on them."""
    before = daily.where(F.col("trade_date") < date_lit(as_of))
    dates = before.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(days)
    returns = before.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    return dates, returns.join(dates, "trade_date", "left_semi")


def risk_contributions(dates: DataFrame, returns: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Volatility of the cap-weighted portfolio and the share of its risk that each symbol brings.

    Members are the symbols that have both a positive ``market_cap`` and a
    return; a date without a return counts as a return of 0.  Missing dates
    are never filled in: since the portfolio's deviations add up to 0 over all
    dates, a symbol's covariance needs only the dates it has.  ``dates`` and
    ``returns`` are read several times, so pass stored tables.
    """
    n = F.col("n_dates")
    caps = market_caps.where(F.col("market_cap") > 0).select("symbol", "market_cap")
    total_dates = dates.agg(F.count(F.lit(1)).alias("n_dates"))
    means = returns.groupBy("symbol").agg(F.sum("daily_return").alias("total")).join(caps, "symbol").crossJoin(total_dates)
    cap_sum = means.agg(F.sum(F.col("market_cap").cast("double")).alias("cap_sum"))
    members = means.crossJoin(cap_sum).select(
        "symbol", "market_cap", "n_dates", (F.col("total") / n).alias("mean"), (F.col("market_cap") / F.col("cap_sum")).alias("weight"))

    held = returns.join(members, "symbol")
    by_date = held.groupBy("trade_date").agg(F.sum(F.col("weight") * F.col("daily_return")).alias("portfolio"))
    by_date = dates.join(by_date, "trade_date", "left").select("trade_date", F.coalesce("portfolio", F.lit(0.0)).alias("portfolio"))
    spread = by_date.agg(F.avg("portfolio").alias("portfolio_mean"), F.var_samp("portfolio").alias("variance"))

    own = F.col("daily_return") - F.col("mean")
    per_symbol = held.join(by_date, "trade_date").crossJoin(spread).groupBy("symbol", "market_cap", "weight", "n_dates", "mean", "variance").agg(
        F.sum(own * own).alias("squares"), F.count(F.lit(1)).alias("present"),
        F.sum(F.col("daily_return") * (F.col("portfolio") - F.col("portfolio_mean"))).alias("products"))
    squares = F.col("squares") + (n - F.col("present")) * F.col("mean") * F.col("mean")
    degrees = F.when(n > 1, n - 1)
    return per_symbol.select(
        "symbol", "market_cap", "weight", (F.sqrt(squares / degrees) * YEARLY).alias("volatility"),
        F.when(F.col("variance") > 0, F.col("weight") * F.col("products") / degrees / F.col("variance")).alias("risk_share"),
        (F.sqrt("variance") * YEARLY).alias("portfolio_volatility"))


def _volatility(first: int, last: int) -> Column:
    return F.stddev_samp("daily_return").over(by_symbol().rowsBetween(first, last)) * YEARLY


def month_end_volatility(daily: DataFrame, recent: int = 30, ahead: int = 21) -> DataFrame:
    """Per symbol and month: volatility of its latest returns, of all so far and of the next ``ahead``.

    ``known_month`` is the month in which the last of those next returns came in.
    """
    order, month = by_symbol(), F.trunc("trade_date", "month")
    returns = daily.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    last_known = F.lead("trade_date", ahead).over(order)
    rows = returns.select(
        "symbol", "trade_date", month.alias("month"), F.trunc(F.lead("trade_date").over(order), "month").alias("next_month"),
        F.row_number().over(order).alias("returns"), _volatility(1 - recent, 0).alias("baseline"),
        _volatility(Window.unboundedPreceding, 0).alias("long_run"),
        F.when(last_known.isNotNull(), _volatility(1, ahead)).alias("realised"), F.trunc(last_known, "month").alias("known_month"))
    ends = rows.where(F.col("next_month").isNull() | (F.col("next_month") > F.col("month")))
    return ends.drop("next_month").withColumn("enough", F.col("returns") >= recent)


def volatility_forecasts(months: DataFrame) -> DataFrame:
    """Forecasts between each symbol's recent and its long-run volatility.

    How far to go from the one towards the other is learned anew each month, by
    least squares over all earlier forecasts whose outcome was known by then;
    before there is any, the long run counts alone.  ``months`` comes from
    :func:`month_end_volatility` and is read several times, so pass a stored table.
    """
    towards = F.col("long_run") - F.col("baseline")
    known = months.where(F.col("enough") & F.col("realised").isNotNull()).groupBy(F.col("known_month").alias("month")).agg(
        F.sum(towards * (F.col("realised") - F.col("baseline"))).alias("products"), F.sum(towards * towards).alias("squares"))
    so_far = Window.orderBy("month")  # one row per month
    ends = months.groupBy("month").agg(F.max("trade_date").alias("month_end")).join(known, "month", "left")
    products, squares = F.sum("products").over(so_far), F.sum("squares").over(so_far)
    learned = ends.select("month", "month_end", F.coalesce(
        F.when(squares > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), products / squares))), F.lit(1.0)).alias("step"))
    forecast = F.greatest(F.col("baseline") + F.col("step") * towards, F.lit(LEAST_VOLATILITY))
    return months.where("enough").join(learned, "month").select("symbol", "month_end", forecast.alias("forecast"), "baseline", "realised")
