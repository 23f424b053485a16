"""Dividends and splits from raw bar bodies, and histories adjusted for them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.clean import BAR_KEY, latest_valid_copy
from tidemark.operators.indicators import by_symbol, simple_return

# Cash per share, and new shares per old one.
ACTION_FIELDS = ("dividends", "stock_splits")


def latest_usable(field: str) -> Column:
    """Aggregate: the latest-ingested finite value >= 0 of ``field``; other values say nothing.

    A later 0 so withdraws an action, while a later NULL leaves it.
    """
    v = F.col(field)
    return F.max(F.when((v >= 0) & (v < math.inf), F.struct("ingested_at", "path", v.alias("v"))))["v"]


def _action_columns() -> dict[str, Column]:
    dividend, split = latest_usable("dividends"), latest_usable("stock_splits")
    return {
        "dividend": F.when(dividend > 0, dividend),
        "split_ratio": F.when((split > 0) & (split != 1), split),
    }


def corporate_actions(typed: DataFrame) -> DataFrame:
    """One row per symbol and date with a dividend or a split.

    ``typed`` holds typed raw bars with :data:`ACTION_FIELDS`.  Prices don't
    matter, so a bar too bad for Silver still reports its action.
    """
    keyed = typed.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    found = keyed.groupBy(*BAR_KEY).agg(*[c.alias(n) for n, c in _action_columns().items()])
    return found.where(F.col("dividend").isNotNull() | F.col("split_ratio").isNotNull())


def adjusted_history(typed: DataFrame) -> DataFrame:
    """As-traded bars with the prices and volumes they would have had under all later actions.

    Bars and actions come from one aggregate of the raw copies.  An action on a
    date scales every earlier bar of its symbol: a split divides prices and
    multiplies volume by its ratio; a dividend takes its share of the last
    close before it off prices, unless it is at least that close.
    """
    keyed = typed.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    days = keyed.groupBy(*BAR_KEY).agg(latest_valid_copy().alias("bar"), *[c.alias(n) for n, c in _action_columns().items()])
    last_close = F.last("bar.close", ignorenulls=True).over(by_symbol().rowsBetween(Window.unboundedPreceding, -1))
    later = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    split = F.coalesce("split_ratio", F.lit(1.0))
    scaled = days.withColumn("_before", last_close).withColumns({
        "_split": split,
        "_price": F.when(F.col("dividend") < F.col("_before"), 1 - F.col("dividend") / F.col("_before")).otherwise(F.lit(1.0)) / split,
    }).withColumns({
        "_splits": F.coalesce(F.product("_split").over(later), F.lit(1.0)),
        "_prices": F.coalesce(F.product("_price").over(later), F.lit(1.0)),
    })
    bars = scaled.where(F.col("bar").isNotNull()).select(
        *BAR_KEY,
        *[(F.col(f"bar.{c}") * F.col("_prices")).alias(c) for c in ("open", "high", "low", "close")],
        (F.col("bar.volume") * F.col("_splits")).alias("volume"),
        F.col("bar.close").alias("traded_close"),
    )
    return bars.withColumn("daily_return", simple_return(F.col("close"), F.lag("close").over(by_symbol())))
