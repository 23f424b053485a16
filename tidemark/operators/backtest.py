"""Trades that a signal would have made on the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.indicators import by_symbol


def signal_trades(signals: DataFrame, warm_up: int = 14) -> DataFrame:
    """One row per trade: bought when 'oversold', sold at the next 'overbought'.

    ``signals`` has ``symbol``, ``trade_date``, ``close`` and ``signal``; each
    symbol's first ``warm_up`` rows are left out.  A trade is open from the
    first oversold row after an overbought one (or after the start) to the
    next overbought row, so the last signal before a row tells whether it lies
    in a trade.  A trade that no row ends is valued at the symbol's last row.
    """
    rows = signals.withColumn("_n", F.row_number().over(by_symbol())).where(F.col("_n") > warm_up)
    event = F.when(F.col("signal") != "neutral", F.col("signal"))
    before = F.last(event, ignorenulls=True).over(by_symbol().rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_held", F.coalesce(before == "oversold", F.lit(False)))
    rows = rows.withColumn("_entry", ~F.col("_held") & (F.col("signal") == "oversold"))
    rows = rows.withColumn("_trade", F.count_if("_entry").over(by_symbol().rowsBetween(Window.unboundedPreceding, 0)))
    trades = rows.where(F.col("_held") | F.col("_entry")).groupBy("symbol", "_trade").agg(
        F.min("trade_date").alias("entry_date"), F.min_by("close", "trade_date").alias("entry_close"),
        F.max("trade_date").alias("exit_date"), F.max_by("close", "trade_date").alias("exit_close"),
        (F.count(F.lit(1)) - 1).alias("bars_held"), F.min("close").alias("_low"),
        (F.max_by("signal", "trade_date") != "overbought").alias("is_open"),
    )
    return trades.select(
        "symbol", "entry_date", "entry_close", "exit_date", "exit_close", "bars_held",
        (F.col("exit_close") / F.col("entry_close") - 1).alias("trade_return"),
        (F.col("_low") / F.col("entry_close") - 1).alias("worst_return"), "is_open",
    )
