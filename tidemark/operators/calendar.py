"""Calendar-based checks on daily bars: missing trading days, lookback windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Trading days missing from each symbol between its first and last bar.

    The market calendar (one entry per trading day) is gathered once into a
    sorted array, evaluated as a scalar subquery.  Each symbol's traded days
    are gathered into a set, bounded by the calendar's length, and the
    calendar days strictly between its first and last bar that are not in
    the set are the missing ones.  Work per symbol is linear in the calendar
    span; no range join of symbols against the calendar is needed.
    """
    keys = bars.select("symbol", "trade_date")
    cal = keys.agg(F.sort_array(F.collect_set("trade_date"))).scalar()
    per_symbol = keys.groupBy("symbol").agg(
        F.collect_set("trade_date").alias("_days"),
        F.min("trade_date").alias("_first"),
        F.max("trade_date").alias("_last"),
    ).withColumn("_cal", cal)
    lo = F.array_position("_cal", F.col("_first")).cast("int")
    hi = F.array_position("_cal", F.col("_last")).cast("int")
    between = F.slice("_cal", lo + 1, F.greatest(hi - lo - 1, F.lit(0)))
    missing = per_symbol.select("symbol", F.explode(F.array_except(between, "_days")).alias("missing_date"))
    return missing


def lookback(bars: DataFrame, listed: DataFrame, as_of: _dt.date | str, days: int = 365) -> DataFrame:
    """Bars of listed symbols with ``as_of - days <= trade_date < as_of``."""
    d = date_lit(as_of)
    window = (F.col("trade_date") >= F.date_sub(d, days)) & (F.col("trade_date") < d)
    return bars.where(window).join(listed, "symbol", "left_semi")


def freshness_by_symbol(bars: DataFrame, listed: DataFrame, as_of: _dt.date | str, max_lag: int = 3) -> DataFrame:
    """Latest bar date per listed symbol, its lag from ``as_of`` and PASS / FAIL."""
    d = date_lit(as_of)
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_trade_date"))
    out = listed.join(last, "symbol", "left").withColumn("lag_days", F.datediff(d, F.col("last_trade_date")))
    status = F.when(F.col("lag_days") <= max_lag, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return out.select("symbol", "last_trade_date", "lag_days", status.alias("status"))


def missing_from_schedule(landed: DataFrame, listings: DataFrame, slots: DataFrame, slot: str) -> tuple[DataFrame, DataFrame]:
    """Listed symbols that landed nothing in a scheduled slot (load, snapshot).

    ``landed`` has ``(slot, symbol)`` rows, ``listings`` one row per symbol
    with ``added_on`` / ``removed_on``, and ``slots`` the slot values.  The
    slots are few (one per day at most), so they are gathered into one
    sorted array, evaluated once as a scalar subquery.  Each listing becomes
    the range of slots it covers; each symbol's landed slots are gathered
    into a set (bounded by the number of slots), and the listed slots not in
    the set are the missing ones.  No symbol is paired with every slot by a
    join.

    Returns ``(missing, expected_landed)``: missing ``(slot, symbol)`` pairs,
    and the landed ``(slot, symbol)`` pairs that were expected.
    """
    cal = slots.agg(F.sort_array(F.collect_set(slot))).scalar()
    per_symbol = landed.groupBy("symbol").agg(F.collect_set(slot).alias("_landed"))
    listed = listings.withColumn("_cal", cal).select(
        "symbol", "_cal",
        F.filter("_cal", lambda d: (d >= F.col("added_on")) & (F.col("removed_on").isNull() | (d < F.col("removed_on")))).alias("_expected"),
    )
    j = listed.join(per_symbol, "symbol", "left").select(
        "symbol", "_expected",
        F.coalesce("_landed", F.filter("_expected", lambda d: F.lit(False))).alias("_landed"),
    )
    missing = j.select(F.explode(F.array_except("_expected", "_landed")).alias(slot), "symbol")
    expected_landed = j.select(F.explode(F.array_intersect("_expected", "_landed")).alias(slot), "symbol")
    return missing, expected_landed


def repair_ranges(bars: DataFrame, listed: DataFrame, landed: DataFrame, as_of: _dt.date | str, days: int = 365) -> DataFrame:
    """Unbroken runs of trading days in the lookback window on which a listed symbol has no bar.

    ``landed`` has the (symbol, trade_date) of every raw file; missing days with
    one count as rejected.  ``end_date`` is exclusive, as downloads take it.
    Each symbol gets the calendar of the window, at most ``days`` entries.
    """
    d = date_lit(as_of)
    window = bars.select("symbol", "trade_date").where((F.col("trade_date") >= F.date_sub(d, days)) & (F.col("trade_date") < d))
    cal = window.agg(F.sort_array(F.collect_set("trade_date"))).scalar()
    needed = listed.select("symbol", F.posexplode(cal).alias("place", "trade_date"))
    missing = needed.join(window, ["symbol", "trade_date"], "left_anti")
    rejected = landed.select("symbol", "trade_date", F.lit(True).alias("rejected")).distinct()
    # Places in the calendar grow with the row number as long as no day lies between.
    run = F.col("place") - F.row_number().over(Window.partitionBy("symbol").orderBy("place"))
    return missing.withColumn("run", run).join(rejected, ["symbol", "trade_date"], "left").groupBy("symbol", "run").agg(
        F.min("trade_date").alias("start_date"), F.date_add(F.max("trade_date"), 1).alias("end_date"),
        F.count(F.lit(1)).alias("missing_days"), F.count_if("rejected").alias("rejected_days")).drop("run")
