"""Raw bars to the Silver daily bar table.

Order matters: rows are typed, then validated, then deduplicated, so an
invalid newer copy of a bar never hides a valid older one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit

SILVER_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume",
    "ingested_at", "processed_at", "year", "month",
]
BAR_KEY = ["symbol", "trade_date"]


def trade_date_of(date_text: Column) -> Column:
    """The calendar date in the first ten characters (a zone offset is ignored)."""
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def utc_time_of(text: Column) -> Column:
    """An ISO time string read as UTC (the session zone is UTC)."""
    return text.try_cast("timestamp")


def type_bars(parsed: DataFrame) -> DataFrame:
    """Derives ``trade_date`` and turns ``ingested_at`` into a timestamp."""
    return parsed.withColumns(
        {"trade_date": trade_date_of(F.col("date")), "ingested_at": utc_time_of(F.col("ingested_at"))}
    )


def valid_bar() -> Column:
    """Symbol, trade date and a positive close; NULL and NaN close fail."""
    return (
        F.col("symbol").isNotNull()
        & F.col("trade_date").isNotNull()
        & F.coalesce(F.col("close") > 0, F.lit(False))
    )


def latest_first() -> list[Column]:
    """Winner order for copies of one bar: latest ingestion, NULL last, then greater path."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("path").desc()]


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Top-1 per key; Catalyst plans it as a window group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_valid_copy(known: Column | None = None) -> Column:
    """Aggregate: the valid copy of a bar that :func:`latest_first` puts first, among rows where ``known`` holds.

    Unlike :func:`keep_latest` it is one column of a ``groupBy``, so several
    versions of a bar come from one pass over its copies.
    """
    ok = valid_bar() if known is None else valid_bar() & known
    return F.max(F.when(ok, F.struct("ingested_at", "path", "open", "high", "low", "close", "volume")))


def calendar_columns(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def silver_bars(parsed: DataFrame, run_ts: _dt.datetime | str | None = None,
                cluster_by_symbol: bool = False, keep: Column | None = None) -> DataFrame:
    """Silver daily bars from parsed raw bars (see :func:`parse_bar_bodies`).

    By default the latest-copy deduplication is planned as a top-1 per key
    with a partial step before the shuffle: each task keeps one copy per
    key before anything moves, so even a key landed millions of times never
    gathers its copies in one task.  The Gold windows then shuffle the
    deduplicated rows by symbol.

    ``cluster_by_symbol`` instead hash-partitions valid rows by symbol once,
    which serves both the deduplication and the Gold windows with a single
    shuffle; use it only when copies per key are known to be few.
    ``keep`` restricts typed valid rows (by key columns) before deduplication.
    """
    typed = type_bars(parsed)
    if keep is not None:
        typed = typed.where(keep)
    return silver_from_typed(typed, run_ts, cluster_by_symbol)


def silver_from_typed(typed: DataFrame, run_ts: _dt.datetime | str | None = None,
                      cluster_by_symbol: bool = False) -> DataFrame:
    """Silver bars from typed raw bars (see :func:`type_bars`): validate, then keep the latest copy."""
    valid = typed.where(valid_bar())
    if cluster_by_symbol:
        valid = valid.repartition("symbol")
    latest = keep_latest(valid, BAR_KEY, latest_first())
    out = calendar_columns(latest.withColumn("processed_at", ts_lit(run_ts)))
    return out.select(*SILVER_COLUMNS)


def broken_rules() -> Column:
    """The rules that a typed raw bar breaks, in order; an empty array for a valid one.

    Reasons: corrupt, missing_symbol, bad_date, bad_close,
    non_positive_price, high_below_low.  Duplicates are not a reason.
    """
    rules = [
        ("corrupt", F.col("is_corrupt")),
        ("missing_symbol", F.col("symbol").isNull()),
        ("bad_date", F.col("trade_date").isNull()),
        ("bad_close", ~F.coalesce(F.col("close") > 0, F.lit(False))),
        ("non_positive_price", F.coalesce((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0), F.lit(False))),
        ("high_below_low", F.coalesce(F.col("high") < F.col("low"), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every raw bar with the list of rules it breaks (see :func:`broken_rules`) and a validity flag."""
    return type_bars(parsed).select(
        "path", "symbol", "trade_date", "open", "high", "low", "close", "volume", "ingested_at",
        broken_rules().alias("reasons"),
    ).withColumn("is_valid", F.size("reasons") == 0)
