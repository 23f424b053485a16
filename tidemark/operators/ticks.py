"""Trade tick operators: cleaning, bars, VWAP, spreads, silences and lateness.

Tick volume is skewed: a few index-like symbols carry a large share of all
ticks.  Aggregations here are plain ``groupBy`` aggregates, which combine
map-side before the shuffle, so a hot symbol sends one partial row per task
rather than its raw ticks.  Operators that need ticks in time order work on
small slices (a symbol's minute, or a fixed run of arrival positions) and
stitch slice boundaries together, so no task ever holds one symbol's whole
history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit

TICK_COLUMNS = ["symbol", "event_timestamp", "price", "bid", "ask", "volume", "exchange", "trade_condition"]
# Trade conditions of the tick record, in the order of their enum index.
TRADE_CONDITIONS = ["REGULAR", "EXTENDED_HOURS", "AFTER_HOURS", "PRE_MARKET"]


def keep_tick() -> Column:
    """Symbol, event time and a positive price; NULL, NaN, zero and negative fail."""
    p = F.col("price")
    return (
        F.col("symbol").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.coalesce((p > 0) & ~F.isnan(p), F.lit(False))
    )


def clean_ticks(ticks: DataFrame, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Kept ticks, each distinct row once (identical redeliveries collapse).

    Deduplication hashes all eight columns, event time included, so it
    spreads evenly whatever the symbol skew.
    """
    kept = ticks.select(*TICK_COLUMNS).where(keep_tick()).dropDuplicates(TICK_COLUMNS)
    return kept.withColumn("processed_at", ts_lit(run_ts))


def can_publish() -> Column:
    """Whether a landed tick fits the topic's record: no NULL column and a known trade condition."""
    ok = F.col("trade_condition").isin(*TRADE_CONDITIONS)
    for c in TICK_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return F.coalesce(ok, F.lit(False))


def publish_rejects(ticks: DataFrame) -> DataFrame:
    """Per UTC date and reason, the landed ticks that :func:`can_publish` turns down.

    A tick with several reasons counts under each, and once in
    ``day_rejected``.  Ticks are first counted per date and set of reasons,
    so only a few rows per date are shuffled.
    """
    condition = F.col("trade_condition")
    optional = ["price", "bid", "ask", "volume", "exchange", "trade_condition"]
    reasons = F.filter(F.array(
        *[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in optional],
        F.when(~condition.isin(*TRADE_CONDITIONS), F.lit("unknown_trade_condition")),
    ), lambda r: r.isNotNull())
    sets = ticks.where(~can_publish()).groupBy(F.to_date("event_timestamp").alias("date"), reasons.alias("reasons")).count()
    day = F.sum("count").over(Window.partitionBy("date"))
    return (
        sets.withColumn("day_rejected", day)
        .select("date", "day_rejected", "count", F.explode("reasons").alias("reason"))
        .groupBy("date", "reason").agg(F.sum("count").alias("ticks"), F.first("day_rejected").alias("day_rejected"))
    )


def hourly_counts(ticks: DataFrame) -> DataFrame:
    """Ticks per symbol, UTC date and hour, every row counted."""
    ts = F.col("event_timestamp")
    return ticks.groupBy("symbol", F.to_date(ts).alias("date"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks")
    )


def open_price(price: Column | None = None, ts: Column | None = None) -> Column:
    """Price of the earliest tick; on equal times the higher price."""
    price = F.col("price") if price is None else price
    ts = F.col("event_timestamp") if ts is None else ts
    return -F.min(F.struct(ts.alias("t"), (-price).alias("np")))["np"]


def close_price(price: Column | None = None, ts: Column | None = None) -> Column:
    """Price of the latest tick; on equal times the higher price."""
    price = F.col("price") if price is None else price
    ts = F.col("event_timestamp") if ts is None else ts
    return F.max(F.struct(ts.alias("t"), price.alias("p")))["p"]


def bar_aggregates() -> list[Column]:
    return [
        open_price().alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        close_price().alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def to_bars(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and epoch-aligned interval ``[start, start + interval)``."""
    w = F.window("event_timestamp", interval)
    g = ticks.groupBy("symbol", w.alias("w")).agg(*bar_aggregates())
    return g.select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "open", "high", "low", "close", "volume", "trades",
    )



def daily_vwap_parts(ticks: DataFrame) -> DataFrame:
    """Additive parts of the daily VWAP, so partial results can be merged."""
    reg = F.col("trade_condition") == "REGULAR"
    has_v = F.col("volume").isNotNull()
    pv = F.col("price") * F.col("volume")
    return ticks.groupBy("symbol", F.to_date("event_timestamp").alias("date")).agg(
        F.sum(F.when(has_v, pv)).alias("pv"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.when(has_v & reg, pv)).alias("reg_pv"),
        F.sum(F.when(has_v & reg, F.col("volume"))).alias("reg_v"),
    )


def vwap_from_parts(parts: DataFrame) -> DataFrame:
    return parts.select(
        "symbol", "date",
        F.when(F.col("volume") != 0, F.col("pv") / F.col("volume")).alias("vwap"),
        "volume", "trades",
        F.when(F.col("reg_v") != 0, F.col("reg_pv") / F.col("reg_v")).alias("regular_vwap"),
    )


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """True VWAP per symbol and UTC date, overall and for the regular session."""
    return vwap_from_parts(daily_vwap_parts(ticks))


def spread_stats(ticks: DataFrame) -> DataFrame:
    """Quoted spread per symbol and hour, with crossed quotes counted apart."""
    ok = F.col("bid") <= F.col("ask")
    spread = F.col("ask") - F.col("bid")
    mid = (F.col("ask") + F.col("bid")) / 2
    return ticks.groupBy("symbol", F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
        F.avg(F.when(ok, spread)).alias("mean_spread"),
        F.avg(F.when(ok, F.try_divide(spread, mid))).alias("mean_rel_spread"),
    )


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def silences(ticks: DataFrame, gap_seconds: float = 300.0, slice_unit: str = "minute") -> DataFrame:
    """Intervals longer than ``gap_seconds`` between consecutive trades of a symbol on one date.

    Distinct trade times are ordered within (symbol, ``slice_unit``) slices;
    the first trade of a slice is compared with the last trade of the
    previous non-empty slice of the same symbol and date.  A hot symbol is
    thus spread over many small slices, and only one row per slice is
    ordered per symbol and date.  Gaps across dates are not reported.
    """
    times = ticks.select("symbol", "event_timestamp").distinct().withColumns({
        "date": F.to_date("event_timestamp"),
        "slice": F.date_trunc(slice_unit, "event_timestamp"),
    })
    w = Window.partitionBy("symbol", "slice").orderBy("event_timestamp")
    inner = times.withColumn("gap_start", F.lag("event_timestamp").over(w)).select(
        "symbol", "gap_start", F.col("event_timestamp").alias("gap_end")
    )
    slices = times.groupBy("symbol", "date", "slice").agg(
        F.min("event_timestamp").alias("first_t"), F.max("event_timestamp").alias("last_t")
    )
    ws = Window.partitionBy("symbol", "date").orderBy("slice")
    across = slices.withColumn("gap_start", F.lag("last_t").over(ws)).select(
        "symbol", "gap_start", F.col("first_t").alias("gap_end")
    )
    pairs = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    secs = _seconds_between(F.col("gap_end"), F.col("gap_start"))
    return pairs.withColumn("gap_seconds", secs).where(F.col("gap_seconds") > gap_seconds)


def lateness(ordered: DataFrame, delay_seconds: float = 600.0, chunk_rows: int = 1 << 20) -> DataFrame:
    """Ticks behind the stream's event-time progress by more than ``delay_seconds``, per symbol.

    ``ordered`` has ``seq`` (the arrival sequence, e.g. the file), ``pos``
    (position within it), ``symbol`` and ``event_timestamp``.  Progress is
    the greatest event time among earlier rows of the sequence, a prefix
    maximum computed in two levels: within chunks of ``chunk_rows``
    positions, then across chunk maxima, so no task holds a whole sequence.
    """
    t = ordered.withColumn("chunk", F.floor(F.col("pos") / chunk_rows))
    w = Window.partitionBy("seq", "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_chunk", F.max("event_timestamp").over(w))
    chunks = t.groupBy("seq", "chunk").agg(F.max("event_timestamp").alias("_chunk_max"))
    wc = Window.partitionBy("seq").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.max("_chunk_max").over(wc)).drop("_chunk_max")
    t = t.join(chunks, ["seq", "chunk"], "left")
    progress = F.greatest(F.col("_in_chunk"), F.col("_before"))
    behind = _seconds_between(progress, F.col("event_timestamp"))
    late = t.withColumn("_behind", behind).where(F.col("_behind") > delay_seconds)
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("_behind").alias("max_lateness_seconds"),
        F.min("event_timestamp").alias("first_late_event"),
    )


def size_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th-percentile trade size per symbol and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges it
    map-side, so a hot symbol-day is summarised without gathering its ticks.
    """
    v = ticks.where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    g = v.groupBy("symbol", F.to_date("event_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")
    )
    return g.select(
        "symbol", "date", "trades",
        F.col("_q")[0].cast("double").alias("p50_volume"), F.col("_q")[1].cast("double").alias("p99_volume"),
    )


def distinct_symbols_hourly(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per hour with an exact tick count (HyperLogLog++)."""
    return ticks.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.approx_count_distinct("symbol", rsd).alias("approx_symbols")
    )


def daily_close_vs_bars(regular: DataFrame, silver: DataFrame) -> DataFrame:
    """Tick-derived regular-session close and volume against the Silver daily bar."""
    per_day = regular.groupBy("symbol", F.to_date("event_timestamp").alias("trade_date")).agg(
        close_price().alias("tick_close"), F.sum("volume").alias("tick_volume")
    )
    bars = silver.select("symbol", "trade_date", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    j = per_day.join(bars, ["symbol", "trade_date"])
    diff = F.col("tick_close") - F.col("bar_close")
    return j.select(
        "symbol", "trade_date", "tick_close", "bar_close", diff.alias("diff"),
        F.try_divide(diff, F.col("bar_close")).alias("rel_diff"), "tick_volume", "bar_volume",
    )


def path_reconciliation(messages: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per topic partition, how many records were read, missing, read again, undecodable, landed, invalid, repeated and clean.

    ``decoded`` has each record of ``messages`` once.  Of equal ticks the one with
    the smallest partition and offset is clean, the others are repeats.
    """
    key = "topic_partition"
    read = messages.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    valid = F.col("decode_ok") & keep_tick()
    records = decoded.groupBy(key).agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
        F.count_if("decode_ok").alias("landed"), F.count_if(valid).alias("valid"))
    firsts = decoded.where(valid).groupBy(*TICK_COLUMNS).agg(F.min(F.struct(key, "msg_offset")).alias("first"))
    clean = firsts.groupBy(F.col(f"first.{key}").alias(key)).agg(F.count(F.lit(1)).alias("clean"))
    found = records.join(read, key).join(clean, key, "left").withColumn("clean", F.coalesce("clean", F.lit(0)))
    return found.select(
        key, "first_offset", "last_offset", "records", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("rows") - F.col("records")).alias("rereads"), (F.col("records") - F.col("landed")).alias("undecodable"), "landed",
        (F.col("landed") - F.col("valid")).alias("invalid"), (F.col("valid") - F.col("clean")).alias("repeated"), "clean")
