"""Tick jobs over a folder of input tables (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark.operators import ticks as tk
from tidemark.plans import bars
from tidemark.session import ship_package, use_utc
from tidemark.sources import avro
from tidemark.sources.bar_files import spread
from tidemark.sources.tables import saved, table_path


def raw_ticks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, "ticks"))


def clean(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Kept distinct ticks (batch form of the Silver tick cleaning)."""
    return tk.clean_ticks(raw_ticks(spark, root), run_ts)


def tick_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed ticks per symbol, UTC date and hour."""
    return tk.hourly_counts(raw_ticks(spark, root))


def ticks_to_minute_bars(spark: SparkSession, root: str, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and interval from clean ticks."""
    return tk.to_bars(clean(spark, root), interval)


def vwap_ticks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily VWAP per symbol, overall and regular session."""
    return tk.daily_vwap(clean(spark, root))


def tick_spread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quoted spread and crossed quotes per symbol and hour."""
    return tk.spread_stats(clean(spark, root))


def tick_gaps(spark: SparkSession, root: str, gap_seconds: float = 300.0) -> DataFrame:
    """Silences longer than the threshold in regular-session trading."""
    regular = clean(spark, root).where(F.col("trade_condition") == "REGULAR")
    return tk.silences(regular, gap_seconds)


def late_tick_report(spark: SparkSession, root: str, delay_seconds: float = 600.0) -> DataFrame:
    """Per symbol, ticks arriving behind the stream's event-time progress."""
    t = raw_ticks(spark, root).select(
        F.col("_metadata.file_path").alias("seq"), F.col("_metadata.row_index").alias("pos"),
        "symbol", "event_timestamp",
    )
    return tk.lateness(t, delay_seconds)


def trade_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th-percentile trade size per symbol and day."""
    return tk.size_quantiles(clean(spark, root))


def distinct_symbols_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols traded per hour of the landed feed."""
    return tk.distinct_symbols_hourly(raw_ticks(spark, root))


def tick_daily_vs_bars(spark: SparkSession, root: str) -> DataFrame:
    """Regular-session tick close and volume against the Silver bar of the same day."""
    regular = clean(spark, root).where(F.col("trade_condition") == "REGULAR")
    return tk.daily_close_vs_bars(regular, bars.silver_ohlcv_build(spark, root))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Topic records with the decoded tick, ``decode_ok`` and the decode error."""
    ship_package(messages.sparkSession)
    d = spread(messages).withColumn("_t", avro.decode(F.col("payload")))
    ok = F.col("_t.error").isNull()
    return d.select(
        "topic_partition", "msg_offset", "published_at",
        F.col("_t.symbol").alias("symbol"),
        F.timestamp_millis(F.col("_t.event_ms")).alias("event_timestamp"),
        F.col("_t.price").alias("price"), F.col("_t.bid").alias("bid"), F.col("_t.ask").alias("ask"),
        F.col("_t.volume").alias("volume"), F.col("_t.exchange").alias("exchange"),
        F.col("_t.trade_condition").alias("trade_condition"),
        ok.alias("decode_ok"), F.col("_t.error").alias("decode_error"),
    )


def tick_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded, flagged when it does not decode."""
    use_utc(spark)
    msgs = spark.read.parquet(table_path(root, "tick_messages"))
    return decoded_messages(msgs).drop("decode_error")


def publishable(ticks: DataFrame) -> DataFrame:
    """Ticks that can be encoded: no NULL column and a known trade condition."""
    return ticks.where(tk.can_publish())


def publish_payloads(ticks: DataFrame) -> DataFrame:
    """Avro records keyed by symbol, ready for the tick topic."""
    ship_package(ticks.sparkSession)
    t = spread(publishable(ticks))
    return t.select(
        F.col("symbol").alias("msg_key"),
        avro.encode(*[F.col(c) for c in tk.TICK_COLUMNS]).alias("payload"),
    )


def tick_publish(spark: SparkSession, root: str) -> DataFrame:
    """Landed ticks encoded as topic records keyed by symbol."""
    return publish_payloads(raw_ticks(spark, root))


def tick_publish_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed ticks that cannot be published, per day and reason."""
    return tk.publish_rejects(raw_ticks(spark, root))


def tick_path_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record accounted for, per partition: undecodable, invalid, repeated or clean."""
    use_utc(spark)
    messages = spark.read.parquet(table_path(root, "tick_messages")).select("topic_partition", "msg_offset", "payload", "published_at")
    return tk.path_reconciliation(messages, saved(decoded_messages(messages.dropDuplicates(["topic_partition", "msg_offset"])), "decoded"))
