"""Quality, gate, reconciliation and replay jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark.operators import clean, indicators, quality, reconcile, run_report
from tidemark.plans import audits, bars
from tidemark.sources.tables import saved

AS_OF = "2026-03-02"


def dq_suite_silver(spark: SparkSession, root: str, as_of: str = AS_OF, run_ts=RUN_TS) -> DataFrame:
    """The seven Silver checks under one run timestamp."""
    return quality.suite(bars.silver_ohlcv_build(spark, root, run_ts), as_of, run_ts)


def dq_gate(spark: SparkSession, root: str, as_of: str = AS_OF, run_ts=RUN_TS) -> DataFrame:
    """Open only when every Silver check passes."""
    return quality.gate(dq_suite_silver(spark, root, as_of, run_ts))


def _raw_keys(spark: SparkSession, root: str) -> DataFrame:
    objs = audits.objects(spark, root)
    return objs.select(F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date")).distinct()


def reconciliation_run(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Raw, Silver and Gold compared by counts and by a close x volume checksum."""
    silver = bars.silver_ohlcv_build(spark, root, run_ts)
    gold = indicators.daily_bars(silver, run_ts)
    return reconcile.reconcile(_raw_keys(spark, root), silver, gold, run_ts)


def recon_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every raw bar key lost before Silver or Gold."""
    silver = bars.silver_ohlcv_build(spark, root)
    gold = indicators.daily_bars(silver)
    return reconcile.strict_missing(_raw_keys(spark, root), silver, gold)


def daily_run_report(spark: SparkSession, root: str, as_of: str = AS_OF, run_ts=RUN_TS) -> DataFrame:
    """One row on a run over all raw bars: counts, losses, checks and verdicts.

    Silver and Gold are written once to a run folder and counted from there.
    """
    silver = saved(bars.silver_ohlcv_build(spark, root, run_ts), "silver")
    gold = saved(indicators.daily_bars(silver, run_ts), "gold")
    keys = _raw_keys(spark, root)
    return run_report.run_report(
        quality.suite(silver, as_of, run_ts), reconcile.reconcile(keys, silver, gold, run_ts),
        bars.dq_quarantine(spark, root), reconcile.strict_missing(keys, silver, gold), run_ts,
    )


def _replay_inputs(spark: SparkSession, root: str):
    objs = audits.objects(spark, root)
    runs = quality.monthly_runs(objs.where(F.col("load_date").isNotNull()).select("load_date"))
    valid = audits.typed_bars(spark, root).where(clean.valid_bar() & F.col("load_date").isNotNull())
    segments = saved(quality.winners_by_run(valid), "winners")
    return objs, runs, segments


def dq_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each Silver check across monthly replays of the data known at each month end."""
    _objs, runs, segments = _replay_inputs(spark, root)
    res = quality.replayed_suite(segments, runs)
    out = quality.with_trend(res, "check_name", "rows_affected", "prev_rows_affected")
    return out.select("run_date", "check_name", "status", "rows_affected", "total_rows", "prev_rows_affected", "pass_rate")


def reconciliation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation verdicts across monthly replays of the data known at each month end."""
    objs, runs, segments = _replay_inputs(spark, root)
    keyed = objs.where(F.col("load_date").isNotNull()).groupBy(
        F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date")
    ).agg(F.min(F.trunc("load_date", "MM")).alias("first_month"))
    res = reconcile.replayed_reconciliation(keyed, segments, runs)
    out = quality.with_trend(res, "dataset", "status", "prev_status")
    return out.select(
        "run_date", "dataset", "status", "bronze_count", "silver_count", "gold_count",
        "silver_checksum", "gold_checksum", "prev_status", "pass_rate",
    )
