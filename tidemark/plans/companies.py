"""Company dimension jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark.operators import profiles as prof
from tidemark.operators import scd2
from tidemark.plans import bars
from tidemark.session import as_date, new_run_folder, use_utc
from tidemark.sources import scd2_store
from tidemark.sources.tables import read_table

LATEST_SNAPSHOT = "2026-02-02"
LATE_SNAPSHOT = "2025-09-02"


def raw_profiles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "company_profiles")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Conformed profiles, one row per symbol and snapshot date."""
    conformed = scd2.conform_profiles(raw_profiles(spark, root)).where(F.col("snapshot_date").isNotNull())
    return scd2.latest_per_snapshot(conformed)


def company_profile_landing(spark: SparkSession, root: str) -> DataFrame:
    """The latest profile per symbol with the fifteen kept fields and a sparse flag."""
    return prof.land_latest(raw_profiles(spark, root))


def record_hash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the six tracked attributes for every profile row."""
    return scd2.hash_profiles(raw_profiles(spark, root))


def company_history_scd2(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The full type 2 company history from every snapshot in date order."""
    return scd2.full_history(snapshots(spark, root), run_ts)


def history_before(spark: SparkSession, root: str, snapshot_date, run_ts=RUN_TS) -> DataFrame:
    d = as_date(snapshot_date)
    return scd2.full_history(snapshots(spark, root).where(F.col("snapshot_date") < F.lit(d)), run_ts)


def company_history_incremental(spark: SparkSession, root: str, snapshot_date: str = LATEST_SNAPSHOT,
                                run_ts=RUN_TS) -> DataFrame:
    """History of the earlier snapshots with one more snapshot merged in."""
    d = as_date(snapshot_date)
    before = history_before(spark, root, d, run_ts)
    snap = snapshots(spark, root).where(F.col("snapshot_date") == F.lit(d))
    return scd2.merge_snapshot(before, snap, d, run_ts)


def company_history_late_snapshot(spark: SparkSession, root: str, snapshot_date: str = LATE_SNAPSHOT, run_ts=RUN_TS) -> DataFrame:
    """The history after a snapshot that arrived last was put in at its own date, and what that did to each version."""
    dim = new_run_folder(spark, "company-dim")
    conformed = scd2.conform_profiles(raw_profiles(spark, root)).where(F.col("snapshot_date").isNotNull())
    others = conformed.where(F.col("snapshot_date") != F.lit(as_date(snapshot_date)))
    scd2_store.keep_snapshots(others, dim)
    scd2_store.publish_history(spark, scd2.full_history(scd2.latest_per_snapshot(others), run_ts), dim)
    before = scd2_store.read_history(spark, dim)
    scd2_store.apply_snapshot(spark, conformed, snapshot_date, dim, run_ts)
    return scd2.history_effects(before, scd2_store.read_history(spark, dim))


def scd2_classify(spark: SparkSession, root: str, snapshot_date: str = LATEST_SNAPSHOT) -> DataFrame:
    """new / changed / unchanged per symbol of one snapshot against the earlier history."""
    d = as_date(snapshot_date)
    snap = snapshots(spark, root).where(F.col("snapshot_date") == F.lit(d))
    return scd2.classify(history_before(spark, root, d), snap)


def company_dim_current(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Today's attributes: the open version of every company."""
    return scd2.current_versions(company_history_scd2(spark, root, run_ts))


def company_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every tracked attribute change with old and new value."""
    return scd2.change_log(company_history_scd2(spark, root))


def scd2_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per company: one open version, no overlaps, no gaps."""
    return scd2.history_audit(company_history_scd2(spark, root))


def point_in_time_sector(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Each daily bar with the company attributes valid on its trade date."""
    daily = bars.gold_daily_ohlcv(spark, root, run_ts).select("symbol", "trade_date", "close", "daily_return")
    hist = company_history_scd2(spark, root, run_ts)
    return scd2.join_as_of(daily, hist, "symbol", "trade_date", ["sector", "industry", "short_name", "record_hash"])


def sector_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted mean daily return per sector and day, by the sector held that day."""
    pit = point_in_time_sector(spark, root).where(F.col("sector").isNotNull() & F.col("daily_return").isNotNull())
    return pit.groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("daily_return").alias("mean_return"),
        F.min("daily_return").alias("min_return"),
        F.max("daily_return").alias("max_return"),
    )


def sector_from_summary(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sector for companies with a business summary but no sector."""
    from tidemark.operators import sector_model

    return sector_model.predict_missing(raw_profiles(spark, root))


def sector_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the sector-from-summary model."""
    from tidemark.operators import sector_model

    return sector_model.holdout_accuracy(raw_profiles(spark, root))


def sector_label_review(spark: SparkSession, root: str) -> DataFrame:
    """Companies' recorded sectors against those their business summaries speak for."""
    from tidemark.operators import sector_review

    return sector_review.review_labels(read_table(spark, root, "company_directory"))
