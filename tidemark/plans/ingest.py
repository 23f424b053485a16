"""Landing one run's raw data for the watch list.

Below the zone's folder, each run writes only its own ``run_date`` folder of

    bars        one raw bar per symbol and trade day
    profiles    the latest profile per symbol
    quarantine  bars that break a rule, with their reasons
    runs        the total of landed bars and the symbols that landed nothing

so a run that stops is repaired by running it again, and earlier runs stay.
:func:`current_rows` reads a table with later runs replacing earlier rows of the same key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.operators import bronze, clean, profiles
from tidemark.plans import audits, bars, companies
from tidemark.session import as_date, new_run_folder
from tidemark.sources import bar_files as bf


def land(df: DataFrame, table: str, run_date: _dt.date | str) -> DataFrame:
    """Writes ``df`` as one run's part of ``table``, replacing an earlier attempt, and reads it back."""
    path = f"{table}/run_date={as_date(run_date)}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The row of each key that the latest run landed."""
    return clean.keep_latest(spark.read.parquet(table), keys, [F.col("run_date").desc()]).drop("run_date")


def watchlist_ingest_run(spark: SparkSession, root: str, run_date: str = "2026-03-02", days: int = 365,
                         zone: str | None = None) -> DataFrame:
    """Lands bars and profiles of the symbols listed on ``run_date``, and reports on each symbol.

    A symbol without data has its own row and stops no other.
    """
    zone = zone or new_run_folder(spark, "bronze")
    today = date_lit(run_date)
    listed = bars.universe(spark, root).where(
        (F.col("added_on") <= today) & (F.col("removed_on").isNull() | (F.col("removed_on") > today))
    ).select("symbol")

    objects = audits.objects(spark, root).where(
        (F.col("load_date") <= today) & (F.col("file_date") >= F.date_sub(today, days)) & (F.col("file_date") < today)
    ).join(listed.select(F.col("symbol").alias("path_symbol")), "path_symbol", "left_semi")
    parsed = clean.type_bars(bf.parse_bar_bodies(bronze.latest_objects(objects)))
    landed = land(parsed.select(
        F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date"),
        "path", "load_date", "landed_at", "body", clean.broken_rules().alias("reasons"),
    ), f"{zone}/bars", run_date)
    land(landed.where(F.size("reasons") > 0), f"{zone}/quarantine", run_date)

    fetched = companies.raw_profiles(spark, root).where(F.col("snapshot_date").try_cast("date") <= today)
    latest = land(profiles.land_latest(fetched.join(listed, "symbol", "left_semi")), f"{zone}/profiles", run_date)

    per_symbol = landed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars_landed"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_if(F.size("reasons") > 0).alias("bars_quarantined"),
    )
    found = latest.select("symbol", clean.utc_time_of(F.col("ingested_at")).alias("profile_ingested_at"), F.lit(1).alias("_profile"))
    parts = F.col("bars_landed").isNotNull().cast("int") + F.col("_profile").isNotNull().cast("int")
    report = listed.join(per_symbol, "symbol", "left").join(found, "symbol", "left").select(
        "symbol", F.element_at(F.array(F.lit("failed"), F.lit("partial"), F.lit("complete")), parts + 1).alias("status"),
        F.coalesce("bars_landed", F.lit(0)).cast("bigint").alias("bars_landed"), "first_date", "last_date",
        F.coalesce("bars_quarantined", F.lit(0)).cast("bigint").alias("bars_quarantined"), "profile_ingested_at",
    )
    land(report.agg(
        F.coalesce(F.sum("bars_landed"), F.lit(0)).alias("bars_landed"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "failed", F.col("symbol")))).alias("failed_symbols"),
    ), f"{zone}/runs", run_date)
    return report
