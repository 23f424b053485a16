"""Refresh jobs: point-in-time rebuilds, partial refreshes and the daily run.

The daily run writes the lake's tables below a lake folder:

    silver/ohlcv              partitioned by year, month (dynamic overwrite)
    silver/company_dim        versioned; each history written once to a new
                              version folder, then published (see scd2_store)
    silver/dq_results         partitioned by table_name (append)
    gold/daily_ohlcv          partitioned by symbol, year (dynamic overwrite)
    gold/rolling_metrics      partitioned by symbol (dynamic overwrite)
    gold/portfolio_analytics  partitioned by sector_key, the sector (full overwrite)
    gold/reconciliation_summary  (append)
    gold/run_reports          one row per run, for its operator (append)

Plain Parquet has no transactions: a partition overwrite is not atomic, so a
failed run is repaired by running it again on the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import RUN_TS
from tidemark import schemas
from tidemark.functions.columns import date_lit, ts_lit
from tidemark.operators import clean, indicators, portfolio, quality, reconcile, run_report, scd2, versions
from tidemark.plans import audits, bars, companies
from tidemark.session import new_run_folder, run_clock, use_utc
from tidemark.sources import bar_files as bf
from tidemark.sources import bar_version_store, tables
from tidemark.sources.scd2_store import publish_history, read_history

AS_OF_LOAD = "2025-06-30 23:59:59"
REFRESH_LOAD = "2025-12-01"
INCREMENTAL_LOAD = "2026-02-27"


def bars_as_of_load(spark: SparkSession, root: str, as_of: str = AS_OF_LOAD, run_ts=RUN_TS) -> DataFrame:
    """Silver bars as they were known at ``as_of``, rebuilt from the files landed by then."""
    raw = bars.raw_bars(spark, root).where(F.col("landed_at") <= ts_lit(as_of))
    parsed = bf.with_path_keys(bf.parse_bar_bodies(raw))
    return clean.silver_bars(parsed, run_ts)


def bar_version_history(spark: SparkSession, root: str, load_date: str = INCREMENTAL_LOAD) -> DataFrame:
    """Every version of each Silver bar with the times between which it was known, kept in a table.

    The table first takes in all loads but that of ``load_date``, then this one
    on top.
    """
    table = new_run_folder(spark, "bar-versions")
    raw = bars.raw_bars(spark, root)
    is_last = F.coalesce(bf.path_load_date(F.col("path")) == date_lit(load_date), F.lit(False))
    for load in (raw.where(~is_last), raw.where(is_last)):
        bar_version_store.apply_load(load, table)
    return bar_version_store.read_versions(spark, table)


def gold_version_diff(spark: SparkSession, root: str, from_ts: str = "2026-02-20 23:59:59",
                      to_ts: str = "2026-02-27 23:59:59") -> DataFrame:
    """Gold daily bars added or revised between two past times."""
    raw = bars.raw_bars(spark, root).where(F.col("landed_at") <= ts_lit(to_ts))
    return versions.gold_changes(clean.type_bars(bf.parse_bar_bodies(raw)), F.col("landed_at") <= ts_lit(from_ts))


def _loaded_by(spark: SparkSession, root: str, load_date) -> DataFrame:
    """Parsed raw bars whose path load date is on or before ``load_date``."""
    raw = bf.with_path_keys(bars.raw_bars(spark, root)).where(F.col("load_date") <= date_lit(load_date))
    return bf.parse_bar_bodies(raw)


def silver_partition_refresh(spark: SparkSession, root: str, load_date: str = REFRESH_LOAD, run_ts=RUN_TS) -> DataFrame:
    """Silver rows of the year-months touched by one load, from all files landed up to it."""
    parsed = _loaded_by(spark, root, load_date)
    touched = parsed.where(F.col("load_date") == date_lit(load_date)).select(
        F.year("file_date").alias("_y"), F.month("file_date").alias("_m")
    ).where(F.col("_y").isNotNull()).distinct()
    typed = clean.type_bars(parsed).withColumns({"_y": F.year("trade_date"), "_m": F.month("trade_date")})
    scoped = typed.join(touched, ["_y", "_m"], "left_semi").drop("_y", "_m")
    return clean.silver_from_typed(scoped, run_ts)


def gold_incremental_refresh(spark: SparkSession, root: str, load_date: str = INCREMENTAL_LOAD, run_ts=RUN_TS) -> DataFrame:
    """Rolling metrics of the symbols and dates one load touched, on Silver as of that load.

    Only the touched symbols are rebuilt; their earlier bars are read so
    returns and 30-bar frames are complete, but only rows from the first
    touched trade date on are returned (and rewritten).
    """
    parsed = _loaded_by(spark, root, load_date)
    starts = parsed.where(F.col("load_date") == date_lit(load_date)).groupBy(
        F.col("path_symbol").alias("symbol")
    ).agg(F.min("file_date").alias("_d0"))
    scoped = parsed.join(starts.select("symbol"), "symbol", "left_semi")
    silver = clean.silver_bars(scoped, run_ts)
    rolling = indicators.rolling_metrics(indicators.daily_bars(silver, run_ts), run_ts)
    return rolling.join(starts, "symbol").where(F.col("trade_date") >= F.col("_d0")).drop("_d0")


def write_silver(df: DataFrame, lake: str) -> None:
    path = f"{lake}/silver/ohlcv"
    tables.create_if_absent(df.sparkSession, path, schemas.SILVER_OHLCV, ["year", "month"])
    tables.overwrite_partitions(df, path, ["year", "month"])


def refresh_silver_partitions(spark: SparkSession, root: str, lake: str, load_date: str, run_ts=RUN_TS) -> DataFrame:
    """Overwrites only the year-month partitions of silver.ohlcv that one load touched."""
    out = silver_partition_refresh(spark, root, load_date, run_ts)
    write_silver(out, lake)
    return out


def replace_rows(spark: SparkSession, new_rows: DataFrame, path: str, partition_by: list[str],
                 starts: DataFrame) -> None:
    """Replaces the rows of touched symbols from their start date on; earlier rows stay.

    The touched partitions are rebuilt from the kept stored rows plus the new
    rows, and swapped in; a swap that stopped half-way is finished first.
    """
    if tables.table_exists(spark, path):
        tables.finish_replacements(spark, path, partition_by)
        old = spark.read.schema(new_rows.schema).parquet(path).join(starts, "symbol").where(F.col("trade_date") < F.col("_d0")).drop("_d0")
        merged = old.unionByName(new_rows.select(*old.columns))
    else:
        merged = new_rows
    tables.replace_partitions(merged, path, partition_by)


def medallion_daily_refresh(spark: SparkSession, root: str, lake: str | None = None, as_of: str = "2026-03-02",
                            run_ts=RUN_TS, gate: bool = False) -> DataFrame:
    """The daily run: raw bars to Silver, profiles into history, checks, Gold and reconciliation.

    One clock for the whole run.  With ``gate`` on and any check failing, no
    Gold table is written and no rows are returned.  Returns the portfolio
    rows as stored.
    """
    use_utc(spark)
    clock = run_clock(run_ts)
    lake = lake or new_run_folder(spark, "lake")
    silver_path = f"{lake}/silver/ohlcv"

    silver = bars.silver_ohlcv_build(spark, root, clock)
    write_silver(silver, lake)
    stored_silver = spark.read.schema(schemas.SILVER_OHLCV).parquet(silver_path)

    dim_root = f"{lake}/silver/company_dim"
    history = companies.company_history_scd2(spark, root, clock)
    previous = read_history(spark, dim_root)
    if previous is not None:
        same = ["symbol", "effective_from", "effective_to", "record_hash"]
        history = history.drop("processed_at").join(
            previous.select(*same, F.col("processed_at").alias("_old_ts")), same, "left"
        ).withColumn("processed_at", F.coalesce("_old_ts", ts_lit(clock))).select(*scd2.DIM_COLUMNS)
    publish_history(spark, history, dim_root)
    current = scd2.current_versions(read_history(spark, dim_root))

    results = quality.suite(stored_silver, as_of, clock).cache()
    tables.append(results, f"{lake}/silver/dq_results", ["table_name"])

    if gate:
        is_open = quality.gate(results).first()["gate_open"]
        if not is_open:
            return spark.createDataFrame([], schemas.GOLD_PORTFOLIO)

    daily = indicators.daily_bars(stored_silver, clock)
    tables.overwrite_partitions(daily, f"{lake}/gold/daily_ohlcv", ["symbol", "year"])
    stored_daily = spark.read.schema(schemas.GOLD_DAILY_OHLCV).parquet(f"{lake}/gold/daily_ohlcv")
    rolling = indicators.rolling_metrics(stored_daily, clock)
    tables.overwrite_partitions(rolling, f"{lake}/gold/rolling_metrics", ["symbol"])
    pf = portfolio.portfolio(stored_daily, current, clock)
    # Folder names can't tell an empty sector from none, so the sector is a stored column too.
    tables.overwrite_all(pf.withColumn("sector_key", F.col("sector")), f"{lake}/gold/portfolio_analytics", ["sector_key"])

    raw_keys = audits.objects(spark, root).select(
        F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date")
    ).distinct()
    recon = reconcile.reconcile(raw_keys, stored_silver, stored_daily, clock).cache()
    tables.append(recon, f"{lake}/gold/reconciliation_summary")
    missing = reconcile.strict_missing(raw_keys, stored_silver, stored_daily)
    tables.append(run_report.run_report(results, recon, bars.dq_quarantine(spark, root), missing, clock), f"{lake}/gold/run_reports")
    return spark.read.schema(schemas.GOLD_PORTFOLIO).parquet(f"{lake}/gold/portfolio_analytics").select(*portfolio.PORTFOLIO_COLUMNS)


def refresh_gold_incremental(spark: SparkSession, root: str, lake: str, load_date: str = INCREMENTAL_LOAD,
                             run_ts=RUN_TS) -> DataFrame:
    """Replaces only the touched rows of gold.daily_ohlcv and gold.rolling_metrics.

    The bars come from the lake's table of bar versions, which takes in the new
    load.  Of each touched symbol only the bars from its first touched date on and the
    last ones before it are read; raw files of earlier loads are parsed once, when the table
    is made.
    """
    raw = bf.with_path_keys(bars.raw_bars(spark, root))
    load = raw.where(F.col("load_date") == date_lit(load_date))
    versions = f"{lake}/silver/bar_versions"
    is_new = not tables.table_exists(spark, versions)
    bar_version_store.apply_load(raw.where(F.col("load_date") <= date_lit(load_date)) if is_new else load, versions)
    starts = load.groupBy(F.col("path_symbol").alias("symbol")).agg(F.min("file_date").alias("_d0"))
    current = bar_version_store.read_versions(spark, versions).where("known_to IS NULL").join(starts, "symbol")
    is_touched = F.col("trade_date") >= F.col("_d0")
    # The first stored bar's own return is not needed, so it may lack its predecessor.
    followed = indicators.last_bars(current.where(~is_touched), indicators.LONGEST_WINDOW).unionByName(current.where(is_touched))
    daily = tables.saved(indicators.daily_bars(followed, run_ts), "touched_daily")
    rolling = indicators.rolling_metrics(daily, run_ts)
    fresh_daily, fresh_rolling = (df.join(starts, "symbol").where(is_touched).drop("_d0") for df in (daily, rolling))
    replace_rows(spark, fresh_daily, f"{lake}/gold/daily_ohlcv", ["symbol", "year"], starts)
    replace_rows(spark, fresh_rolling, f"{lake}/gold/rolling_metrics", ["symbol"], starts)
    return fresh_rolling
