"""Table-writing jobs: the daily run, its gate, and partial refreshes."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import analytics, bars, refresh
from tidemark.sources import tables

TABLES = ["silver/ohlcv", "gold/daily_ohlcv", "gold/rolling_metrics", "gold/portfolio_analytics"]


def test_second_daily_run_changes_no_data_table(spark, scratch):
    root = data_dir("sf0.001")
    lake = os.path.join(scratch, "lake")
    first = refresh.medallion_daily_refresh(spark, root, lake)
    n = first.count()
    tables_1 = {t: spark.read.parquet(os.path.join(lake, t)).collect() for t in TABLES}
    refresh.medallion_daily_refresh(spark, root, lake)
    for t in TABLES:
        again = spark.read.parquet(os.path.join(lake, t)).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, tables_1[t])), t
    assert spark.read.parquet(os.path.join(lake, "silver/dq_results")).count() == 14
    assert spark.read.parquet(os.path.join(lake, "gold/reconciliation_summary")).count() == 4
    assert n == bars.silver_ohlcv_build(spark, root).count()


def test_gate_withholds_gold(spark, scratch):
    root = data_dir("sf0.001")
    lake = os.path.join(scratch, "lake")
    out = refresh.medallion_daily_refresh(spark, root, lake, gate=True)
    assert out.count() == 0
    assert not os.path.exists(os.path.join(lake, "gold"))
    assert spark.read.parquet(os.path.join(lake, "silver/dq_results")).count() == 7


def test_partition_refresh_touches_only_its_months(spark, scratch):
    root = data_dir("sf0.001")
    lake = os.path.join(scratch, "lake")
    full = bars.silver_ohlcv_build(spark, root, "2020-01-01 00:00:00")
    refresh.write_silver(full, lake)
    before = spark.read.parquet(os.path.join(lake, "silver/ohlcv"))
    before_rows = {(r["symbol"], r["trade_date"]): r for r in before.collect()}
    out = refresh.refresh_silver_partitions(spark, root, lake, "2025-12-01", "2026-03-02 18:00:00")
    months = {(r["year"], r["month"]) for r in out.select("year", "month").distinct().collect()}
    assert months
    after = spark.read.parquet(os.path.join(lake, "silver/ohlcv")).collect()
    for r in after:
        key = (r["symbol"], r["trade_date"])
        if (r["year"], r["month"]) in months:
            assert str(r["processed_at"]) == "2026-03-02 18:00:00"
        else:
            assert r == before_rows[key]


def test_incremental_gold_refresh_replaces_only_touched_rows(spark, scratch):
    root = data_dir("sf0.001")
    lake = os.path.join(scratch, "lake")
    refresh.medallion_daily_refresh(spark, root, lake, run_ts="2020-01-01 00:00:00")
    before = {(r["symbol"], r["trade_date"]): r for r in spark.read.parquet(os.path.join(lake, "gold/rolling_metrics")).collect()}
    fresh = refresh.refresh_gold_incremental(spark, root, lake, "2026-02-27", "2026-03-02 18:00:00")
    touched = {(r["symbol"], r["trade_date"]) for r in fresh.collect()}
    after = {(r["symbol"], r["trade_date"]): r for r in spark.read.parquet(os.path.join(lake, "gold/rolling_metrics")).collect()}
    assert set(after) == set(before)
    for k, r in after.items():
        if k in touched:
            assert str(r["processed_at"]) == "2026-03-02 18:00:00"
            assert r["rsi_14"] == before[k]["rsi_14"]
        else:
            assert r == before[k]


def test_a_stopped_replacement_is_finished_later(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([("0700", 1), ("0700", 2), ("0005", 3)], "symbol string, n int")
    tables.overwrite_partitions(rows, table, ["symbol"])

    def stop_after_removal(df, path, partition_by):
        shutil.rmtree(os.path.join(path, "symbol=0700"))  # made by this test
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "overwrite_partitions", stop_after_removal)
        with pytest.raises(KeyboardInterrupt):
            tables.replace_partitions(spark.read.schema(rows.schema).parquet(table).where("symbol = '0700'"), table, ["symbol"])
    read = spark.read.schema(rows.schema)
    assert read.parquet(table).count() == 1
    for _ in range(2):
        tables.finish_replacements(spark, table, ["symbol"])
        assert sorted(map(tuple, read.parquet(table).select("symbol", "n").collect())) == [("0005", 3), ("0700", 1), ("0700", 2)]


def test_daily_run_keeps_numeric_tickers_and_empty_sectors(spark, scratch):
    root = data_dir("sf0.001")
    copy = os.path.join(scratch, "tables")
    symbols = {s: f"0{100 + i}" for i, s in enumerate(sorted(r.symbol for r in spark.read.parquet(f"{root}/universe.parquet").collect()))}
    mapping = spark.createDataFrame(list(symbols.items()), "old string, new string").hint("broadcast")
    profiles = spark.read.parquet(f"{root}/company_profiles.parquet").join(mapping, F.col("symbol") == F.col("old"))
    profiles.withColumns({"symbol": F.col("new"), "sector": F.when(F.col("sector") == "Technology", "").otherwise(F.col("sector"))}).drop("old", "new").write.parquet(f"{copy}/company_profiles.parquet")
    bodies = spark.read.parquet(f"{root}/bar_files.parquet").withColumn("s", F.split("path", "/")[3]).join(mapping, F.col("s") == F.col("old"))
    bodies.select(F.replace("path", "old", "new").alias("path"), F.replace("body", "old", "new").alias("body"), "landed_at").write.parquet(f"{copy}/bar_files.parquet")
    stored = refresh.medallion_daily_refresh(spark, copy)
    direct = analytics.gold_portfolio_analytics(spark, copy)
    assert dict(stored.dtypes)["symbol"] == "string" and stored.count() == direct.count() > 0
    assert stored.drop("processed_at").exceptAll(direct.drop("processed_at")).isEmpty()
