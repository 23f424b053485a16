"""Jobs against SQL statements of their results (DuckDB), value by value."""

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql.types import DateType, TimestampType

from tests.conftest import data_dir
from tidemark.plans import analytics, audits, bars, companies, ingest, quality, refresh, ticks
from tidemark.plans import expected_sql as ref

TABLES = ["bar_files", "unadjusted_bar_files", "universe", "company_profiles", "ticks", "tick_messages"]

CASES = {
    "bar_file_scan": (bars.bar_file_scan, ref.BAR_FILE_SCAN_SQL, ["path"]),
    "silver_ohlcv_build": (bars.silver_ohlcv_build, ref.SILVER_OHLCV_SQL, ["symbol", "trade_date"]),
    "gold_daily_ohlcv": (bars.gold_daily_ohlcv, ref.GOLD_DAILY_OHLCV_SQL, ["symbol", "trade_date"]),
    "gold_rolling_metrics": (bars.gold_rolling_metrics, ref.GOLD_ROLLING_METRICS_SQL, ["symbol", "trade_date"]),
    "rsi_signal": (bars.rsi_signal, ref.RSI_SIGNAL_SQL, ["symbol", "trade_date"]),
    "vwap_bars_monthly": (bars.vwap_bars_monthly, ref.VWAP_BARS_MONTHLY_SQL, ["symbol", "year", "month"]),
    "max_drawdown": (bars.max_drawdown, ref.MAX_DRAWDOWN_SQL, ["symbol"]),
    "dq_quarantine": (bars.dq_quarantine, ref.DQ_QUARANTINE_SQL, ["path"]),
    "record_hash": (companies.record_hash, ref.RECORD_HASH_SQL, ["symbol", "snapshot_date", "ingested_at", "record_hash"]),
    "company_history_scd2": (companies.company_history_scd2, ref.COMPANY_HISTORY_SCD2_SQL, ["symbol", "effective_from"]),
    "company_dim_current": (companies.company_dim_current, ref.COMPANY_DIM_CURRENT_SQL, ["symbol"]),
    "scd2_classify": (companies.scd2_classify, ref.SCD2_CLASSIFY_SQL, ["symbol"]),
    "gold_portfolio_analytics": (analytics.gold_portfolio_analytics, ref.GOLD_PORTFOLIO_ANALYTICS_SQL, ["symbol", "trade_date"]),
    "sector_exposure": (analytics.sector_exposure, ref.SECTOR_EXPOSURE_SQL, ["trade_date", "sector"]),
    "top_movers_daily": (analytics.top_movers_daily, ref.TOP_MOVERS_DAILY_SQL, ["trade_date", "side", "rank"]),
    "bar_gaps": (analytics.bar_gaps, ref.BAR_GAPS_SQL, ["symbol", "missing_date"]),
    "universe_lookback": (analytics.universe_lookback, ref.UNIVERSE_LOOKBACK_SQL, ["symbol", "trade_date"]),
    "stale_symbols": (analytics.stale_symbols, ref.STALE_SYMBOLS_SQL, ["symbol"]),
    "bar_landing_latest": (audits.bar_landing_latest, ref.BAR_LANDING_LATEST_SQL, ["symbol", "trade_date"]),
    "bronze_file_inventory": (audits.bronze_file_inventory, ref.BRONZE_FILE_INVENTORY_SQL, ["symbol"]),
    "bronze_keyed_read": (audits.bronze_keyed_read, ref.BRONZE_KEYED_READ_SQL, ["path"]),
    "bronze_duplicate_keys": (audits.bronze_duplicate_keys, ref.BRONZE_DUPLICATE_KEYS_SQL, ["symbol", "trade_date"]),
    "bronze_completeness_profile": (audits.bronze_completeness_profile, ref.BRONZE_COMPLETENESS_PROFILE_SQL, ["column_name"]),
    "recon_strict": (quality.recon_strict, ref.RECON_STRICT_SQL, ["symbol", "trade_date"]),
    "bars_as_of_load": (refresh.bars_as_of_load, ref.BARS_AS_OF_LOAD_SQL, ["symbol", "trade_date"]),
    "tick_hourly_counts": (ticks.tick_hourly_counts, ref.TICK_HOURLY_COUNTS_SQL, ["symbol", "date", "hour"]),
    "ticks_to_minute_bars": (ticks.ticks_to_minute_bars, ref.TICKS_TO_MINUTE_BARS_SQL, ["symbol", "window_start"]),
    "vwap_ticks_daily": (ticks.vwap_ticks_daily, ref.VWAP_TICKS_DAILY_SQL, ["symbol", "date"]),
    "tick_spread_stats": (ticks.tick_spread_stats, ref.TICK_SPREAD_STATS_SQL, ["symbol", "hour_start"]),
    "tick_gaps": (ticks.tick_gaps, ref.TICK_GAPS_SQL, ["symbol", "gap_start"]),
    "dq_suite_silver": (quality.dq_suite_silver, ref.DQ_SUITE_SILVER_SQL, ["check_name"]),
    "dq_gate": (quality.dq_gate, ref.DQ_GATE_SQL, ["gate_open"]),
    "reconciliation_run": (quality.reconciliation_run, ref.RECONCILIATION_RUN_SQL, ["dataset"]),
    "company_history_incremental": (companies.company_history_incremental, ref.COMPANY_HISTORY_SCD2_SQL, ["symbol", "effective_from"]),
    "company_change_log": (companies.company_change_log, ref.COMPANY_CHANGE_LOG_SQL, ["symbol", "changed_on", "attribute"]),
    "scd2_history_audit": (companies.scd2_history_audit, ref.SCD2_HISTORY_AUDIT_SQL, ["symbol"]),
    "point_in_time_sector": (companies.point_in_time_sector, ref.POINT_IN_TIME_SECTOR_SQL, ["symbol", "trade_date"]),
    "sector_daily_returns": (companies.sector_daily_returns, ref.SECTOR_DAILY_RETURNS_SQL, ["trade_date", "sector"]),
    "sector_latest_summary": (analytics.sector_latest_summary, ref.SECTOR_LATEST_SUMMARY_SQL, ["sector"]),
    "symbol_latest_snapshot": (analytics.symbol_latest_snapshot, ref.SYMBOL_LATEST_SNAPSHOT_SQL, ["symbol"]),
    "ingest_run_summary": (audits.ingest_run_summary, ref.INGEST_RUN_SUMMARY_SQL, ["load_date"]),
    "company_ingest_summary": (audits.company_ingest_summary, ref.COMPANY_INGEST_SUMMARY_SQL, ["snapshot_date"]),
    "bar_revisions": (audits.bar_revisions, ref.BAR_REVISIONS_SQL, ["symbol", "trade_date"]),
    "silver_partition_refresh": (refresh.silver_partition_refresh, ref.SILVER_PARTITION_REFRESH_SQL, ["symbol", "trade_date"]),
    "tick_daily_vs_bars": (ticks.tick_daily_vs_bars, ref.TICK_DAILY_VS_BARS_SQL, ["symbol", "trade_date"]),
    "return_correlation": (analytics.return_correlation, ref.RETURN_CORRELATION_SQL, ["symbol_a", "symbol_b"]),
    "late_tick_report": (ticks.late_tick_report, ref.LATE_TICK_REPORT_SQL, ["symbol"]),
    "rolling_beta": (analytics.rolling_beta, ref.ROLLING_BETA_SQL, ["symbol", "trade_date"]),
    "company_profile_landing": (companies.company_profile_landing, ref.COMPANY_PROFILE_LANDING_SQL, ["symbol"]),
    "sector_rotation_monthly": (analytics.sector_rotation_monthly, ref.SECTOR_ROTATION_MONTHLY_SQL, ["year", "month", "sector"]),
    "dq_trend": (quality.dq_trend, ref.DQ_TREND_SQL, ["run_date", "check_name"]),
    "reconciliation_trend": (quality.reconciliation_trend, ref.RECONCILIATION_TREND_SQL, ["run_date", "dataset"]),
    "gold_incremental_refresh": (refresh.gold_incremental_refresh, ref.GOLD_INCREMENTAL_REFRESH_SQL, ["symbol", "trade_date"]),
    "bar_corporate_actions": (bars.bar_corporate_actions, ref.BAR_CORPORATE_ACTIONS_SQL, ["symbol", "trade_date"]),
    "adjusted_bar_history": (bars.adjusted_bar_history, ref.ADJUSTED_BAR_HISTORY_SQL, ["symbol", "trade_date"]),
    "rsi_signal_backtest": (bars.rsi_signal_backtest, ref.RSI_SIGNAL_BACKTEST_SQL, ["symbol", "entry_date"]),
    "bar_version_history": (refresh.bar_version_history, ref.BAR_VERSION_HISTORY_SQL, ["symbol", "trade_date", "known_from"]),
    "company_history_late_snapshot": (companies.company_history_late_snapshot, ref.COMPANY_HISTORY_LATE_SNAPSHOT_SQL, ["symbol", "effective_from"]),
    "bar_layer_audit": (audits.bar_layer_audit, ref.BAR_LAYER_AUDIT_SQL, ["symbol", "trade_date"]),
    "ingest_repair_plan": (analytics.ingest_repair_plan, ref.INGEST_REPAIR_PLAN_SQL, ["symbol", "start_date"]),
    "portfolio_risk_contributions": (analytics.portfolio_risk_contributions, ref.PORTFOLIO_RISK_CONTRIBUTIONS_SQL, ["symbol"]),
    "gold_version_diff": (refresh.gold_version_diff, ref.GOLD_VERSION_DIFF_SQL, ["symbol", "trade_date"]),
    "tick_publish_rejects": (ticks.tick_publish_rejects, ref.TICK_PUBLISH_REJECTS_SQL, ["date", "reason"]),
    "daily_run_report": (quality.daily_run_report, ref.DAILY_RUN_REPORT_SQL, ["run_timestamp"]),
    "watchlist_ingest_run": (ingest.watchlist_ingest_run, ref.WATCHLIST_INGEST_RUN_SQL, ["symbol"]),
}


SCALES = ["sf0.01", "odd"]


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute(f"SET VARIABLE ticks_path = '{root}/ticks.parquet'")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    return root, _duck(root)


def _value(v, kind):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if kind == "date":
        return pd.Timestamp(v).date().isoformat()
    if kind == "ts":
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, scale, name):
    root, duck = scale
    job, sql, keys = CASES[name]
    sdf = job(spark, root)
    kinds = {f.name: ("date" if isinstance(f.dataType, DateType) else "ts" if isinstance(f.dataType, TimestampType) else "")
             for f in sdf.schema.fields}
    got = sdf.toPandas()
    exp = duck.execute(sql).fetchdf()
    assert sorted(got.columns) == sorted(exp.columns), (sorted(got.columns), sorted(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))

    def rows(pdf):
        out = [tuple(_value(r[c], kinds[c]) for c in sdf.columns) for _, r in pdf[sdf.columns].iterrows()]
        idx = [sdf.columns.index(k) for k in keys]
        return sorted(out, key=lambda t: tuple((t[i] is None, str(t[i])) for i in idx))

    bad = []
    for g, e in zip(rows(got), rows(exp)):
        for c, a, b in zip(sdf.columns, g, e):
            if not _close(a, b):
                bad.append((c, a, b, g[:3]))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"
