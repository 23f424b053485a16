"""Data-quality checks on Silver bars, the gate on Gold, and check trends.

A check result is a row (check_name, table_name, status, rows_affected,
total_rows, details, run_timestamp).  All seven checks of the suite are
computed by one aggregation over one scan; results are DataFrames, and a
failed check never stops the others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, ts_lit

SILVER_TABLE = "silver.ohlcv"
MAX_LAG_DAYS = 3
COMPLETENESS_COLUMNS = ["symbol", "close", "trade_date"]
KEY = ["symbol", "trade_date"]


def check_names(table: str = SILVER_TABLE, key: list[str] = KEY) -> list[str]:
    """The seven check names of the suite, in run order."""
    return [
        *[f"completeness_{table}_{c}" for c in COMPLETENESS_COLUMNS],
        f"range_{table}_positive_prices",
        f"integrity_{table}_high_gte_low",
        f"freshness_{table}",
        f"duplicates_{table}_{'_'.join(key)}",
    ]


def _count_status(n: Column) -> Column:
    return F.when(n == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def suite(silver: DataFrame, as_of: _dt.date | str, run_ts=None, table: str = SILVER_TABLE,
          max_lag: int = MAX_LAG_DAYS, key: list[str] = KEY) -> DataFrame:
    """Runs the seven checks on Silver bars in one aggregation."""
    names = check_names(table, key)
    d = date_lit(as_of)
    agg = silver.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in COMPLETENESS_COLUMNS],
        F.count_if(F.least("open", "high", "low", "close") <= 0).alias("non_positive"),
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
        F.max("trade_date").alias("latest"),
        F.count_distinct(F.struct(*key)).alias("distinct_keys"),
    )
    lag = F.datediff(d, F.col("latest"))
    fresh = F.when(F.col("latest").isNotNull() & (lag <= max_lag), F.lit("PASS")).otherwise(F.lit("FAIL"))
    dup = F.col("total") - F.col("distinct_keys")
    rows = [
        *[
            F.struct(F.lit(names[i]).alias("check_name"), _count_status(F.col(f"null_{c}")).alias("status"),
                     F.col(f"null_{c}").alias("rows_affected"),
                     F.format_string(f"%d NULL {c} values", F.col(f"null_{c}")).alias("details"))
            for i, c in enumerate(COMPLETENESS_COLUMNS)
        ],
        F.struct(F.lit(names[3]).alias("check_name"), _count_status(F.col("non_positive")).alias("status"),
                 F.col("non_positive").alias("rows_affected"),
                 F.format_string("%d rows with a price <= 0", F.col("non_positive")).alias("details")),
        F.struct(F.lit(names[4]).alias("check_name"), _count_status(F.col("high_below_low")).alias("status"),
                 F.col("high_below_low").alias("rows_affected"),
                 F.format_string("%d rows with high < low", F.col("high_below_low")).alias("details")),
        F.struct(F.lit(names[5]).alias("check_name"), fresh.alias("status"), F.lit(0).cast("bigint").alias("rows_affected"),
                 F.coalesce(F.format_string("latest trade_date %s, %d days before %s", F.col("latest").cast("string"), lag, d.cast("string")),
                            F.lit("no rows")).alias("details")),
        F.struct(F.lit(names[6]).alias("check_name"), _count_status(dup).alias("status"), dup.alias("rows_affected"),
                 F.format_string("%d surplus rows over distinct keys", dup).alias("details")),
    ]
    out = agg.select(F.col("total").alias("total_rows"), F.inline(F.array(*rows)))
    return out.select(
        "check_name", F.lit(table).alias("table_name"), "status",
        F.col("rows_affected").cast("bigint").alias("rows_affected"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "details", ts_lit(run_ts).alias("run_timestamp"),
    )


def tally(results: DataFrame) -> DataFrame:
    """How many checks passed and failed."""
    return results.agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") != "PASS").alias("failed"),
    )


def gate(results: DataFrame) -> DataFrame:
    """Open only when every check passed; names the failed checks."""
    failed_names = F.sort_array(F.collect_list(F.when(F.col("status") != "PASS", F.col("check_name"))))
    return results.agg(
        F.coalesce(F.bool_and(F.col("status") == "PASS"), F.lit(True)).alias("gate_open"),
        failed_names.alias("failed_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") != "PASS").alias("failed"),
    )


def monthly_runs(load_dates: DataFrame) -> DataFrame:
    """One replay run per calendar month with a load: its latest load date."""
    return load_dates.groupBy(F.trunc("load_date", "MM").alias("run_month")).agg(
        F.max("load_date").alias("run_date")
    )


def winners_by_run(valid: DataFrame) -> DataFrame:
    """Silver's winner for each bar key, as it changes from one monthly run to the next.

    ``valid`` holds valid typed raw bars with ``load_date``.  A file joins
    every replay run from its own month on, so each key's winner at a run is
    the best of its rows up to that month.  Each key yields one segment per
    month in which its winner may change, ``[run_month, next_month)``; the
    replay of every run is then a running sum over months of what segments
    add and remove, never a copy of the data per run.
    """
    rows = valid.withColumn("run_month", F.trunc("load_date", "MM"))
    order = F.struct(
        F.col("ingested_at").isNotNull().alias("has_ts"), F.col("ingested_at").alias("ts"), F.col("path").alias("p"),
        F.struct("open", "high", "low", "close", "volume").alias("v"),
    )
    # One copy per bar and month leaves each task, so a bar landed many times gathers nowhere.
    months = rows.groupBy("symbol", "trade_date", "run_month").agg(F.max(order).alias("_best"))
    so_far = Window.partitionBy("symbol", "trade_date").orderBy("run_month").rowsBetween(Window.unboundedPreceding, 0)
    per_month = months.withColumn("_best", F.max("_best").over(so_far))
    wn = Window.partitionBy("symbol", "trade_date").orderBy("run_month")
    seg = per_month.withColumns({
        "end_month": F.lead("run_month").over(wn),
        "first_month": F.min("run_month").over(Window.partitionBy("symbol", "trade_date")),
    })
    return seg.select("symbol", "trade_date", "run_month", "end_month", "first_month", F.col("_best.v.*"))


def replay_measures(segments: DataFrame, runs: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sums of per-winner measures at every run, from winner segments.

    Each segment adds its measures at its start month and removes them at
    its end month; a cumulative sum over the (few) months gives the totals
    each run would have seen.
    """
    adds = segments.select(F.col("run_month").alias("m"), *[v.alias(k) for k, v in measures.items()])
    removes = segments.where(F.col("end_month").isNotNull()).select(
        F.col("end_month").alias("m"), *[(-v).alias(k) for k, v in measures.items()]
    )
    deltas = adds.unionByName(removes).groupBy("m").agg(*[F.sum(k).alias(k) for k in measures])
    w = Window.orderBy("run_month").rowsBetween(Window.unboundedPreceding, 0)
    joined = runs.join(deltas, runs["run_month"] == deltas["m"], "left").drop("m")
    return joined.select(
        "run_month", "run_date",
        *[F.coalesce(F.sum(k).over(w), F.lit(0)).alias(k) for k in measures],
    )


def replayed_suite(segments: DataFrame, runs: DataFrame, table: str = SILVER_TABLE,
                   max_lag: int = MAX_LAG_DAYS, key: list[str] = KEY) -> DataFrame:
    """The suite's numbers at every monthly run, as if re-run on the data then known."""
    one = F.lit(1).cast("bigint")
    meas = {
        "total": one,
        "null_symbol": F.col("symbol").isNull().cast("bigint"),
        "null_close": F.col("close").isNull().cast("bigint"),
        "null_trade_date": F.col("trade_date").isNull().cast("bigint"),
        "non_positive": F.coalesce((F.least("open", "high", "low", "close") <= 0).cast("bigint"), F.lit(0).cast("bigint")),
        "high_below_low": F.coalesce((F.col("high") < F.col("low")).cast("bigint"), F.lit(0).cast("bigint")),
    }
    totals = replay_measures(segments, runs, meas)
    firsts = segments.where(F.col("run_month") == F.col("first_month")).groupBy(F.col("run_month").alias("m")).agg(
        F.max("trade_date").alias("_max_new")
    )
    w = Window.orderBy("run_month").rowsBetween(Window.unboundedPreceding, 0)
    latest = runs.join(firsts, runs["run_month"] == firsts["m"], "left").select(
        "run_month", F.max("_max_new").over(w).alias("latest")
    )
    t = totals.join(latest, "run_month")
    names = check_names(table, key)
    lag = F.datediff(F.col("run_date"), F.col("latest"))
    fresh = F.when(F.col("latest").isNotNull() & (lag <= max_lag), F.lit("PASS")).otherwise(F.lit("FAIL"))
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(F.lit(names[0]).alias("check_name"), F.col("null_symbol").alias("n"), _count_status(F.col("null_symbol")).alias("status")),
        F.struct(F.lit(names[1]).alias("check_name"), F.col("null_close").alias("n"), _count_status(F.col("null_close")).alias("status")),
        F.struct(F.lit(names[2]).alias("check_name"), F.col("null_trade_date").alias("n"), _count_status(F.col("null_trade_date")).alias("status")),
        F.struct(F.lit(names[3]).alias("check_name"), F.col("non_positive").alias("n"), _count_status(F.col("non_positive")).alias("status")),
        F.struct(F.lit(names[4]).alias("check_name"), F.col("high_below_low").alias("n"), _count_status(F.col("high_below_low")).alias("status")),
        F.struct(F.lit(names[5]).alias("check_name"), zero.alias("n"), fresh.alias("status")),
        F.struct(F.lit(names[6]).alias("check_name"), zero.alias("n"), F.lit("PASS").alias("status")),
    ]
    return t.select("run_date", F.col("total").alias("total_rows"), F.inline(F.array(*rows))).select(
        "run_date", "check_name", "status", F.col("n").cast("bigint").alias("rows_affected"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def with_trend(results: DataFrame, by: str, value: str, prev_name: str) -> DataFrame:
    """Adds the previous run's value and the pass rate so far, per check or dataset."""
    w = Window.partitionBy(by).orderBy("run_date")
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    passed = F.sum((F.col("status") == "PASS").cast("int")).over(wr)
    runs = F.count(F.lit(1)).over(wr)
    return results.withColumns({prev_name: F.lag(value).over(w), "pass_rate": passed / runs})


def schema_conformance(df: DataFrame, expected: StructType) -> DataFrame:
    """A DataFrame against an expected schema: missing, extra and mistyped columns, NULLs in required ones.

    Column presence and types come from the two schemas; NULLs in the
    expected non-nullable columns, and values that do not convert to the
    expected type, are counted in one aggregation over the data.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    spark = df.sparkSession
    checks, aggs = [], []
    for f in expected.fields:
        t = actual.get(f.name)
        status = "missing" if t is None else ("ok" if t == f.dataType else "mistyped")
        checks.append((f.name, f.dataType.simpleString(), t.simpleString() if t is not None else None, status,
                       not f.nullable))
        if t is not None:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(f.dataType).isNull()).alias(f"b_{f.name}"))
    for name, t in actual.items():
        if name not in expected.fieldNames():
            checks.append((name, None, t.simpleString(), "extra", False))
    cols = "field string, expected_type string, actual_type string, status string, required boolean"
    report = spark.createDataFrame(checks, cols)
    if not aggs:
        return report.withColumns({"null_rows": F.lit(None).cast("bigint"), "unconvertible_rows": F.lit(None).cast("bigint")})
    counts = df.agg(*aggs)
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.col(f"n_{f.name}").alias("null_rows"),
                 F.col(f"b_{f.name}").alias("unconvertible_rows"))
        for f in expected.fields if f.name in actual
    ])))
    return report.join(stacked, "field", "left")
