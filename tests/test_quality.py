"""Quality checks, the gate and reconciliation verdicts."""

import datetime as dt
from tidemark.operators import reconcile


COUNT_CASES = [
    (1000, 999, 999, "PASS", "FAIL"),
    (1000, 900, 900, "PASS", "FAIL"),
    (1000, 898, 898, "WARN", "FAIL"),
    (1000, 800, 801, "FAIL", "FAIL"),
    (1000, 1000, 1, "PASS", "FAIL"),
    (-1, -1, -1, "PASS", "FAIL"),
    (1000, 1000, 1000, "PASS", "PASS"),
]


def test_count_verdicts(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([c[:3] for c in COUNT_CASES], "bronze_count bigint, silver_count bigint, gold_count bigint")
    status, issues = reconcile.count_status(F.col("bronze_count"), F.col("silver_count"), F.col("gold_count"))
    out = reconcile.strict_verdict(df.withColumns({"status": status, "issues": issues}))
    got = [(r["bronze_count"], r["silver_count"], r["gold_count"], r["status"], r["strict_status"]) for r in out.collect()]
    assert got == COUNT_CASES
    two = [r for r in out.collect() if r["gold_count"] == 801][0]
    assert two["issues"].count(";") == 1
