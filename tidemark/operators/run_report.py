"""The report that a daily run gives its operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators import quality, reconcile


def run_report(checks: DataFrame, recon: DataFrame, checked: DataFrame, missing: DataFrame, run_ts=None) -> DataFrame:
    """One row: layer counts, quarantined and lost bars, the tally of checks and both verdicts.

    ``checks`` is a :func:`quality.suite`, ``recon`` a :func:`reconcile.reconcile`,
    ``checked`` a :func:`clean.quarantine` and ``missing`` a
    :func:`reconcile.strict_missing` of the same run.
    """
    worst = F.max_by("status", F.array_position(F.array(F.lit("PASS"), F.lit("WARN"), F.lit("FAIL")), F.col("status")))
    verdict = reconcile.strict_verdict(recon.agg(
        *[F.max(c).alias(c) for c in ("bronze_count", "silver_count", "gold_count")], worst.alias("recon_status"),
    ))
    tally = quality.gate(checks)
    return verdict.select(
        ts_lit(run_ts).alias("run_timestamp"), "bronze_count", "silver_count", "gold_count",
        checked.agg(F.count_if(~F.col("is_valid")).alias("n")).scalar().alias("quarantined"),
        missing.agg(F.count(F.lit(1)).alias("n")).scalar().alias("lost_keys"),
        tally.select("passed").scalar().alias("checks_passed"),
        tally.select("failed").scalar().alias("checks_failed"),
        tally.select("failed_checks").scalar().alias("failed_checks"),
        "recon_status", "strict_status",
    )
