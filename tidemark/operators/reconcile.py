"""Reconciliation of the raw, Silver and Gold bar layers.

Counts: WARN when more than 10.1% of raw keys did not reach Silver; FAIL,
overriding, when Gold has more rows than Silver.  Checksums: the rounded sum
of close x volume in Silver and Gold must agree within 0.1%.  A layer that
cannot be read counts -1.  Sums are taken as decimals so the result does not
depend on the order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit

WARN_LOSS = 0.101
CHECKSUM_TOLERANCE = 0.001
CHECKSUM_TYPE = "decimal(38,6)"

RECON_COLUMNS = [
    "dataset", "bronze_count", "silver_count", "gold_count", "silver_checksum",
    "gold_checksum", "status", "issues", "run_timestamp",
]


def checksum_term(close: Column | None = None, volume: Column | None = None) -> Column:
    """close x volume as an exact decimal term; NULL volume contributes nothing."""
    close = F.col("close") if close is None else close
    volume = F.col("volume") if volume is None else volume
    return F.when(volume.isNotNull(), (close * volume).try_cast(CHECKSUM_TYPE))


def rounded_checksum(total: Column) -> Column:
    return F.round(total, 2).cast("double")


def count_status(b: Column, s: Column, g: Column) -> tuple[Column, Column]:
    warn = (b > 0) & (s > 0) & ((b - s) / b > WARN_LOSS)
    fail = (s > 0) & (g > 0) & (g > s)
    status = F.when(fail, F.lit("FAIL")).when(warn, F.lit("WARN")).otherwise(F.lit("PASS"))
    issues = F.concat_ws(
        "; ",
        F.when(warn, F.format_string("bronze to silver loss %.2f%% over %.1f%%", (b - s) / b * 100, F.lit(WARN_LOSS * 100))),
        F.when(fail, F.format_string("gold has %d rows, more than silver's %d", g, s)),
    )
    return status, F.when(status != "PASS", issues)


def checksum_status(sc: Column, gc: Column) -> tuple[Column, Column]:
    both = sc.isNotNull() & gc.isNotNull() & (sc != 0) & (gc != 0)
    rel = F.abs(sc - gc) / F.greatest(F.abs(sc), F.lit(1.0))
    fail = both & (rel > CHECKSUM_TOLERANCE)
    status = F.when(fail, F.lit("FAIL")).otherwise(F.lit("PASS"))
    issues = F.when(fail, F.format_string("checksum differs by %.4f%%", rel * 100))
    return status, issues


def reconcile(bronze_keys: DataFrame | None, silver: DataFrame | None, gold: DataFrame | None,
              run_ts=None) -> DataFrame:
    """Two verdict rows, 'ohlcv' (counts) and 'ohlcv_checksum'; a missing layer counts -1.

    The layers' counts and checksums come from one aggregation over a
    tagged union of the layers, so layers derived from the same Silver plan
    share its shuffle instead of recomputing it.
    """
    parts = []
    if bronze_keys is not None:
        parts.append(bronze_keys.select(F.lit("b").alias("_layer"), F.lit(None).cast(CHECKSUM_TYPE).alias("_chk")))
    if silver is not None:
        parts.append(silver.select(F.lit("s").alias("_layer"), checksum_term().alias("_chk")))
    if gold is not None:
        parts.append(gold.select(F.lit("g").alias("_layer"), checksum_term().alias("_chk")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)

    def n(tag, present):
        return F.count_if(F.col("_layer") == tag) if present else F.lit(-1).cast("bigint")

    def chk(tag, present):
        if not present:
            return F.lit(None).cast("double")
        return rounded_checksum(F.sum(F.when(F.col("_layer") == tag, F.col("_chk"))))

    stats = tagged.agg(
        n("b", bronze_keys is not None).alias("bn"), n("s", silver is not None).alias("sn"),
        n("g", gold is not None).alias("gn"),
        chk("s", silver is not None).alias("sc"), chk("g", gold is not None).alias("gc"),
    )
    bc, sc, gc = F.col("bn"), F.col("sn"), F.col("gn")
    cs, cg = F.col("sc"), F.col("gc")
    st1, is1 = count_status(bc, sc, gc)
    st2, is2 = checksum_status(cs, cg)
    null_l, null_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("ohlcv").alias("dataset"), bc.alias("bronze_count"), sc.alias("silver_count"),
                 gc.alias("gold_count"), null_d.alias("silver_checksum"), null_d.alias("gold_checksum"),
                 st1.alias("status"), is1.alias("issues")),
        F.struct(F.lit("ohlcv_checksum").alias("dataset"), null_l.alias("bronze_count"), null_l.alias("silver_count"),
                 null_l.alias("gold_count"), cs.alias("silver_checksum"), cg.alias("gold_checksum"),
                 st2.alias("status"), is2.alias("issues")),
    )
    return stats.select(F.inline(rows)).withColumn("run_timestamp", ts_lit(run_ts)).select(*RECON_COLUMNS)


def strict_missing(raw_keys: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Every raw key absent from Silver ('silver') or only from Gold ('gold')."""
    s = silver.select("symbol", "trade_date").distinct().withColumn("_in_s", F.lit(True))
    g = gold.select("symbol", "trade_date").distinct().withColumn("_in_g", F.lit(True))
    j = raw_keys.join(s, ["symbol", "trade_date"], "left").join(g, ["symbol", "trade_date"], "left")
    missing_from = F.when(F.col("_in_s").isNull(), F.lit("silver")).when(F.col("_in_g").isNull(), F.lit("gold"))
    return j.select("symbol", "trade_date", missing_from.alias("missing_from")).where(F.col("missing_from").isNotNull())


def strict_verdict(counts: DataFrame) -> DataFrame:
    """PASS only when the three layer counts are equal and positive; a missing layer fails."""
    ok = (
        (F.col("bronze_count") > 0)
        & (F.col("bronze_count") == F.col("silver_count"))
        & (F.col("silver_count") == F.col("gold_count"))
    )
    return counts.withColumn("strict_status", F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")))


def replayed_reconciliation(raw_first_months: DataFrame, segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconciliation numbers at every monthly run, as if re-run on the data then known.

    ``raw_first_months`` has one row per raw key with the month it first
    landed; ``segments`` are Silver winner segments (see
    :func:`tidemark.operators.quality.winners_by_run`).  Gold holds the same
    rows as Silver, so its count and checksum follow Silver's.
    """
    from tidemark.operators.quality import replay_measures

    bronze_seg = raw_first_months.select(
        F.col("first_month").alias("run_month"), F.lit(None).cast("date").alias("end_month")
    )
    b = replay_measures(bronze_seg, runs, {"bronze": F.lit(1).cast("bigint")})
    s = replay_measures(segments, runs, {
        "silver": F.lit(1).cast("bigint"),
        "chk": F.coalesce(checksum_term(), F.lit(0).cast(CHECKSUM_TYPE)),
        "chk_rows": F.col("volume").isNotNull().cast("bigint"),
    })
    t = b.join(s.drop("run_date"), "run_month")
    bc, sc, gc = F.col("bronze"), F.col("silver"), F.col("silver")
    # A sum over no rows with a volume is NULL, as in a direct run.
    cs = F.when(F.col("chk_rows") > 0, rounded_checksum(F.col("chk")))
    st1, _ = count_status(bc, sc, gc)
    st2, _ = checksum_status(cs, cs)
    null_l, null_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("ohlcv").alias("dataset"), st1.alias("status"), bc.alias("bronze_count"), sc.alias("silver_count"),
                 gc.alias("gold_count"), null_d.alias("silver_checksum"), null_d.alias("gold_checksum")),
        F.struct(F.lit("ohlcv_checksum").alias("dataset"), st2.alias("status"), null_l.alias("bronze_count"),
                 null_l.alias("silver_count"), null_l.alias("gold_count"), cs.alias("silver_checksum"),
                 cs.alias("gold_checksum")),
    )
    return t.select("run_date", F.inline(rows))
