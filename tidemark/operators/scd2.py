"""The versioned company dimension (slowly changing dimension, type 2).

A version is valid over the half-open interval ``[effective_from,
effective_to)``; the open version has ``effective_to`` NULL and
``is_current`` true.  A snapshot row opens a new version only when the MD5
fingerprint of the six tracked attributes differs from the open version's;
untracked columns (market cap, head count, ...) keep the values of the
snapshot that opened the version.  Keys absent from a snapshot are left
alone: there are no deletes.

The full history is computed in one pass: per symbol, snapshots in date
order, a version starts wherever the fingerprint differs from the previous
snapshot's.  The incremental merge applies one snapshot to an existing
history with joins, and gives the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, md5_of, ts_lit

# The six attributes whose change opens a new version, in fingerprint order.
TRACKED = ["short_name", "sector", "industry", "exchange", "currency", "country"]
# The same six under the vendor's profile key names.
TRACKED_RAW = ["shortName", "sector", "industry", "exchange", "currency", "country"]

# Vendor profile keys renamed to dimension column names.
RENAMES = {
    "shortName": "short_name",
    "longName": "long_name",
    "fullTimeEmployees": "full_time_employees",
    "marketCap": "market_cap",
    "longBusinessSummary": "business_summary",
}

ATTRIBUTES = [
    "short_name", "long_name", "sector", "industry", "exchange", "currency", "country",
    "state", "city", "full_time_employees", "market_cap", "business_summary", "website",
]
DIM_COLUMNS = [
    "symbol", *ATTRIBUTES, "effective_from", "effective_to", "is_current",
    "record_hash", "snapshot_date", "processed_at",
]


def record_hash(cols: list[str] = TRACKED) -> Column:
    """MD5 hex of the tracked values joined by '|', NULL as the empty string."""
    return md5_of(cols, "|")


def hash_profiles(profiles: DataFrame) -> DataFrame:
    """One fingerprint per raw profile row, copies kept."""
    return profiles.select("symbol", "snapshot_date", "ingested_at", record_hash(TRACKED_RAW).alias("record_hash"))


def conform_profiles(profiles: DataFrame) -> DataFrame:
    """Dimension column names and types, with the fingerprint and parsed dates."""
    out = profiles.withColumnsRenamed(RENAMES)
    return out.select(
        "symbol",
        *[F.col(c).try_cast("int").alias(c) if c == "full_time_employees" else F.col(c) for c in ATTRIBUTES],
        F.col("snapshot_date").try_cast("date").alias("snapshot_date"),
        F.col("ingested_at").try_cast("timestamp").alias("ingested_ts"),
        record_hash(TRACKED).alias("record_hash"),
    )


def latest_per_snapshot(conformed: DataFrame) -> DataFrame:
    """Each symbol's latest-ingested row within each snapshot date.

    Exact copies collapse to one row; between different rows with the same
    ingestion time the greater fingerprint wins, so reruns agree.
    """
    w = Window.partitionBy("symbol", "snapshot_date").orderBy(
        F.col("ingested_ts").desc_nulls_last(), F.col("record_hash").desc(), F.col("market_cap").desc_nulls_last()
    )
    return conformed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def full_history(snapshots: DataFrame, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """The whole history from deduplicated snapshots, applied in date order.

    Each run is dated by its snapshot date.  One shuffle by symbol; a
    symbol's rows are bounded by the number of snapshots.
    """
    w = Window.partitionBy("symbol").orderBy("snapshot_date")
    prev = F.lag("record_hash").over(w)
    starts = snapshots.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("record_hash"))
    )
    starts = starts.withColumn("effective_from", F.col("snapshot_date"))
    nxt = F.lead("effective_from").over(Window.partitionBy("symbol").orderBy("effective_from"))
    versions = starts.withColumn("effective_to", nxt).withColumns({
        "is_current": F.col("effective_to").isNull(),
        "processed_at": ts_lit(run_ts),
    })
    return versions.select(*DIM_COLUMNS)


def classify(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """new / changed / unchanged for each symbol of one deduplicated snapshot."""
    current = history.where(F.col("is_current")).select("symbol", F.col("record_hash").alias("old_hash"))
    j = snapshot.select("symbol", F.col("record_hash").alias("new_hash")).join(current, "symbol", "left")
    change = (
        F.when(F.col("old_hash").isNull(), F.lit("new"))
        .when(F.col("old_hash") != F.col("new_hash"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("symbol", change.alias("change"), "old_hash", "new_hash")


def merge_snapshot(history: DataFrame, snapshot: DataFrame, run_date: _dt.date | str,
                   run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """The history after applying one deduplicated snapshot on ``run_date``.

    Changed keys get their open version closed at ``run_date``; new and
    changed keys get a version opened at ``run_date``.  The result is a new
    DataFrame to be written once, to a fresh location.
    """
    d = date_lit(run_date)
    current = history.where(F.col("is_current")).select("symbol", F.col("record_hash").alias("_old"))
    incoming = snapshot.join(current, "symbol", "left")
    opens = incoming.where(F.col("_old").isNull() | (F.col("_old") != F.col("record_hash")))
    changed = incoming.where(F.col("_old").isNotNull() & (F.col("_old") != F.col("record_hash"))).select(
        "symbol", F.lit(True).alias("_changed")
    )
    kept = history.join(changed, "symbol", "left")
    expire = F.coalesce(F.col("_changed"), F.lit(False)) & F.col("is_current")
    kept = kept.withColumns({
        "effective_to": F.when(expire, d).otherwise(F.col("effective_to")),
        "is_current": F.when(expire, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*DIM_COLUMNS)
    opened = opens.withColumns({
        "effective_from": d,
        "effective_to": F.lit(None).cast("date"),
        "is_current": F.lit(True),
        "processed_at": ts_lit(run_ts),
    }).select(*DIM_COLUMNS)
    return kept.unionByName(opened)


def insert_snapshot(history: DataFrame, snapshot: DataFrame, following: DataFrame,
                    run_ts: _dt.datetime | str | None = None) -> DataFrame:
    """The history with one deduplicated snapshot put in at its own date, however late it arrives.

    ``following`` holds each symbol's next snapshot after it, where there is one.
    Between two versions all snapshots have the same fingerprint, so the
    versions, the snapshot and the one after it tell where versions begin and end:
    an interval may be split, or two joined.  Symbols absent from the
    snapshot keep their rows, and versions that stay the same keep their
    processing time.
    """
    columns = ["symbol", *ATTRIBUTES, "record_hash", "snapshot_date"]
    given = snapshot.select(*columns).unionByName(following.select(*columns))
    touched = history.join(snapshot.select("symbol"), "symbol", "left_semi")
    others = touched.select(*columns).join(given, ["symbol", "snapshot_date"], "left_anti")
    same = ["symbol", "effective_from", "effective_to", "record_hash", "market_cap"]
    before = touched.select(*[F.col(c).alias(f"_{c}") for c in [*same, "processed_at"]])
    after = full_history(others.unionByName(given), run_ts)
    is_same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    spliced = after.join(before, is_same, "left").withColumn("processed_at", F.coalesce("_processed_at", "processed_at"))
    return history.join(snapshot.select("symbol"), "symbol", "left_anti").select(*DIM_COLUMNS).unionByName(spliced.select(*DIM_COLUMNS))


def history_effects(before: DataFrame, after: DataFrame) -> DataFrame:
    """The versions of two histories, each marked as added, removed, changed or kept (processing times aside)."""
    key = ["symbol", "effective_from"]
    compared = [c for c in DIM_COLUMNS if c not in [*key, "processed_at"]]

    def side(history: DataFrame, name: str) -> DataFrame:
        return history.select(*key, F.struct(*DIM_COLUMNS).alias(name))

    both = side(before, "before").join(side(after, "after"), key, "full")
    differs = ~F.struct(*[f"before.{c}" for c in compared]).eqNullSafe(F.struct(*[f"after.{c}" for c in compared]))
    effect = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(differs, "changed").otherwise("kept"))
    return both.select(effect.alias("effect"), F.coalesce("after", "before").alias("row")).select("row.*", "effect")


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def change_log(history: DataFrame, tracked: list[str] = TRACKED) -> DataFrame:
    """One row per tracked attribute that differs between consecutive versions."""
    w = Window.partitionBy("symbol").orderBy("effective_from")
    prev = history.select(
        "symbol", "effective_from",
        *[F.col(c) for c in tracked],
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in tracked],
        F.lag("effective_from").over(w).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull())
    pairs = F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value"))
        for c in tracked
    ])
    exploded = prev.select("symbol", F.col("effective_from").alias("changed_on"), F.inline(pairs))
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def history_audit(history: DataFrame) -> DataFrame:
    """Per symbol: versions, open versions, overlapping and non-adjacent versions.

    Overlaps are counted with a sweep over interval start and end events
    (ends first at equal times, since intervals are half-open): each start
    overlaps every interval still active at that moment.  No pairs of
    versions are formed.
    """
    h = history.select("symbol", "effective_from", "effective_to", "is_current")
    nonempty = h.where(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")))
    events = nonempty.select(
        "symbol", F.explode(F.array(
            F.struct(F.col("effective_from").alias("t"), F.lit(1).alias("order"), F.lit(1).alias("delta")),
            F.struct(F.col("effective_to").alias("t"), F.lit(0).alias("order"), F.lit(-1).alias("delta")),
        )).alias("e")
    ).select("symbol", "e.*").where(F.col("t").isNotNull())
    w = Window.partitionBy("symbol").orderBy("t", "order").rowsBetween(Window.unboundedPreceding, -1)
    active_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    overlaps = (
        events.withColumn("_active", active_before)
        .where(F.col("delta") == 1)
        .groupBy("symbol")
        .agg(F.sum("_active").cast("bigint").alias("overlaps"))
    )
    wv = Window.partitionBy("symbol").orderBy("effective_from", F.col("effective_to").asc_nulls_last())
    gaps = h.withColumn("_prev_to", F.lag("effective_to").over(wv)).withColumn(
        "_n", F.row_number().over(wv)
    ).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if((F.col("_n") > 1) & ~F.col("effective_from").eqNullSafe(F.col("_prev_to"))).alias("gaps"),
        F.min("effective_from").alias("first_from"),
        F.max("effective_from").alias("last_from"),
    )
    out = gaps.join(overlaps, "symbol", "left").withColumn("overlaps", F.coalesce("overlaps", F.lit(0)).cast("bigint"))
    return out.select("symbol", "versions", "current_versions", "overlaps", "gaps", "first_from", "last_from")


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, fact_date: str,
               cols: list[str], valid_from: str = "effective_from", valid_to: str = "effective_to") -> DataFrame:
    """Attaches to each fact the version valid on its date, or NULLs.

    The versions of one key must not overlap (as in any type 2 history; see
    :func:`history_audit`); gaps and empty intervals are allowed.  Versions
    and facts of one key are merged into a single date order
    (versions first on equal dates, empty intervals before the interval that
    replaces them) and each fact takes the last version seen, then drops it
    when its date reaches the version's end.  Work is linear in rows; no
    fact is paired with every version.
    """
    fact_cols = facts.columns
    v = versions.select(
        F.col(key), F.col(valid_from).alias("_t"), F.lit(0).alias("_kind"),
        F.col(valid_to).alias("_end"),
        F.struct(F.col(valid_to).alias("_to"), *[F.col(c) for c in cols]).alias("_v"),
    )
    f = facts.select(
        *[F.col(c) for c in fact_cols], F.col(fact_date).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias("_end"),
    )
    u = f.unionByName(v, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy("_t", "_kind", F.col("_end").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = u.withColumn("_last", F.last("_v", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    valid = F.col("_last").isNotNull() & (F.col("_last._to").isNull() | (F.col(fact_date) < F.col("_last._to")))
    return u.select(*[F.col(c) for c in fact_cols], *[F.when(valid, F.col(f"_last.{c}")).alias(c) for c in cols])
