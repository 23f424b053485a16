"""Audits of the raw bar zone: inventory, landing, revisions, schema and completeness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.operators.calendar import missing_from_schedule
from tidemark.sources.tables import saved

PARSED_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "ingested_at"]


def latest_objects(objects: DataFrame) -> DataFrame:
    """One object per (symbol, trade day) from its paths, the latest load's, with the number of its ``loads``.

    ``objects`` carries ``path_symbol``, ``file_date`` and ``load_date``
    (see :func:`with_path_keys`).  Deterministic whatever the order in which
    loads arrive, so landing loads one by one or all at once agrees.
    """
    keyed = objects.where(F.col("path_symbol").isNotNull() & F.col("file_date").isNotNull())
    w = Window.partitionBy("path_symbol", "file_date")
    ranked = keyed.withColumns({
        "loads": F.count(F.lit(1)).over(w),
        "_rn": F.row_number().over(w.orderBy(F.col("load_date").desc_nulls_last(), F.col("path").desc())),
    }).where("_rn = 1")
    return ranked.drop("_rn")


def landing_latest(objects: DataFrame) -> DataFrame:
    """The landed zone: :func:`latest_objects` under their symbol and trade day."""
    return latest_objects(objects).select(
        F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date"),
        "load_date", "landed_at", "body", "loads",
    )


def file_inventory(objects: DataFrame) -> DataFrame:
    """Per symbol folder: files, bytes, loads and the spans of trade dates and landings."""
    return objects.groupBy(F.col("path_symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.octet_length("body")).cast("bigint").alias("total_bytes"),
        F.count_distinct("load_date").alias("loads"),
        F.min("file_date").alias("first_trade_date"),
        F.max("file_date").alias("last_trade_date"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def keyed_read(objects: DataFrame, symbol: str, trade_date: _dt.date | str) -> DataFrame:
    """The objects of one symbol and trade day across loads, the latest marked."""
    hit = objects.where((F.col("path_symbol") == F.lit(symbol)) & (F.col("file_date") == date_lit(trade_date)))
    latest = F.max("load_date").over(Window.partitionBy("path_symbol", "file_date"))
    return hit.select(
        "path", "load_date", "landed_at", "body",
        F.coalesce(F.col("load_date") == latest, F.lit(False)).alias("is_latest"),
    )


def ingest_run_summary(objects: DataFrame, universe: DataFrame) -> DataFrame:
    """Per load: files landed, expected watch-list symbols missing, unlisted symbols landed.

    One symbol's missing file does not affect the others: each load is
    summarised from the files it has.  Everything is derived from one stored
    aggregate of files per (load, symbol), so the raw zone is scanned once;
    missing symbols are found by :func:`missing_from_schedule`, without
    pairing every symbol with every load.
    """
    pairs = saved(objects.where(F.col("load_date").isNotNull()).groupBy(
        "load_date", F.col("path_symbol").alias("symbol")
    ).agg(F.count(F.lit(1)).alias("_files")), "landed-files")
    per_load = pairs.groupBy("load_date").agg(
        F.sum("_files").cast("bigint").alias("files"),
        F.count("symbol").alias("symbols_landed"),
    )
    landed = pairs.where(F.col("symbol").isNotNull()).select("load_date", "symbol")
    listed = universe.select("symbol", "added_on", "removed_on")
    missing, expected_landed = missing_from_schedule(landed, listed, per_load.select("load_date"), "load_date")
    unlisted = landed.join(listed.select("symbol"), "symbol", "left_anti")
    out = _schedule_summary(per_load, "load_date", missing, expected_landed, unlisted)
    return out.select(
        "load_date", "files", "symbols_landed", "symbols_expected", "missing_symbols",
        "missing_count", "unlisted_symbols",
    )


def _schedule_summary(per_slot, slot, missing, expected_landed, unlisted=None):
    empty = F.array().cast("array<string>")
    miss = missing.groupBy(slot).agg(
        F.sort_array(F.collect_list("symbol")).alias("missing_symbols"),
        F.count(F.lit(1)).alias("_missing"),
    )
    exp = expected_landed.groupBy(slot).agg(F.count(F.lit(1)).alias("_landed_expected"))
    out = per_slot.join(miss, slot, "left").join(exp, slot, "left")
    cols = [c for c in per_slot.columns]
    expected = (F.coalesce("_missing", F.lit(0)) + F.coalesce("_landed_expected", F.lit(0))).cast("bigint")
    out = out.select(
        *cols, expected.alias("symbols_expected"),
        F.coalesce("missing_symbols", empty).alias("missing_symbols"),
    )
    if unlisted is not None:
        unl = unlisted.groupBy(slot).agg(F.sort_array(F.collect_list("symbol")).alias("unlisted_symbols"))
        out = out.join(unl, slot, "left").withColumn(
            "unlisted_symbols", F.coalesce("unlisted_symbols", empty)
        )
    return out.withColumn("missing_count", F.size("missing_symbols").cast("bigint"))


def duplicate_keys(typed: DataFrame) -> DataFrame:
    """Raw (symbol, trade_date) keys landed more than once, before cleaning; NULL keys group."""
    g = typed.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("close").alias("distinct_closes"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return g.where(F.col("copies") > 1)


def completeness_profile(scanned: DataFrame, columns: list[str] = PARSED_COLUMNS) -> DataFrame:
    """NULL count and share for every parsed raw column, in one pass."""
    agg = scanned.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    stacked = agg.select(
        "total_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])),
    )
    share = F.when(F.col("total_rows") > 0, F.col("null_rows") / F.col("total_rows"))
    return stacked.select("column_name", "null_rows", "total_rows", share.alias("null_share"))


def revisions(valid_rows: DataFrame) -> DataFrame:
    """Bars whose valid values changed between the loads that landed them.

    ``valid_rows`` are typed, valid raw bars with ``load_date`` and ``path``.
    The first load's row and Silver's winner are both picked by aggregation
    over structs, so each key is reduced without a second pass.
    """
    first_key = F.struct(F.col("load_date"), F.col("path"))
    g = valid_rows.groupBy("symbol", "trade_date").agg(
        F.count_distinct("load_date").alias("loads"),
        F.min_by(F.struct("load_date", "close", "volume"), first_key).alias("first"),
        F.max_by(
            F.struct("close", "volume"),
            F.struct(F.col("ingested_at").isNotNull(), F.col("ingested_at"), F.col("path")),
        ).alias("final"),
    )
    g = g.where(F.col("loads") >= 2)
    return g.select(
        "symbol", "trade_date", "loads",
        F.col("first.load_date").alias("first_load"),
        F.col("first.close").alias("first_close"),
        F.col("final.close").alias("final_close"),
        (F.col("final.close") - F.col("first.close")).alias("close_change"),
        (~F.col("first.volume").eqNullSafe(F.col("final.volume"))).alias("volume_changed"),
    )




# The expected raw bar fields and their JSON types; symbol, date and close are required.
EXPECTED_FIELDS = [
    ("date", "string"), ("symbol", "string"), ("ingested_at", "string"),
    ("open", "number"), ("high", "number"), ("low", "number"), ("close", "number"),
    ("volume", "number"),
]
REQUIRED_FIELDS = ["symbol", "date", "close"]


def schema_report(objects: DataFrame, fields: DataFrame) -> DataFrame:
    """Bodies against the expected bar schema: missing, extra, mistyped and null fields.

    ``objects`` has ``path`` and ``is_corrupt`` per landed object; ``fields``
    one row per (path, field) of parsable bodies with ``is_null`` and
    ``kinds`` (see :func:`body_fields`).  Counting per field aggregates
    map-side, so a field present in every body does not gather its rows in
    one task.
    """
    spark = objects.sparkSession
    expected = spark.createDataFrame(EXPECTED_FIELDS, "field string, expected string")
    totals = objects.agg(
        F.count_if(~F.col("is_corrupt")).alias("parsable"),
        F.count_if(F.col("is_corrupt")).alias("corrupt"),
    )
    stats = fields.join(F.broadcast(expected), "field", "left").groupBy("field").agg(
        F.count(F.lit(1)).alias("present_rows"),
        F.count_if("is_null").alias("null_rows"),
        F.count_if(
            F.col("expected").isNotNull()
            & F.exists("kinds", lambda k: (k != F.col("expected")) & (k != "null"))
        ).alias("mistyped_rows"),
    )
    all_fields = expected.join(stats, "field", "full")
    required = F.col("field").isin(*REQUIRED_FIELDS)
    body_rows = all_fields.select(
        "field", "expected",
        F.coalesce("present_rows", F.lit(0)).cast("bigint").alias("present_rows"),
        (totals.select("parsable").scalar() - F.coalesce("present_rows", F.lit(0))).cast("bigint").alias("missing_rows"),
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("mistyped_rows", F.lit(0)).cast("bigint").alias("mistyped_rows"),
        required.alias("required"),
    )
    corrupt_row = totals.select(
        F.lit("_corrupt").alias("field"), F.lit(None).cast("string").alias("expected"),
        F.lit(0).cast("bigint").alias("present_rows"), F.col("corrupt").cast("bigint").alias("missing_rows"),
        F.lit(0).cast("bigint").alias("null_rows"), F.lit(0).cast("bigint").alias("mistyped_rows"),
        F.lit(False).alias("required"),
    )
    return body_rows.unionByName(corrupt_row)


def profile_ingest_summary(profiles: DataFrame, universe: DataFrame) -> DataFrame:
    """Per snapshot: expected companies not fetched, sparse and surplus profiles.

    Snapshot dates are compared as text, so listing dates are turned into
    ISO text for the comparison.  Everything is derived from one aggregate
    of profile rows per (snapshot, symbol).
    """
    sparse = F.col("shortName").isNull() & F.col("trailingPegRatio").isNull()
    pairs = profiles.groupBy("snapshot_date", "symbol").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(sparse.cast("int")).alias("_sparse")
    )
    per_snap = pairs.groupBy("snapshot_date").agg(
        F.sum("_rows").cast("bigint").alias("_rows"),
        F.count("symbol").alias("fetched"),
        F.count(F.when(F.col("_sparse") == 1, F.col("symbol"))).alias("sparse"),
    )
    landed = pairs.where(F.col("symbol").isNotNull()).select("snapshot_date", "symbol")
    listed = universe.select(
        "symbol", F.col("added_on").cast("string").alias("added_on"), F.col("removed_on").cast("string").alias("removed_on")
    )
    missing, expected_landed = missing_from_schedule(landed, listed, per_snap.select("snapshot_date"), "snapshot_date")
    out = _schedule_summary(per_snap, "snapshot_date", missing, expected_landed)
    return out.select(
        "snapshot_date", F.col("symbols_expected").alias("expected"), "fetched", "missing_symbols",
        "sparse", (F.col("_rows") - F.col("fetched")).alias("surplus_rows"),
    )
