"""Raw-zone audit jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bronze, clean, layer_audit
from tidemark.plans import bars, companies
from tidemark.sources import bar_files as bf
from tidemark.sources.tables import saved


def objects(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar objects with load date, symbol folder and file date from their paths."""
    return bf.with_path_keys(bars.raw_bars(spark, root))


def typed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Parsed raw bars with trade_date and ingested_at typed, nothing dropped."""
    return clean.type_bars(bars.parsed_bars(spark, root))


def bar_landing_latest(spark: SparkSession, root: str) -> DataFrame:
    """One landed object per symbol and trade day: the latest load wins."""
    return bronze.landing_latest(objects(spark, root))


def bronze_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """File counts, bytes, loads and date spans per symbol folder."""
    return bronze.file_inventory(objects(spark, root))


def bronze_keyed_read(spark: SparkSession, root: str, symbol: str = "XQIDX", trade_date: str = "2025-06-02") -> DataFrame:
    """The landed objects of one symbol and trade day across loads."""
    return bronze.keyed_read(objects(spark, root), symbol, trade_date)


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load: files, expected symbols that landed nothing, landed symbols not listed."""
    return bronze.ingest_run_summary(objects(spark, root), bars.universe(spark, root))


def bronze_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw bar keys landed more than once, with copies and distinct closes."""
    return bronze.duplicate_keys(typed_bars(spark, root))


def bronze_completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and shares of every parsed raw column."""
    return bronze.completeness_profile(bars.bar_file_scan(spark, root))


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Raw bodies against the expected bar schema."""
    raw = bars.raw_bars(spark, root)
    objs = bf.body_objects(raw.select("path", "body")).select("path", F.col("_obj").isNull().alias("is_corrupt"))
    return bronze.schema_report(objs, bf.body_fields(raw))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose valid values changed between the loads that landed them."""
    valid = typed_bars(spark, root).where(clean.valid_bar())
    return bronze.revisions(valid)


def company_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per profile snapshot: companies not fetched, sparse and duplicated profiles."""
    return bronze.profile_ingest_summary(companies.raw_profiles(spark, root), bars.universe(spark, root))


def bar_layer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose Silver values are not those of the raw file landed last: lost, extra or changed."""
    values = ["open", "high", "low", "close", "volume"]
    latest = saved(bronze.latest_objects(objects(spark, root)).select("path", "body"), "latest-objects")
    raw = bf.with_path_keys(bf.parse_bar_bodies(latest)).select(F.col("path_symbol").alias("symbol"), F.col("file_date").alias("trade_date"), *values)
    silver = bars.silver_ohlcv_build(spark, root).select("symbol", "trade_date", *values)
    differing = layer_audit.differing_rows(saved(raw, "latest-bars"), saved(silver, "silver-bars"), ["symbol", "trade_date"], values)
    return differing.select("symbol", "trade_date", "difference", "changed_columns",
                            F.col("left.close").alias("raw_close"), F.col("right.close").alias("silver_close"))
