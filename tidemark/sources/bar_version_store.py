"""The stored table of bar versions: one new load at a time, and any past view by a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import bar_versions as bv
from tidemark.operators.clean import calendar_columns
from tidemark.sources import bar_files as bf
from tidemark.sources import tables

PARTITIONS = ["year", "month"]


def apply_load(landed: DataFrame, table: str) -> None:
    """Takes raw bar objects (path, body, landed_at) into the version table.

    Only the stored months that the objects belong to are read and replaced;
    raw files of earlier loads are not needed.  Loads may come late, in any order
    or again.  A stop half-way is finished by the next call.
    """
    spark = landed.sparkSession
    tables.create_if_absent(spark, table, schemas.BAR_VERSIONS, PARTITIONS)
    tables.finish_replacements(spark, table, PARTITIONS)
    new = tables.saved(calendar_columns(bv.landed_bars(bf.parse_bar_bodies(landed))), "landed_bars")
    # At most one entry for each month of the calendar; as literals they prune the stored folders.
    months = [r.month for r in new.select(F.make_date("year", "month", F.lit(1)).alias("month")).distinct().collect()]
    if not months:
        return
    stored = _read(spark, table).where(F.make_date("year", "month", F.lit(1)).isin(months)).drop("known_to")
    merged = calendar_columns(bv.bar_versions(stored.unionByName(new)))
    tables.replace_partitions(merged, table, PARTITIONS)


def _read(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.BAR_VERSIONS).parquet(table)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    return _read(spark, table).select(*bv.VERSION_COLUMNS)


def read_bars_at(spark: SparkSession, table: str, time: str) -> DataFrame:
    """The bars as they were known at ``time``."""
    return read_versions(spark, table).where(bv.known_at(time))
