"""Company profile landing: the latest profile per symbol with a sparse flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fifteen profile fields kept when a profile is landed.
KEPT_FIELDS = [
    "shortName", "longName", "sector", "industry", "exchange", "currency", "country", "state",
    "city", "fullTimeEmployees", "marketCap", "longBusinessSummary", "website", "ipoYear",
    "snapshot_date",
]


def is_sparse() -> Column:
    """A profile without a short name and without a PEG ratio is sparse."""
    return F.col("shortName").isNull() & F.col("trailingPegRatio").isNull()


def land_latest(profiles: DataFrame) -> DataFrame:
    """One profile per symbol: the latest ingested, sparse ones flagged, not dropped."""
    w = Window.partitionBy("symbol").orderBy(
        F.col("ingested_at").try_cast("timestamp").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("snapshot_date").desc_nulls_last(),
        F.xxhash64(*KEPT_FIELDS).desc(),
    )
    latest = profiles.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select("symbol", *KEPT_FIELDS, "ingested_at", is_sparse().alias("is_sparse"))
