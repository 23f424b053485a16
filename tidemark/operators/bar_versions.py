"""Every version of each daily bar, with the times between which it was known.

A raw file becomes the bar of its key when it lands, if it is valid and comes
before all files landed so far in Silver's order.  A file that does not win then
never will, since more files can only put more before it.  So the winners found
so far are all that is needed to take in further files, in whatever order they
come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.operators.clean import BAR_KEY, type_bars, valid_bar

VALUES = ["open", "high", "low", "close", "volume"]
VERSION_COLUMNS = [*BAR_KEY, "known_from", "known_to", *VALUES, "ingested_at", "path"]


def landed_bars(parsed: DataFrame) -> DataFrame:
    """Valid bars of parsed raw files, each known from when its file landed."""
    return type_bars(parsed).where(valid_bar()).select(*BAR_KEY, F.col("landed_at").alias("known_from"), *VALUES, "ingested_at", "path")


def bar_versions(candidates: DataFrame) -> DataFrame:
    """The versions that ``candidates`` give: landed bars, earlier versions, or both; repeats change nothing.

    Files of one key that landed together are reduced to the best before the
    shuffle; what remains per key is bounded by the number of loads.
    """
    bar = F.struct("ingested_at", "path", *VALUES)  # greatest where clean.latest_first puts it first
    best = candidates.groupBy(*BAR_KEY, "known_from").agg(F.max(bar).alias("bar"))
    in_time = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    winners = best.withColumn("so_far", F.max("bar").over(in_time)).where("bar.path = so_far.path")
    # One path can land twice; only its first landing begins a version.
    winners = winners.withColumn("before", F.lag("bar.path").over(in_time)).where("before IS NULL OR before <> bar.path")
    return winners.withColumn("known_to", F.lead("known_from").over(in_time)).select(*BAR_KEY, "known_from", "known_to", "bar.*").select(*VERSION_COLUMNS)


def known_at(time: str | Column) -> Column:
    """Whether a version was the known one at ``time``."""
    t = ts_lit(time) if isinstance(time, str) else time
    return (F.col("known_from") <= t) & (F.col("known_to").isNull() | (F.col("known_to") > t))
