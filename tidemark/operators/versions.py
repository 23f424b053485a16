"""What changed in the Gold daily bars between two times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.clean import BAR_KEY, latest_valid_copy
from tidemark.operators.indicators import by_symbol, simple_return

COMPARED = ["open", "high", "low", "close", "volume", "daily_return"]


def gold_changes(typed: DataFrame, landed_before: Column) -> DataFrame:
    """Bars added or revised since the raw bars where ``landed_before`` holds were all there was.

    Both versions of a bar come from one aggregate of its raw copies.  A bar
    present only in the new version is skipped by the old version's returns.
    """
    keyed = typed.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    days = keyed.groupBy(*BAR_KEY).agg(latest_valid_copy(landed_before).alias("old"), latest_valid_copy().alias("new"))
    earlier = by_symbol().rowsBetween(Window.unboundedPreceding, -1)
    for v in ("old", "new"):
        previous = F.last(f"{v}.close", ignorenulls=True).over(earlier)
        days = days.withColumn(f"{v}_return", simple_return(F.col(f"{v}.close"), previous))

    def value(version: str, name: str) -> Column:
        return F.col(f"{version}_return") if name == "daily_return" else F.col(f"{version}.{name}")

    differing = F.filter(
        F.array(*[F.when(~value("old", c).eqNullSafe(value("new", c)), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull()
    )
    added = F.col("old").isNull()
    return days.where(F.col("new").isNotNull()).select(
        *BAR_KEY,
        F.when(added, F.lit("added")).otherwise(F.lit("revised")).alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close"), "old_return", "new_return",
    ).where((F.col("change") == "added") | (F.size("changed_columns") > 0))
