"""Which rows of two layers differ, found by comparing digests before rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _digests(rows: DataFrame, key: list[str], values: list[str], name: str) -> DataFrame:
    """Rows and the sum of their hashes per bucket of keys; the order of rows does not matter."""
    # A hash passes over NULLs, so where they are counts too.
    hashed = F.xxhash64(*key, *values, *[F.col(v).isNull() for v in values]).cast("decimal(20,0)")
    return rows.groupBy("bucket").agg(F.struct(F.count(F.lit(1)), F.sum(hashed)).alias(name))


def differing_rows(left: DataFrame, right: DataFrame, key: list[str], values: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows with one key that two tables do not share: ``difference``, ``changed_columns``, and both sides as structs.

    Keys are dealt into buckets by their hash, and each side sends one digest per
    bucket.  Only rows of buckets whose digests differ are joined, so equal
    tables need no join of rows.  ``difference`` is ``lost`` for a key of ``left``
    only, ``extra`` for one of ``right`` only, else ``changed``.  Keys are unique
    in both tables, which are read twice.
    """
    sides = {n: df.select(*key, *values, F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket")) for n, df in (("left", left), ("right", right))}
    both = _digests(sides["left"], key, values, "l").join(_digests(sides["right"], key, values, "r"), "bucket", "full")
    unequal = both.where(~F.col("l").eqNullSafe(F.col("r"))).select("bucket")
    rows = {n: df.join(F.broadcast(unequal), "bucket", "left_semi").select(*key, F.struct(*values).alias(n)) for n, df in sides.items()}
    joined = rows["left"].join(rows["right"], key, "full")
    is_lost, is_extra = F.col("right").isNull(), F.col("left").isNull()
    changed = F.filter(F.array(*[
        F.when(~is_lost & ~is_extra & ~F.col(f"left.{v}").eqNullSafe(F.col(f"right.{v}")), F.lit(v)) for v in values]), lambda v: v.isNotNull())
    difference = F.when(is_lost, "lost").when(is_extra, "extra").otherwise("changed")
    return joined.select(*key, difference.alias("difference"), changed.alias("changed_columns"), "left", "right").where(
        is_lost | is_extra | (F.size("changed_columns") > 0))
