"""Storage of the company history: each new history written once, then published.

A history is never rewritten in place.  Each merge writes the complete new
history to a fresh version folder (one write job); only then is a marker
file added under ``_published/`` naming that version.  Markers are named so
that the newest sorts last, and readers follow the newest marker, so they
see either the old or the new history, never a mix.  Nothing is deleted:
older versions stay until a retention job outside this library removes them.

Snapshots are kept next to the history, since one that arrives late needs the
one after it: where it changed nothing, the history does not tell its values.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.operators import clean, scd2
from tidemark.sources.tables import saved

MARKERS = "_published"
SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def published_version(spark: SparkSession, root: str) -> str | None:
    """The version folder named by the newest marker, or None before the first publish."""
    fs, p = _fs(spark, f"{root}/{MARKERS}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    names = [n for n in names if n.startswith("version=")]
    return names[-1] if names else None


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The published history, or None before the first publish."""
    from tidemark.schemas import COMPANY_DIM

    version = published_version(spark, root)
    if version is None:
        return None
    cols = [f.name for f in COMPANY_DIM.fields]
    return spark.read.schema(COMPANY_DIM).parquet(f"{root}/{version}").select(*cols)


def publish_history(spark: SparkSession, history: DataFrame, root: str) -> str:
    """Writes ``history`` to a new version folder, partitioned by is_current, then publishes it."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"version={stamp}-{uuid.uuid4().hex[:8]}"
    history.write.mode("errorifexists").partitionBy("is_current").parquet(f"{root}/{version}")
    fs, marker = _fs(spark, f"{root}/{MARKERS}/{version}")
    fs.create(marker, False).close()
    return version


def keep_snapshots(conformed: DataFrame, root: str) -> None:
    """Adds conformed profile rows to the stored snapshots; rows added twice count once."""
    conformed.write.mode("append").partitionBy("snapshot_date").parquet(f"{root}/{SNAPSHOTS}")


def apply_snapshot(spark: SparkSession, conformed: DataFrame, snapshot_date: _dt.date | str, root: str,
                   run_ts: _dt.datetime | str | None = None) -> bool:
    """Puts the snapshot of one date into the stored history, whether it is the newest or arrives late.

    The new history is published in one step, and only if it differs; returns
    whether it does.  Snapshots may be applied in any order, or again.
    """
    keep_snapshots(conformed.where(F.col("snapshot_date") == date_lit(snapshot_date)), root)
    stored = spark.read.schema(conformed.schema).parquet(f"{root}/{SNAPSHOTS}").where(F.col("snapshot_date") >= date_lit(snapshot_date))
    stored = scd2.latest_per_snapshot(stored)
    snapshot = stored.where(F.col("snapshot_date") == date_lit(snapshot_date))
    later = stored.where(F.col("snapshot_date") > date_lit(snapshot_date)).join(snapshot.select("symbol"), "symbol", "left_semi")
    following = clean.keep_latest(later, ["symbol"], [F.col("snapshot_date").asc()])
    history = read_history(spark, root)
    if history is None:
        publish_history(spark, scd2.full_history(snapshot, run_ts), root)
        return True
    new = saved(scd2.insert_snapshot(history, snapshot, following, run_ts), "history")
    if scd2.history_effects(history, new).where("effect <> 'kept'").isEmpty():
        return False
    publish_history(spark, new, root)
    return True
