"""Session settings and the shared work folder.

All timestamps in this library are UTC.  Jobs call :func:`use_utc` so that
ISO strings without a zone are read as UTC and dates are cut in UTC.

Intermediate tables and streaming checkpoints are written below the shared
folder that the cluster names in ``spark.checkpoint.dir``.  A local session
without that setting (tests, a laptop) gets a fresh temporary folder; a
cluster session without it is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "so that intermediate tables survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root, unique to this run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock(run_ts: _dt.datetime | str | None = None) -> _dt.datetime:
    """The one clock of a run: the given time, or now, in naive UTC."""
    if run_ts is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per context).

    Jobs that run Python on executors (Arrow-batched pandas functions) call
    this; it is the same mechanism as ``spark-submit --py-files``.  When the
    package is installed on the cluster's Python already, shipping it again
    is harmless.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = os.path.join(out_dir, "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._tidemark_shipped = True


def scale_settings(executors: int, cores_per_executor: int, input_bytes: int) -> dict[str, str]:
    """Suggested session settings for a cluster run over ``input_bytes`` of input.

    Shuffle partitions start at about 200 MB of input each (adaptive
    execution coalesces small ones and splits skewed ones at run time);
    scan splits stay at 256 MB; broadcasts are decided at run time from
    measured sizes, capped at 64 MB.
    """
    slots = executors * cores_per_executor
    partitions = max(slots * 2, input_bytes // (200 << 20))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
