"""Reading input tables from a folder, and the writers of the lake's tables.

Plain Parquet tables are used: no table format is assumed.  Dynamic
partition overwrite replaces exactly the partitions present in the written
DataFrame; it is not atomic across partitions, so a failed write must be
re-run (every job here is idempotent on its input).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import new_run_folder

# Inside a table's folder; readers skip names with an underscore.
REPLACEMENTS = "_replacements"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files, not a single file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        return _exists(spark, path)
    except Exception:
        return os.path.exists(path)


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Creates an empty typed (optionally partitioned) table once."""
    if table_exists(spark, path):
        return
    w = spark.createDataFrame([], schema).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)



def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back, for jobs that use it several times."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replaces only the partitions present in ``df``; others stay as they were.

    Rows are rebalanced by the partition columns first, so each partition is
    written by few tasks instead of every task writing a small file into it;
    adaptive execution splits a partition that is too large for one task and
    merges small ones, so a big month never funnels into a single writer.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it does not exist."""
    if not table_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return [f.getPath().getName() for f in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def note(spark: SparkSession, path: str, text: str = "") -> None:
    """Creates a small new file, in one step."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replaces the partitions present in ``df``, which may read the table itself; safe to stop at any time.

    The rows are first written to a fresh folder, and the table notes it.
    Only then are partitions swapped.  If that stops half-way, with old files
    gone and new ones missing, :func:`finish_replacements` swaps them again.
    """
    spark = df.sparkSession
    stage = new_run_folder(spark, "stage")
    df.write.parquet(stage)
    noted = f"{path}/{REPLACEMENTS}/{stage.rsplit('/', 1)[-1]}"
    note(spark, f"{noted}.staged", stage)
    overwrite_partitions(spark.read.schema(df.schema).parquet(stage), path, partition_by)
    note(spark, f"{noted}.done")


def finish_replacements(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Finishes replacements of a table that were stopped, oldest first.  Call it before reading the table to change it."""
    folder = f"{path}/{REPLACEMENTS}"
    if not table_exists(spark, folder):
        return
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = sorted((f.getModificationTime(), f.getPath().getName()) for f in files)
    done = {name.removesuffix(".done") for _, name in names if name.endswith(".done")}
    for _, name in names:
        noted = name.removesuffix(".staged")
        if name.endswith(".staged") and noted not in done:
            stage = spark.read.text(f"{folder}/{name}").first()[0]
            overwrite_partitions(spark.read.parquet(stage), path, partition_by)
            note(spark, f"{folder}/{noted}.done")


def overwrite_all(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the whole table, so no stale partition survives."""
    w = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    w = w.option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
