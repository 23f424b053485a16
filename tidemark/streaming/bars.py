"""Silver bars kept current from raw bar files arriving as a stream."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import schemas
from tidemark.functions.columns import ts_lit
from tidemark.operators import clean
from tidemark.session import use_utc
from tidemark.sources import bar_files as bf
from tidemark.streaming.common import file_stream, run_to_end, write_batch

UPSERT_COLUMNS = [*clean.SILVER_COLUMNS, "source_path"]
UPSERT_SCHEMA = StructType([*schemas.SILVER_OHLCV.fields, StructField("source_path", StringType())])


def _winners(df: DataFrame) -> DataFrame:
    order = [F.col("ingested_at").desc_nulls_last(), F.col("source_path").desc()]
    return clean.keep_latest(df, clean.BAR_KEY, order)


def upsert_batch(batch: DataFrame, path: str, batch_id) -> None:
    """Parses and validates one micro-batch of raw bar objects and adds its bars to Silver.

    Each batch keeps its best row per bar; :func:`read_silver` picks the
    winner of all batches under Silver's order (later ingestion, NULL last,
    then greater path), so late files update older dates and replays change
    nothing.
    """
    clock = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    parsed = bf.parse_bar_bodies(batch.select("path", "body"))
    typed = clean.type_bars(parsed).where(clean.valid_bar())
    rows = clean.calendar_columns(typed).withColumns({
        "processed_at": ts_lit(clock), "source_path": F.col("path"),
    }).select(*UPSERT_COLUMNS)
    write_batch(_winners(rows), path, batch_id, ["year", "month"])


def run_silver_upsert(spark: SparkSession, source: str, table: str, checkpoint: str, glob: str | None = None,
                      max_files: int | None = None):
    """Streams raw bar objects from ``source`` into the Silver table at ``table`` until caught up."""
    use_utc(spark)
    stream = file_stream(spark, source, schemas.BAR_OBJECT, glob, max_files)
    q = (
        stream.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return q


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The current Silver bars: the winning row of every bar; none if the stream has had no valid bar."""
    return _winners(spark.read.schema(UPSERT_SCHEMA).parquet(table).select(*UPSERT_COLUMNS)).select(*clean.SILVER_COLUMNS)
