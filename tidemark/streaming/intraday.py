"""Gold metrics kept current during the day, from the tick topic on top of the stored daily bars.

Each micro-batch lands its ticks, makes the provisional bars of the dates it
touched anew, and continues the metrics of their symbols from the last stored
bars.  So a late tick also corrects the later dates of its symbol, and a
batch that is run again after a stop writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import indicators
from tidemark.operators import ticks as tk
from tidemark.session import ship_package, use_utc
from tidemark.sources import tables
from tidemark.streaming.common import file_stream, run_to_end, write_batch
from tidemark.streaming.compaction import LANDED_SCHEMA
from tidemark.streaming.ticks import _nullable, land_records


def provisional_bars(ticks: DataFrame) -> DataFrame:
    """Close and volume per symbol and UTC date of regular-session ticks, each counted once."""
    regular = tk.clean_ticks(ticks).where(F.col("trade_condition") == "REGULAR")
    return regular.groupBy("symbol", F.to_date("event_timestamp").alias("trade_date")).agg(
        tk.close_price().alias("close"), F.sum("volume").alias("volume"))


def _latest(rows: DataFrame) -> DataFrame:
    """The row of each symbol and date from the last batch that wrote it."""
    last = rows.groupBy("symbol", "trade_date").agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row"))
    return last.select("row.*").drop("batch_id")


def refresh_metrics(batch: DataFrame, stored: DataFrame, folder: str, batch_id) -> None:
    """Lands one micro-batch of topic records below ``folder`` and continues the metrics it touched."""
    spark = batch.sparkSession
    land_records(batch, f"{folder}/ticks", f"{folder}/rejects", f"{folder}/ledger", batch_id, by_hour=False)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{folder}/ticks")
    touched = landed.where(F.col("batch_id") == batch_id).select("symbol", "date").distinct()
    bars = provisional_bars(landed.join(touched, ["symbol", "date"], "left_semi"))
    # A date that the stored bars cover is final.
    known = stored.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    bars = bars.join(known, "symbol", "left").where("last_date IS NULL OR trade_date > last_date").drop("last_date")
    write_batch(bars, f"{folder}/bars", batch_id)
    symbols = touched.select("symbol").distinct()
    days = _latest(spark.read.schema("symbol string, trade_date date, close double, volume bigint, batch_id bigint").parquet(f"{folder}/bars"))
    metrics = indicators.continued_metrics(stored.join(symbols, "symbol", "left_semi"), days.join(symbols, "symbol", "left_semi"))
    write_batch(metrics, f"{folder}/metrics", batch_id)


def run_intraday_metrics(spark: SparkSession, source: str | DataFrame, silver: DataFrame, folder: str,
                         glob: str | None = None, max_files: int | None = None):
    """Keeps metrics below ``folder`` current with the topic, from its earliest record or where it stopped."""
    use_utc(spark)
    ship_package(spark)
    stored = tables.saved(indicators.last_bars(silver), "last-bars")
    stream = source if isinstance(source, DataFrame) else file_stream(spark, source, _nullable(schemas.TICK_MESSAGE), glob, max_files)
    q = (
        stream.writeStream.foreachBatch(lambda df, batch_id: refresh_metrics(df, stored, folder, batch_id))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(q)
    return q


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The current metrics and RSI signal of each provisional bar; none before the first batch."""
    schema = f"{indicators.CONTINUED_SCHEMA}, batch_id bigint"
    if not tables.table_exists(spark, f"{folder}/metrics"):
        return spark.createDataFrame([], schema).drop("batch_id").withColumn("signal", F.lit(None).cast("string"))
    rows = _latest(spark.read.schema(schema).parquet(f"{folder}/metrics"))
    return rows.withColumn("signal", indicators.rsi_label(F.col("rsi_14")))
