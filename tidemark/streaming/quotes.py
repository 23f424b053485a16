"""Live day quotes from the tick topic.

Each micro-batch lands its ticks (see :mod:`tidemark.streaming.ticks`) and
then quotes anew the symbols and dates it touched, from all their landed
ticks.  A late tick therefore counts without replacing a newer price, a
producer retry in a later batch is still known as the same tick, and a batch
that is run again after a stop writes the same quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import ticks as tk
from tidemark.session import ship_package, use_utc
from tidemark.streaming.common import file_stream, run_to_end, write_batch
from tidemark.streaming.compaction import LANDED_SCHEMA
from tidemark.streaming.ticks import _nullable, land_records


def day_quotes(ticks: DataFrame) -> DataFrame:
    """Last price, range, volume and number of distinct ticks per symbol and UTC date."""
    return tk.clean_ticks(ticks).groupBy("symbol", F.to_date("event_timestamp").alias("date")).agg(
        F.max("event_timestamp").alias("last_time"), tk.close_price().alias("last_price"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"),
    )


def quote_records(batch: DataFrame, folder: str, batch_id) -> None:
    """Lands one micro-batch of topic records below ``folder`` and quotes what it touched."""
    land_records(batch, f"{folder}/ticks", f"{folder}/rejects", f"{folder}/ledger", batch_id, by_hour=False)
    landed = batch.sparkSession.read.schema(LANDED_SCHEMA).parquet(f"{folder}/ticks")
    touched = landed.where(F.col("batch_id") == batch_id).select("symbol", "date").distinct()
    write_batch(day_quotes(landed.join(touched, ["symbol", "date"], "left_semi")), f"{folder}/quotes", batch_id)


def run_quotes(spark: SparkSession, source: str | DataFrame, folder: str, glob: str | None = None, max_files: int | None = None):
    """Keeps quotes below ``folder`` current with the topic, from its earliest record or where it stopped."""
    use_utc(spark)
    ship_package(spark)
    stream = source if isinstance(source, DataFrame) else file_stream(spark, source, _nullable(schemas.TICK_MESSAGE), glob, max_files)
    q = (
        stream.writeStream.foreachBatch(lambda df, batch_id: quote_records(df, folder, batch_id))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(q)
    return q


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The current quote of each symbol and date: that of the last batch which touched it."""
    rows = spark.read.parquet(f"{folder}/quotes")
    last = rows.groupBy("symbol", "date").agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row"))
    return last.select("row.*").drop("batch_id")


def watchlist_quotes(quotes: DataFrame, universe: DataFrame, silver: DataFrame) -> DataFrame:
    """Quotes of symbols listed on their date, with the change since the last daily close before it.

    Quotes and bars are followed together per symbol, quotes first within a
    date, so the last close seen is the previous day's and no range join is needed.
    """
    on_list = (F.col("added_on") <= F.col("date")) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("date")))
    listed = quotes.alias("q").join(universe.alias("u"), (F.col("q.symbol") == F.col("u.symbol")) & on_list, "left_semi")
    closes = silver.select("symbol", F.col("trade_date").alias("date"), "close").join(listed.select("symbol"), "symbol", "left_semi")
    order = Window.partitionBy("symbol").orderBy("date", F.col("close").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    followed = listed.unionByName(closes, allowMissingColumns=True).withColumn("prev_close", F.last("close", ignorenulls=True).over(order))
    return followed.where(F.col("close").isNull()).drop("close").withColumn("change", F.col("last_price") / F.col("prev_close") - 1)
