"""Landing raw data in the Bronze zone, and reading it back.

Raw bars land as JSON Lines, one record per (symbol, trade day), under
``symbol=<symbol>/trade_date=<day>`` folders: a later load replaces exactly
the keys it lands (dynamic partition overwrite), so re-running a load, or
landing loads one by one, gives the same zone.  Profiles land the same way
under ``symbol=<symbol>``, one latest profile per company.

Vendor extracts (frames with ``Date``, ``Open``, ..., ``Stock Splits``)
are normalised to the bar record first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, DateType

from tidemark.functions.columns import ts_lit

# The six bar fields a vendor extract may carry, after lower snake casing.
VENDOR_BAR_FIELDS = ["date", "open", "high", "low", "close", "volume"]

LANDED_BAR = StructType([
    StructField("load_date", DateType()),
    StructField("landed_at", TimestampType()),
    StructField("body", StringType()),
    StructField("symbol", StringType()),
    StructField("trade_date", DateType()),
])


def snake(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def normalize_vendor_bars(extract: DataFrame, symbol: str, ingested_at: _dt.datetime | str | None = None) -> DataFrame:
    """A vendor bar extract as Bronze bar records.

    Column names are lower snake cased; whichever of the six bar fields
    exist are kept (others, such as dividends, are dropped); the symbol and
    the ingestion time are stamped, and ``date`` becomes ISO text.  An empty
    extract gives no rows and is not an error.
    """
    renamed = extract.toDF(*[snake(c) for c in extract.columns])
    kept = [c for c in VENDOR_BAR_FIELDS if c in renamed.columns]
    out = renamed.select(*kept)
    if "date" in kept:
        out = out.withColumn("date", F.date_format(F.col("date").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss"))
    return out.withColumns({
        "symbol": F.lit(symbol),
        "ingested_at": F.date_format(ts_lit(ingested_at), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    })


def bar_objects_from_records(records: DataFrame, load_date: _dt.date | str, landed_at=None) -> DataFrame:
    """Bar records (one row per bar) as landed objects with path, JSON body and time."""
    trade_date = F.substring("date", 1, 10)
    path = F.format_string("bronze/ohlcv/load=%s/%s/%s.json", F.lit(str(load_date)), F.col("symbol"), trade_date)
    body = F.to_json(F.struct(*[F.col(c) for c in records.columns]))
    return records.select(path.alias("path"), body.alias("body"), ts_lit(landed_at).alias("landed_at"))


def land_bars(objects: DataFrame, root: str) -> None:
    """Lands bar objects as JSON Lines by symbol and trade day; a re-run replaces only its keys.

    ``objects`` carries ``path_symbol``, ``file_date`` and ``load_date``
    (see :func:`tidemark.sources.bar_files.with_path_keys`).  Within one
    write, the latest load of a key wins.
    """
    from tidemark.operators.bronze import landing_latest

    latest = landing_latest(objects).drop("loads")
    (
        latest.hint("rebalance", "symbol", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol", "trade_date")
        .json(root)
    )


def read_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar records with an explicit schema (no inference)."""
    return spark.read.schema(LANDED_BAR).json(root)


def land_profiles(latest_profiles: DataFrame, root: str) -> None:
    """Lands one profile per symbol as JSON Lines under ``symbol=...``, replacing the previous one."""
    (
        latest_profiles.hint("rebalance", "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .json(root)
    )


def read_landed_profiles(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(root)


def store_quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Appends rows that break a rule, with their reasons, to ``path``; returns the valid rows.

    ``checked`` is the output of :func:`tidemark.operators.clean.quarantine`.
    Valid plus quarantined rows equal the input.
    """
    checked.where(~F.col("is_valid")).write.mode("append").parquet(path)
    return checked.where(F.col("is_valid"))


def kafka_tick_source(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None,
                      fail_on_data_loss: bool = True) -> DataFrame:
    """The tick topic as a stream from the earliest offset, in the topic-record shape.

    Offsets that the broker no longer has stop the stream, unless
    ``fail_on_data_loss`` is off, which skips them.

    Needs Spark's Kafka connector on the classpath.  The result has the
    columns the topic-landing job reads: topic_partition, msg_offset,
    msg_key, payload, published_at.
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets:
        r = r.option("maxOffsetsPerTrigger", max_offsets)
    return r.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").alias("payload"),
        F.col("timestamp").alias("published_at"),
    )


def publish_ticks(records: DataFrame, target: str, topic: str | None = None, servers: str | None = None) -> None:
    """Publishes encoded tick records keyed by symbol.

    With ``servers`` and ``topic`` the records go to Kafka (connector
    required); otherwise they are appended as Parquet topic records under
    ``target``, the shape the landing job consumes.
    """
    if servers and topic:
        (
            records.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"))
            .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        )
        return
    records.write.mode("append").parquet(target)


def read_landed_key(spark: SparkSession, root: str, symbol: str, trade_date: _dt.date | str) -> DataFrame:
    """The landed record of one symbol and trade day; partition pruning reads one folder."""
    d = F.lit(str(trade_date)).cast("date")
    return read_landed_bars(spark, root).where((F.col("symbol") == F.lit(symbol)) & (F.col("trade_date") == d))


def raw_file_listing(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Raw files under ``root`` as (path, length, landed_at) from file metadata only.

    The binary file source leaves file contents unread when only metadata
    columns are selected, so listing a large zone costs a directory walk.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.regexp_extract("path", r"(bronze/.*)$", 1).alias("path"),
        F.col("length").alias("length"),
        F.col("modificationTime").alias("landed_at"),
    )


def inventory_from_listing(listing: DataFrame) -> DataFrame:
    """Per symbol folder: files, bytes, loads and the spans of trade dates and landings."""
    from tidemark.sources.bar_files import with_path_keys

    keyed = with_path_keys(listing)
    return keyed.groupBy(F.col("path_symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.count_distinct("load_date").alias("loads"),
        F.min("file_date").alias("first_trade_date"),
        F.max("file_date").alias("last_trade_date"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
