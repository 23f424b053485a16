"""The raw daily bar zone (Bronze).

Each landed object is one JSON bar at
``bronze/ohlcv/load=<load date>/<symbol>/<trade date>.json``.  The zone is
presented to Spark as a table of ``(path, body, landed_at)`` rows, either a
Parquet table of landed objects or the JSON files themselves read with
:func:`read_bar_objects`.

Bodies are parsed with an explicit schema, never by inference: each body is
read as a map from key to VARIANT, which keeps the JSON type of every value
(a quoted ``"154.5"`` is a string, ``NaN`` is a number).  Vendor key names
are folded to lower snake case (``"Stock Splits"`` is ``stock_splits``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    json_number_as_double,
    json_number_as_long,
    json_string,
    variant_kind,
)

# The eight bar fields a body may carry, in landing order.
BAR_FIELDS = ["date", "open", "high", "low", "close", "volume", "symbol", "ingested_at"]
PRICE_FIELDS = ["open", "high", "low", "close"]
STRING_FIELDS = ["symbol", "date", "ingested_at"]

# load date, symbol folder and trade-date file name of a landed bar object
PATH_PATTERN = r"load=([^/]*)/([^/]*)/([^/]*)\.json$"


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed bar objects stored as a ``(path, body, landed_at)`` table."""
    return spark.read.parquet(path).select("path", "body", "landed_at")


def read_bar_objects(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar objects read straight from the JSON files under ``root``.

    Each file is one row whatever its layout (one line or indented), so a
    pretty-printed body is never split into corrupt records.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
    )
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ).select(
        F.regexp_extract("file_path", r"(bronze/.*)$", 1).alias("path"), "body", "landed_at"
    )


def path_load_date(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1).try_cast("date")


def path_symbol(path: Column) -> Column:
    s = F.regexp_extract(path, PATH_PATTERN, 2)
    return F.when(s != "", s)


def path_trade_date(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 3).try_cast("date")


def with_path_keys(df: DataFrame, path: str = "path") -> DataFrame:
    """Adds ``load_date``, ``path_symbol`` and ``file_date`` parsed from the object path."""
    p = F.col(path)
    return df.withColumns(
        {"load_date": path_load_date(p), "path_symbol": path_symbol(p), "file_date": path_trade_date(p)}
    )


def _field(obj: Column, name: str) -> Column:
    """The value under ``name`` after folding keys to lower snake case."""
    matches = F.map_values(
        F.map_filter(obj, lambda k, v: F.replace(F.lower(k), F.lit(" "), F.lit("_")) == F.lit(name))
    )
    return F.try_element_at(matches, F.lit(1))


def parse_bar_bodies(df: DataFrame, body: str = "body", more_numbers: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw columns from bar bodies, plus ``is_corrupt``.

    ``more_numbers`` names further fields to read the way prices are.

    symbol, date and ingested_at are JSON strings as written; prices are
    DOUBLE from a JSON number or a numeric string (NaN gives NULL); volume is
    BIGINT from a JSON number truncated toward zero.  A body that is not one
    JSON object is corrupt and all parsed columns are NULL.  Wrapping the
    body in brackets makes two concatenated objects, or trailing text after
    an object, fail to parse instead of being silently cut.
    """
    fields = [*BAR_FIELDS, *more_numbers]
    staged = body_objects(spread(df), body)
    raw = {name: _field(F.col("_obj"), name) for name in fields}
    staged = staged.withColumns({f"_v_{n}": c for n, c in raw.items()})
    staged = staged.withColumns({f"_k_{n}": variant_kind(F.col(f"_v_{n}")) for n in fields})
    parsed = {}
    for n in STRING_FIELDS:
        parsed[n] = json_string(F.col(f"_v_{n}"), F.col(f"_k_{n}"))
    for n in [*PRICE_FIELDS, *more_numbers]:
        parsed[n] = json_number_as_double(F.col(f"_v_{n}"), F.col(f"_k_{n}"))
    parsed["volume"] = json_number_as_long(F.col("_v_volume"), F.col("_k_volume"))
    parsed["is_corrupt"] = F.col("_obj").isNull()
    out = staged.withColumns(parsed)
    return out.drop("_obj", *[f"_v_{n}" for n in fields], *[f"_k_{n}" for n in fields])


def bar_file_scan(bar_files: DataFrame) -> DataFrame:
    """One typed row per landed bar object, flagged when the body does not parse."""
    parsed = parse_bar_bodies(bar_files.select("path", "body"))
    return parsed.select(
        "path", "symbol", "date",
        *PRICE_FIELDS,
        "volume", "ingested_at", "is_corrupt",
    )


def body_objects(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_obj``, the body as a key -> VARIANT map, NULL when it is not one object.

    The parsed array is its own column so each body is parsed once, however
    many expressions read it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<map<string,variant>>")
    staged = df.withColumn("_arr", wrapped)
    return staged.withColumn("_obj", F.when(F.size("_arr") == 1, F.get("_arr", 0))).drop("_arr")


def spread(df: DataFrame) -> DataFrame:
    """Spreads rows over all cores when the input has fewer splits than cores.

    Parsing JSON bodies is CPU-bound; a small input stored as one file is
    read by one task.  A large input already has many splits and is left
    alone, so this never adds a shuffle at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def body_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per (object, normalized key) of parsable bodies, with its value types.

    Keys that fold to the same name within one body become one row, with
    ``is_null`` (any value is JSON null) and ``kinds`` (the JSON types of its
    non-null values).  The folding is done inside each row, so counting per
    field later needs no shuffle by object.
    """
    objs = body_objects(df.select("path", body), body).where(F.col("_obj").isNotNull())
    entries = F.transform(
        F.map_entries("_obj"),
        lambda e: F.struct(
            F.replace(F.lower(e["key"]), F.lit(" "), F.lit("_")).alias("field"),
            variant_kind(e["value"]).alias("kind"),
        ),
    )
    staged = objs.select("path", entries.alias("_e"))
    fields = F.transform(
        F.array_distinct(F.transform("_e", lambda x: x["field"])),
        lambda f: F.struct(
            f.alias("field"),
            F.exists("_e", lambda x: (x["field"] == f) & (x["kind"] == "null")).alias("is_null"),
            F.array_distinct(F.transform(
                F.filter("_e", lambda x: (x["field"] == f) & (x["kind"] != "null")), lambda x: x["kind"]
            )).alias("kinds"),
        ),
    )
    return staged.select("path", F.inline(fields))
