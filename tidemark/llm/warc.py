"""Web pages in WARC archives: writing, and reading with segment reassembly.

A page is an HTTP response in chunked transfer framing.  A record longer than
``segment_bytes`` is split into a first segment and continuation records, which
name the first one's id, their number and, on the last, the total length.
Records go to archives wherever their task puts them, so the segments of one
record may lie in different files; the reader groups them by origin, orders
them by number and verifies the total.

Archives are written by Spark's text writer, whose line separator is the pair
of line breaks that ends a record, and compressed as whole files: they are read
from the start, not by record offsets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tidemark.llm.shared import saved
from tidemark.session import ship_package

END = b"\r\n\r\n"
RECORD_SCHEMA = ("record_id string, type string, uri string, digest string, refers_to string, "
                 "origin string, segment int, total_length bigint, block binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """``payload`` in chunked transfer framing."""
    chunks = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + END


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start = line_end + 2
        if body[start + size:start + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[start:start + size])
        at = start + size + 2


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, freed from chunked framing if its header says so."""
    header, _, body = block.partition(END)
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", header) else body


def _record(kind: str, record_id: str, uri: str | None, date: str, block: bytes, **fields: object) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri and re.sub(r"\s", "%20", uri),
             **{"WARC-" + name.replace("_", "-"): value for name, value in fields.items()}, "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block


def _name(page_id: int | None, digest: str) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{digest}"


def page_records(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The record, or segments, of one page; a page that refers to another one is a revisit without payload."""
    name = _name(page_id, digest)
    if refers_to is not None:
        yield _record("revisit", name, uri, date, _HTTP, Payload_Digest=f"sha1:{digest}", Refers_To=f"<{_name(refers_to, digest)}>",
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = _HTTP + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", name, uri, date, block, Payload_Digest=f"sha1:{digest}")
        return
    yield _record("response", name, uri, date, block[:segment_bytes], Payload_Digest=f"sha1:{digest}", Segment_Number=1)
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record("continuation", f"{name}:{number}", uri, date, block[at:at + segment_bytes], Segment_Origin_ID=f"<{name}>",
                      Segment_Number=number, Segment_Total_Length=len(block) if last else None)


def parse_archive(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive, in the columns of ``RECORD_SCHEMA``."""
    at = 0
    while at < len(archive):
        header_end = archive.index(END, at)
        version, *lines = archive[at:header_end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = header_end + len(END)
        end = start + int(fields["content-length"])
        if archive[end:end + len(END)] != END:
            raise ValueError(f"the record at byte {at} does not end where its length says")
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        bare = {k: fields[k].strip("<>") for k in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id") if k in fields}
        yield {"record_id": bare["warc-record-id"], "type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
               "digest": fields.get("warc-payload-digest"), "refers_to": bare.get("warc-refers-to"), "origin": bare.get("warc-segment-origin-id"),
               "segment": number and int(number), "total_length": total and int(total), "block": archive[start:end]}
        at = end + len(END)


def with_revisits(pages: DataFrame, id_column: str, payload_column: str, least_bytes: int) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: of equal payloads of at least ``least_bytes``, the page that the others revisit.

    It is the page with the largest id.
    """
    digest = F.sha1(F.coalesce(payload_column, F.lit(b"")))
    narrow = pages.select(F.col(id_column).alias("id"), F.octet_length(payload_column).alias("size"), digest.alias("copied_digest"))
    copied = saved(narrow.where(F.col("size") >= least_bytes).groupBy("copied_digest")
                   .agg(F.max("id").alias("kept_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "copied_pages")
    joined = pages.withColumn("digest", digest).join(copied, F.col("digest") == F.col("copied_digest"), "left")
    return joined.withColumn("refers_to", F.when(F.col("kept_id") != F.col(id_column), F.col("kept_id"))).drop("copied_digest", "kept_id")


def write_archives(pages: DataFrame, path: str, *, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html",
                   date: str = "2026-01-01T00:00:00Z", least_revisit_bytes: int = 1000, segment_bytes: int = 32 << 10, records_per_file: int = 10_000) -> None:
    """Writes a record for every page to new archives in the folder ``path``.

    Payloads are text, stored in UTF-8; null counts as empty.  Ids are integers
    or null; pages that share an id keep their own records, as do repeated rows.
    ``records_per_file`` bounds an archive, which is read whole.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(uri_column).alias("uri"), F.col(payload_column).cast("binary").alias("payload"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                made = [r for row in batch.slice(at, 500).to_pylist()
                        for r in page_records(row["id"], row["uri"], row["payload"] or b"", row["digest"], row["refers_to"], date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    marked = with_revisits(rows, "id", "payload", least_revisit_bytes).select("id", "uri", "payload", "digest", "refers_to")
    (marked.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.options(lineSep=END.decode(), compression="gzip", maxRecordsPerFile=records_per_file).text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, segments apart, in the columns of ``RECORD_SCHEMA``."""
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for content in batch["content"]:
                archive = content.as_buffer()
                archive = zlib.decompress(archive, 47) if archive.slice(0, 2).to_pybytes() == b"\x1f\x8b" else archive.to_pybytes()
                some, size = [], 0
                for record in parse_archive(archive):
                    some.append(record)
                    size += len(record["block"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


@arrow_udf(BinaryType())
def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives in a folder: ``record_id``, ``type``, ``uri``, ``digest``, ``refers_to``, ``payload``.

    Segments are put together again: an origin whose segments are not 1 to n,
    or do not add up to its total length, is an error.  Revisits have a null
    payload; ``refers_to`` names the record that holds it.
    """
    records = read_records(spark, path)
    whole = records.where("segment IS NULL")
    parts = records.where("segment IS NOT NULL").withColumn("origin", F.coalesce("origin", "record_id"))
    first = F.col("segment") == 1
    joined = parts.groupBy("origin").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "uri", "digest", "refers_to")],
        F.max("total_length").alias("total_length"), F.count_if(first).alias("copies"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"))  # a set, as repeated pages repeat their segments
    numbers = F.transform("parts", lambda p: p.segment)
    length = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + F.octet_length(p.block))
    complete = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (length == F.col("total_length"))
    block = F.when(complete, _joined(F.transform("parts", lambda p: p.block))).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing from record "), F.col("origin"))))
    columns = ["record_id", "type", "uri", "digest", "refers_to"]
    joined = joined.select(F.col("origin").alias("record_id"), *columns[1:], block.alias("block"), F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    return whole.select(*columns, "block").unionByName(joined).select(
        *columns, _payload(F.when(F.col("type") != "revisit", F.col("block"))).alias("payload"))


@arrow_udf(BinaryType())
def _joined(parts: pa.Array) -> pa.Array:
    return pa.array([b"".join(p) for p in parts.to_pylist()], pa.binary())


def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Each archived page with the size and SHA-1 of its full payload, revisits resolved.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.
    """
    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^urn:page:(-?\d*):", 1).try_cast("bigint")

    pages = saved(read_pages(spark, path).select(
        page("record_id").alias("page_id"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), F.coalesce("refers_to", "record_id").alias("holder"),
        F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("digest")), "archived_pages")
    held = pages.where("record_type = 'response'").select(F.col("holder").alias("held_by"), F.col("size").alias("held_size"), F.col("digest").alias("held_digest")).distinct()
    revisits = pages.where("record_type = 'revisit'").join(held, F.col("holder") == F.col("held_by"), "left")
    columns = ["record_type", "refers_to"]
    return pages.where("record_type = 'response'").select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), *columns).union(
        revisits.select("page_id", "held_size", "held_digest", *columns))
