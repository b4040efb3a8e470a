"""WARC archives in which a payload is stored once.

Headers (page, digest, size) are grouped by payload digest to find each payload's first
page. That page is written as a ``response``; the others become ``revisit`` records that name
it and carry no payload. Reading joins revisits back to their responses.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_corpus, record_batch, saved
from stratalake.session import run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"

_RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to_record", pa.string()),
    ("page_id", pa.int64()), ("uri", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])


def record_id(page_id: Column) -> Column:
    """The record's name: a URN built from the page id, so that a revisit can name its
    response without looking it up."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("?"))))
    cuts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def resolve_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and ``first_page``.

    ``first_page`` is the smallest page id among equal payloads of ``least_bytes`` or more,
    else the page itself. A null html is an empty payload. Pages without an id are never
    anyone's first page."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    headed = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"),
                          F.sha2(payload, 256).alias("payload_digest"))
    repeated = headed.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return headed.join(repeated, "payload_digest", "left").withColumn(
        "first_page", F.coalesce("_first", "page_id")).drop("_first")


def write_archives(resolved: DataFrame, path: str, written: dt.datetime | None = None,
                   records_per_file: int = 20_000) -> None:
    """Write gzipped WARC/1.1 files to the new folder ``path``. Spark's text writer puts the
    blank lines between records, so a record is one string; white space inside a URL would
    break its header line and is removed."""
    now = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_page"))
    text = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))), F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "")),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "),
                                 record_id(F.col("first_page")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(text)).cast("string")))
    resolved.select(F.concat(headers, F.lit("\r\n\r\n"), http, text).alias("value")).write.option(
        "lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and content block of each record of one uncompressed archive."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        stop = head + 4 + int(fields["Content-Length"])
        yield fields, data[head + 4:stop]
        at = stop + len(RECORD_END)


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """One row per record below ``path``. Sizes and digests of responses are taken from the
    payload itself; those of revisits are null until ``resolved_records`` fills them in."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                out: list[list] = [[] for _ in _RECORDS]
                for fields, block in parse_records(gzip.decompress(content.as_py())):
                    full = fields["WARC-Type"] == "response"
                    payload = block.split(b"\r\n\r\n", 1)[1] if full else None
                    for column, value in zip(out, (
                            fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
                            int(fields["Page-ID"]) if "Page-ID" in fields else None,
                            fields.get("WARC-Target-URI"), len(payload) if full else None,
                            hashlib.sha256(payload).hexdigest() if full else None,
                            payload if keep_payload else None)):
                        column.append(value)
                    if len(out[0]) >= 2_000:
                        yield record_batch(_RECORDS, out)
                        out = [[] for _ in _RECORDS]
                yield record_batch(_RECORDS, out)

    # One file per Arrow batch: a file is read whole, and its size is bounded when written.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "record_id string, record_type string, refers_to_record string, page_id long,"
                                   " uri string, payload_bytes long, payload_digest string, payload binary")


def resolved_records(records: DataFrame) -> DataFrame:
    """Records with the page, size and digest of the response a revisit names. The responses
    are stored first: a plain join is one whose partitions Spark can split when most of the
    archive revisits one page."""
    responses = saved(records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("_id")).agg(
        F.first("page_id").alias("_page"), F.first("payload_bytes").alias("_bytes"),
        F.first("payload_digest").alias("_digest")), "warc-responses")
    joined = records.join(responses, F.col("refers_to_record") == F.col("_id"), "left")
    return joined.select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", F.col("_page")).alias("refers_to"), "uri")


def page_archives_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as deduplicated archives and read back."""
    path = run_folder(spark, "warc")
    write_archives(resolve_revisits(read_corpus(spark, folder, "pages")), path)
    records = saved(read_archives(spark, path, keep_payload=False).drop("payload"), "warc-records")
    return resolved_records(records)
