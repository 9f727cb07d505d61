"""WARC archives: write pages, read records back, and replace repeated payloads by revisit records.

Archives are written and read through Spark's own file sources, so any file
system that Spark knows will do. A record's block is an HTTP response; a
revisit keeps only its HTTP header and refers to the record with the payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import saved
from fraudlens.session import new_work_dir

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records per archive file; a reader task holds a few compressed files at a time.
RECORDS_PER_FILE = 2000
RECORD_FIELDS = (
    "record_type string, page_id bigint, url string, payload_digest string, payload_bytes bigint, refers_to bigint, payload string"
)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null. Line breaks in a value become spaces."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(name + ": "), clean, F.lit(CRLF)), F.lit(""))


def page_records(pages: DataFrame) -> DataFrame:
    """A response record per page. A null ``html`` is an empty payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select(
        F.lit("response").alias("record_type"),
        "page_id",
        "url",
        F.sha1(payload.cast("binary")).alias("payload_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.lit(None).cast("bigint").alias("refers_to"),
        payload.alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files with fresh headers."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF),
        _line("Content-Length", F.col("payload_bytes")),
        F.lit(CRLF),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    named = records.withColumn("block", block)
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Page-ID", F.col("page_id")),
        _line("Refers-To-Page-ID", F.col("refers_to")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length("block")),
        F.lit(CRLF),
    )
    # Every record ends with two line breaks, which the text writer puts after each row.
    (
        named.select(F.concat(header, "block").alias("value"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_archive(content: bytes, payloads: bool = True) -> Iterator[tuple]:
    """Records of one compressed archive, block by block, in the order of ``RECORD_FIELDS``."""
    stream = gzip.open(io.BytesIO(content))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        http = _headers(block)
        number = {k: int(head[k]) if k in head else None for k in ("page-id", "refers-to-page-id")}
        yield (
            head["warc-type"],
            number["page-id"],
            head.get("warc-target-uri"),
            head["warc-payload-digest"].removeprefix("sha1:"),
            int(http["content-length"]),
            number["refers-to-page-id"],
            block.read().decode("utf-8") if payloads else None,
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path``; without ``payloads`` only what the headers say."""
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = pd.DataFrame(parse_archive(content, payloads), columns=names, dtype=object)
                yield rows.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(run, RECORD_FIELDS)


def resolve_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Turn repeated payloads into revisits of the record with the largest ``page_id``.

    Only headers are grouped by digest. Payloads under ``min_bytes`` stay
    responses. Rows that repeat the largest ``page_id`` all stay responses; a
    record without ``page_id`` is a revisit if any equal one has an id.
    """
    large = F.col("payload_bytes") >= min_bytes
    originals = (
        records.where(large)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select(F.col("payload_digest").alias("digest"), "original")
    )
    # Small payloads look for no original; a key of their own spreads them over all tasks.
    key = F.when(large, F.col("payload_digest")).otherwise(F.concat(F.lit("small-"), F.coalesce(F.col("page_id"), F.lit(-1))))
    # Saved, so that the join shuffles both sides anew and can split a very common payload.
    originals = saved(originals, "originals")
    joined = records.withColumn("key", key).join(originals, F.col("key") == F.col("digest"), "left")
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.select(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        "page_id",
        "url",
        "payload_digest",
        "payload_bytes",
        F.when(again, F.col("original")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def deduplicated_archives(pages: DataFrame) -> DataFrame:
    """Archive all pages, resolve repeated payloads, write the smaller archives and return what they say.

    An empty table gives archives without records and an empty result.
    """
    spark = pages.sparkSession
    first, second = new_work_dir(spark, "warc"), new_work_dir(spark, "warc-deduplicated")
    write_archives(page_records(pages), first)
    write_archives(resolve_revisits(read_archives(spark, first)), second)
    return read_archives(spark, second, payloads=False).drop("payload")
