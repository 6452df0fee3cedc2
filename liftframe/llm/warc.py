"""WARC archives: write captures as transactions, and put them together again.

A capture is three records: the request, the response and metadata about the fetch.
The request and the metadata name the response's record in ``WARC-Concurrent-To``.
A payload that another response already has is not stored again: a revisit record
refers to that response.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"  # ends the headers, and ends a record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_SCHEMA = pa.schema(
    [(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, RECORDS.split(", "))]
)
_FIELDS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "concurrent_to": b"warc-concurrent-to",
    "refers_to": b"warc-refers-to",
    "target_uri": b"warc-target-uri",
    "payload_digest": b"warc-payload-digest",
}


def base32_sha1(data: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a binary column."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(part: str, page: Column) -> Column:
    return F.concat(F.lit(f"<urn:{part}:"), page.cast("string"), F.lit(">"))


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A record as text, without the break after it; headers with a null value are left out."""
    lines = [F.lit("WARC/1.1\r\nWARC-Type: " + kind + "\r\nWARC-Record-ID: "), record_id]
    for name, value in headers.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BREAK), block)


def capture_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The records of every page as text, one column ``record``.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is a response and the others revisit it.  A null html is an empty
    payload.  A null url gives records without a target.  Repeated rows of a page give
    repeated records; pages without a page_id are left out, since no record could name
    them.
    """
    pages = pages.filter(F.col("page_id").isNotNull())
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    digests = pages.select("page_id", F.octet_length("html").alias("size"), "digest").checkpoint()
    firsts = digests.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = (
        digests.join(firsts, "digest").filter(F.col("page_id") != F.col("first")).select("page_id", "digest", "first").distinct()
    ).checkpoint()  # so that its size is known when the plan for the pages is made

    clean = F.regexp_replace("url", r"[\r\n]", "")
    page, first, payload = F.col("page_id"), F.col("first"), F.col("html")
    about = {"WARC-Target-URI": clean, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK)
    response = _record("response", _urn("page", page), about, F.concat(http, payload))
    revisit = _record(
        "revisit",
        _urn("page", page),
        {**about, "WARC-Profile": F.lit(REVISIT_PROFILE), "WARC-Refers-To": _urn("page", first)},
        http,
    )
    linked = {"WARC-Target-URI": clean, "WARC-Concurrent-To": _urn("page", page)}
    request = _record(
        "request", _urn("request", page), linked, F.concat(F.lit("GET "), F.coalesce(clean, F.lit("/")), F.lit(" HTTP/1.1" + BREAK))
    )
    metadata = _record(
        "metadata", _urn("metadata", page), linked, F.concat(F.lit("payload-length: "), F.octet_length(payload).cast("string"))
    )
    main = F.when(first.isNull(), response).otherwise(revisit)
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        F.concat(main, F.lit(BREAK), request, F.lit(BREAK), metadata).alias("record")
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, rows_per_file: int = 2_000) -> None:
    """Write the pages' records as gzipped WARC files in a folder that does not exist yet."""
    capture_records(pages, least_bytes).write.option("lineSep", BREAK).option("compression", "gzip").option(
        "maxRecordsPerFile", rows_per_file
    ).text(folder)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an archive, gzipped as a whole or record by record, or plain."""
    while data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            stream = zlib.decompressobj(31)
            parts.append(stream.decompress(data))
            data = stream.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = (line.partition(b":") for line in data[at:end].split(b"\r\n")[1:])
        headers = {name.strip().lower(): value.strip() for name, _, value in lines}
        at = end + 4 + int(headers[b"content-length"])
        yield {"headers": headers, "block": data[end + 4 : at]}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows: dict[str, list] = {name: [] for name in _SCHEMA.names}
            for record in parse_records(content.as_py()):
                headers, block = record["headers"], record["block"]
                for name, header in _FIELDS.items():
                    value = headers.get(header)
                    rows[name].append(value.decode("utf-8", "replace") if value is not None else None)
                if headers.get(b"warc-type") in (b"response", b"revisit"):
                    block = block.partition(b"\r\n\r\n")[2]
                rows["payload"].append(block)
                rows["payload_bytes"].append(len(block))
            yield pa.RecordBatch.from_pydict(rows, _SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files in a folder; a file must fit in memory."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response``, ``request`` and ``metadata``, each a record or null.

    Requests and metadata find their response or revisit record by its id, which they
    name as concurrent; one of each is taken.  Those that name none, or one that is not
    there, are dropped.
    """
    record = F.struct(*[name.split()[0] for name in RECORDS.split(", ")])
    captures = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "record_id", record.alias("response")
    )
    for kind in ("request", "metadata"):
        part = records.filter(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("record_id"), record.alias(kind)
        )
        captures = captures.join(part.dropDuplicates(["record_id"]), "record_id", "left")
    return captures.drop("record_id")
