"""Web captures as WARC archives: written by Spark, read back and joined into one row per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import map_batches
from tarmac.session import stage

CRLF = "\r\n"
#: Records in an archive file, which a task reads whole.
RECORDS_PER_FILE = 12_000
CAPTURED_AT = "2024-01-01T00:00:00Z"


def _record_id(kind: str, page_id: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(kind), page_id.cast("string")))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base 32 of a hexadecimal SHA-1, five digits giving four characters."""
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF + CRLF))
    present = [F.coalesce(line, F.lit("")) for line in lines]  # a null value leaves its header out
    return F.concat(F.lit("WARC/1.1" + CRLF), *present, length, block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each page (page_id, url, html).

    Of pages with equal payloads the one with the smallest page_id has the response; the others
    revisit it and hold no payload.  A null payload counts as empty and a null url has no header.
    The files are gzip streams of WARC records.
    """
    html = F.coalesce("html", F.lit(""))
    digests = stage(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")), "payload-digests")
    firsts = digests.groupBy("digest", "bytes").agg(F.min("page_id").alias("first"))
    decided = digests.join(firsts, ["digest", "bytes"]).select("page_id", "digest", "bytes", "first").distinct()
    rows = pages.select("page_id", "url", html.alias("html")).join(decided, "page_id")

    revisit = F.col("first") != F.col("page_id")
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    target = ("WARC-Target-URI", uri)
    dated = ("WARC-Date", F.lit(CAPTURED_AT))
    response_id = _record_id("response", F.col("page_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(CRLF + CRLF),
    )
    response = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", response_id),
            dated,
            target,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("digest")))),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    request = _record(
        [
            ("WARC-Type", F.lit("request")),
            ("WARC-Record-ID", _record_id("request", F.col("page_id"))),
            dated,
            target,
            ("WARC-Concurrent-To", response_id),
            ("Content-Type", F.lit("application/http; msgtype=request")),
        ],
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{CRLF}{CRLF}")),
    )
    page_fields = F.concat(
        F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF + "first-page-id: "), F.col("first").cast("string"), F.lit(CRLF)
    )
    metadata = _record(
        [
            ("WARC-Type", F.lit("metadata")),
            ("WARC-Record-ID", _record_id("metadata", F.col("page_id"))),
            dated,
            target,
            ("WARC-Concurrent-To", response_id),
            ("Content-Type", F.lit("application/warc-fields")),
        ],
        page_fields,
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("record"))
    # Two line ends close every record, so the text writer's separator completes the format.
    records.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string,"
    " payload_bytes long, payload binary, fields string"
)


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in a folder, gzipped or not.

    ``payload_digest`` and ``payload_bytes`` are taken from the payload itself; those of a revisit, which has none,
    from its headers.  ``fields`` is the text of request and metadata records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORD.split(", ")]
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                stream = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
                rows = []
                for headers, block in parse_records(stream):
                    kind, digest, size, payload, fields = headers["warc-type"], None, None, None, None
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                        if kind == "revisit":
                            digest = headers["warc-payload-digest"].removeprefix("sha1:")
                            size = next((int(x[15:]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")), None)
                    else:
                        fields = block.decode("utf-8", "replace")
                    ids = [headers.get(f"warc-{x}") for x in ("record-id", "concurrent-to", "refers-to", "target-uri")]
                    rows.append((kind, *ids, digest, size, payload if with_payload else None, fields))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return map_batches(files.select("content"), parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata records nested.

    Request and metadata records name their response in WARC-Concurrent-To.  A capture without one
    of them has null there; of several, the one with the smallest record id is taken.
    """
    captures = records.where("type IN ('response', 'revisit')").drop("concurrent_to", "fields")
    for kind in ("request", "metadata"):
        part = records.where(F.col("type") == kind).groupBy("concurrent_to").agg(F.min(F.struct("record_id", "fields")).alias(kind))
        captures = captures.join(part.withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
    return captures
