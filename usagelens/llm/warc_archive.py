"""WARC archives in which repeated payloads are stored once.

Only record headers are grouped by payload digest.  The record with the largest id keeps each
payload; the others become revisit records that refer to it.  Headers are written anew, and
Spark's text writer puts the records into files, so archives can go to any file system Spark
writes to.  Reading follows the Content-Length headers, whatever the payload contains.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always stored: a revisit record would hardly be smaller.
LEAST_BYTES = 1_000
#: Records in a file, which bounds what a task that reads one has to hold.
FILE_RECORDS = 4_000
END = "\r\n\r\n"
#: First bytes of a compressed file.
GZIP = b"\x1f\x8b"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(number: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(number.cast("string"), F.lit("none")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = LEAST_BYTES,
) -> None:
    """Write a record for every row to new gzip files in ``path``.

    Payloads are text, stored as UTF-8; null is empty.  Rows with equal payloads of at least
    ``least_bytes`` bytes refer to the one with the largest id.  Rows without an id never serve as
    the original.  Control characters and spaces in urls are percent-encoded; a null url has no
    header.  All records get ``date``.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    # Only digests that occur more than once are joined; they are few and one row each.
    originals = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .drop("copies")
    )
    rows = rows.join(originals, "digest", "left")
    repeated = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    url = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(repeated, "revisit").otherwise("response"),
        _header("WARC-Record-ID", _record_id(F.col("id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(repeated, REVISIT)),
        _header("WARC-Refers-To", F.when(repeated, _record_id(F.col("original")))),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        _header("Content-Length", (F.octet_length(http) + F.when(repeated, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(END),
    )
    record = F.concat(head, http, F.when(repeated, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """WARC headers (names in lower case) and block of every record in an archive."""
    at = 0
    while at < len(data):
        stop = at
        while (found := bytes(data[stop : stop + 4096]).find(END.encode())) < 0:
            if stop + 4096 >= len(data):
                raise ValueError(f"the record at byte {at} has no end of headers")
            stop += 4093
        stop += found
        lines = bytes(data[at:stop]).decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        first = stop + 4
        last = first + int(headers["content-length"])
        yield headers, data[first:last]
        at = last + 4


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, compressed or not.

    Columns: record and refers_to (numbers of the record ids), url, record_type, payload_digest,
    payload_bytes (of the full payload, also for revisits) and payload (null for revisits).
    """

    def number(name: str | None) -> int | None:
        found = re.search(r":(-?\d+)>$", name or "")
        return int(found[1]) if found else None

    def parse(batches):
        for batch in batches:
            for file in batch.column("content"):
                rows, size = [], 0
                data = memoryview(file.as_buffer())
                if bytes(data[:2]) == GZIP:
                    data = memoryview(gzip.decompress(data))
                for head, block in records(data):
                    cut = bytes(block[:4096]).find(END.encode())
                    length = re.search(rb"(?i)content-length: *(\d+)", block[:cut])
                    full = head["warc-type"] == "response"
                    rows.append(
                        {
                            "record": number(head.get("warc-record-id")),
                            "refers_to": number(head.get("warc-refers-to")),
                            "url": head.get("warc-target-uri"),
                            "record_type": head["warc-type"],
                            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                            "payload_bytes": int(length[1]),
                            "payload": bytes(block[cut + 4 :]) if full else None,
                        }
                    )
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("record", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "record long, refers_to long, url string, record_type string, payload_digest string, payload_bytes long, payload binary")


def with_payloads(found: DataFrame) -> DataFrame:
    """The records of ``read_archive``, each revisit with the payload of the response it refers to.

    A revisit whose original is not in the table keeps a null payload.
    """
    revisits = found.where("record_type = 'revisit'").drop("payload")
    asked = revisits.select(F.col("refers_to").alias("record")).distinct()
    responses = found.where("record_type = 'response'")
    originals = responses.join(asked, "record", "left_semi").select(F.col("record").alias("refers_to"), "payload")
    return found.where("record_type != 'revisit'").unionByName(revisits.join(originals, "refers_to", "left"))
