"""WARC archives with one record per payload; repeated payloads become revisit records.

Records are written by Spark's text writer: a record ends with two line breaks, which is the
writer's line separator, so any store and commit protocol that Spark knows will do. Each file is a
gzip stream of records.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.session import new_run_dir

END = "\r\n\r\n"
FILE_RECORDS = 2000
SALTS = 16  # tasks that share the headers of one payload
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of ``payload``: each 40 bits are ten hexadecimal or eight base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as records: which carry a payload and which refer.

    Of pages with equal payloads the one with the smallest ``page_id`` is the response and the
    others revisit it; rows that repeat this ``page_id`` are responses too, and so are rows with a
    null ``page_id``. A null page has an empty payload. Only digests and ids are shuffled to find
    the originals.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (null for a
    revisit, whose payload_bytes are those of the response).
    """
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumns({"payload_digest": payload_digest(F.col("payload")),
                                   "payload_bytes": F.octet_length("payload").cast("long")})
    originals = (records.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("payload_digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    headers = records.select("page_id", "payload_digest", F.pmod(F.hash("page_id"), F.lit(SALTS)).alias("salt"))
    revisits = (headers.join(originals, ["payload_digest", "salt"])
                .where("page_id > original").select("page_id", "payload_digest", "original").distinct())
    revisit = F.col("original").isNotNull()
    return (records.join(revisits, ["page_id", "payload_digest"], "left")
            .select("page_id", "url", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.col("original").alias("refers_to"), "payload_digest", "payload_bytes",
                    F.when(~revisit, F.col("payload")).alias("payload")))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records, as ``resolve_revisits`` returns them, as gzipped WARC files with fresh headers.

    A revisit carries the length of its payload in a field of its own, so that it can be read alone.
    """
    payload = F.coalesce("payload", F.lit(b""))
    # A line break inside an address would end its header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(F.col("record_type") == "revisit", _record_id(F.col("refers_to"))),
        "WARC-Profile": F.when(F.col("record_type") == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "X-Payload-Length": F.when(F.col("record_type") == "revisit", F.col("payload_bytes").cast("string")),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    record = F.concat(header.cast("binary"), F.lit(END.encode()), payload)
    (records.select(record.cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        payload = stream.read(length := int(fields["content-length"]))
        if len(payload) < length:
            raise ValueError("the archive ends within a record")
        yield fields, payload


def _records_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    def number(record_id: str | None) -> int | None:
        found = re.search(r"\d+|-\d+", record_id or "")
        return int(found[0]) if found else None

    for files in batches:
        for data in files.column(0):
            rows, held = [], 0
            for f, payload in parse_records(gzip.GzipFile(fileobj=io.BytesIO(data.as_py()))):
                kind = f["warc-type"]
                rows.append((number(f["warc-record-id"]), f["warc-target-uri"], kind, number(f.get("warc-refers-to")),
                             f["warc-payload-digest"].removeprefix("sha1:"), int(f.get("x-payload-length", len(payload))), None if kind == "revisit" else payload))
                held += len(payload)
                if held > 8 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, with the columns that were written."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_records_of_files, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as deduplicated archives in the shared work folder and read them back."""
    path = new_run_dir(pages.sparkSession, "warc")
    write_archives(resolve_revisits(pages), path)
    return read_archives(pages.sparkSession, path)
