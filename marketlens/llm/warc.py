"""Web pages to WARC archives and back, in bounded chunks.

A payload travels as rows of (record, chunk number): no step holds more than one chunk
of a record besides the row it came from.  The SHA-1 is carried from chunk to chunk.
In the archive a long record becomes a WARC segment series: a first record and
``continuation`` records that name it.  Pages with equal payloads are stored once; the
others are ``revisit`` records with the payload's digest.

Archives are gzip files of Spark's text source, so they can lie in any store that Spark
reaches.  Records are told apart by their version line; a payload that holds such a line
is cut within it, so that no chunk does.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.stored import written

CHUNK_BYTES = 1 << 20
VERSION = b"WARC/1.1\r\n"
DATE = "1970-01-01T00:00:00Z"
SEGMENT_SCHEMA = ("record string, segment int, record_type string, page string, refers_to string, "
                  "url string, payload_digest string, total_bytes long, payload binary")


def digest_text(digest: bytes) -> str:
    """A digest in upper-case base32."""
    return base64.b32encode(digest).decode("ascii")


def payload_chunks(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes, none holding a version line; at least one."""
    view = memoryview(payload)
    cuts = [m.start() + 1 for m in re.finditer(re.escape(VERSION), payload)]
    start = 0
    for end in [*cuts, len(payload)]:
        while end - start > size:
            yield bytes(view[start:start + size])
            start += size
        if end > start or not payload:
            yield bytes(view[start:end])
        start = end


def _digests(pages: DataFrame) -> DataFrame:
    """Adds the length and digest of each payload, fed to SHA-1 in chunks."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for value in batch.column(2):
                data = memoryview(value.as_buffer() or b"")
                sha = hashlib.sha1()
                for start in range(0, len(data), CHUNK_BYTES):
                    sha.update(data[start:start + CHUNK_BYTES])
                sizes.append(len(data))
                digests.append(digest_text(sha.digest()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                ["page", "url", "payload", "total_bytes", "payload_digest"])

    return pages.mapInArrow(measure, "page string, url string, payload binary, "
                                     "total_bytes long, payload_digest string")


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', str(v))}"
             for k, v in fields.items() if v is not None]
    return VERSION + "\r\n".join([*lines, "", ""]).encode()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0,
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes one record per page, strings as UTF-8, below the new folder ``path``.

    Of equal payloads with ``least_bytes`` or more, the page with the smallest id is the
    ``response`` and the others revisit it; if rows share that id, each is a response.  A
    null payload is empty.  A page without an id revisits any page that has one.
    """
    id_type = pages.schema[id_col].dataType
    rows = _digests(pages.select(F.col(id_col).cast("string"), F.col(url_col).cast("string"),
                                 F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))))
    first = (rows.select("payload_digest", F.col("page").cast(id_type).alias("id"))
             .groupBy("payload_digest").agg(F.min("id").cast("string").alias("refers_to")))
    # As a table of its own, so that the join can split a payload that many pages share.
    linked = rows.join(written(first, "payloads"), "payload_digest")
    again = (F.col("total_bytes") >= least_bytes) & ~F.col("page").eqNullSafe(F.col("refers_to"))
    records = linked.select(
        "page", "url", "total_bytes", "payload_digest",
        F.when(again, F.col("refers_to")).alias("refers_to"),
        again.alias("again"), F.when(~again, F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                record, number, sha = f"<urn:uuid:{uuid.uuid4()}>", 0, hashlib.sha1()
                for chunk in payload_chunks(row["payload"] or b"", chunk_bytes):
                    number += 1
                    sha.update(chunk)
                    own = number == 1
                    kind = "continuation" if not own else "revisit" if row["again"] else "response"
                    yield pa.RecordBatch.from_arrays([pa.array([_header({
                        "WARC-Type": kind,
                        "WARC-Record-ID": record if own else f"<urn:uuid:{uuid.uuid4()}>",
                        "WARC-Date": DATE,
                        "WARC-Target-URI": row["url"],
                        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                        if own and row["again"] else None,
                        "WARC-Segment-Number": number,
                        "WARC-Segment-Origin-ID": None if own else record,
                        "WARC-Segment-Digest-So-Far": f"sha1:{digest_text(sha.copy().digest())}",
                        "Payload-Length": row["total_bytes"],
                        "Page-ID": row["page"],
                        "Refers-To-Page": row["refers_to"],
                        "Content-Type": "text/html",
                        "Content-Length": len(chunk)}) + chunk],
                        pa.binary())], ["value"])

    (records.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of the archives in ``path``: one row per record segment."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                if not head.strip():
                    continue
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                size = int(fields["Content-Length"])
                if len(rest) < size:
                    raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
                rows.append({
                    "record": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                    "segment": int(fields["WARC-Segment-Number"]), "record_type": fields["WARC-Type"],
                    "page": fields.get("Page-ID"), "refers_to": fields.get("Refers-To-Page"),
                    "url": fields.get("WARC-Target-URI"),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "total_bytes": int(fields["Payload-Length"]), "payload": rest[:size]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("record", pa.string()), ("segment", pa.int32()), ("record_type", pa.string()),
                ("page", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                ("payload_digest", pa.string()), ("total_bytes", pa.int64()),
                ("payload", pa.binary())]))

    return (spark.read.option("lineSep", VERSION.decode()).text(path)
            .select(F.col("value").cast("binary")).mapInArrow(parse, SEGMENT_SCHEMA))


def verified_records(segments: DataFrame) -> DataFrame:
    """One row per record, without payloads, after checking lengths and digests.

    The segments of a record are read in order and fed to one SHA-1, whatever the
    record's size.  A response whose payload does not fit its header is an error.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, size, sha = None, 0, hashlib.sha1()

        def done() -> dict:
            if head["record_type"] == "response" and (size, digest_text(sha.digest())) != (
                    head["total_bytes"], head["payload_digest"]):
                raise ValueError(f"record {head['record']} does not match its digest")
            return head

        names = ["record", "page", "record_type", "refers_to", "url", "payload_digest", "total_bytes"]
        kinds = pa.schema([(n, pa.int64() if n == "total_bytes" else pa.string()) for n in names])
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                if batch.column("segment")[i].as_py() == 1:
                    if head:
                        rows.append(done())
                    head = {n: batch.column(n)[i].as_py() for n in names}
                    size, sha = 0, hashlib.sha1()
                data = memoryview(batch.column("payload")[i].as_buffer() or b"")
                size += len(data)
                sha.update(data)
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
        if head:
            yield pa.RecordBatch.from_pylist([done()], schema=kinds)

    return (segments.repartition("record").sortWithinPartitions("record", "segment")
            .mapInArrow(check, "record string, page string, record_type string, refers_to string, "
                               "url string, payload_digest string, total_bytes long"))
