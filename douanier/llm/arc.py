"""Convert legacy ARC records to WARC, and read WARC archives.

ARC headers are one line of space-separated fields that depend on the version;
the last is the payload's length.  WARC record identifiers, timestamps, types
and digests are made from them.  Of records with equal payloads the one with
the least key is written in full; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from douanier.llm.common import written

# Header fields by version: 1 has five, 2 has ten.
FIELDS = {
    5: ("url", "ip", "date", "type", "length"),
    10: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARCHIVE_BYTES = 32_000_000
END = "\r\n\r\n"
# First bytes of a gzipped file.
GZIP = b"\x1f\x8b"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(record: bytes | None) -> dict:
    """Header fields, HTTP header and payload of one ARC record.

    What a web server sent starts with its own HTTP header, which is no payload;
    ``http`` is empty for other content.  A payload shorter than declared is kept
    as it is.  A record without a readable header line counts as payload
    altogether, with unknown fields.
    """
    line, newline, body = (record or b"").partition(b"\n")
    parts = line.decode("utf-8", "replace").split(" ")
    names = FIELDS.get(len(parts))
    if not newline or not names or not parts[-1].isdigit():
        return {"url": "", "ip": "", "date": "", "type": "", "http": b"", "payload": record or b""}
    body = body[:int(parts[-1])]
    head, blank, payload = body.partition(END.encode())
    if not (blank and head.startswith(b"HTTP/")):
        head, payload = b"", body
    return dict(zip(names, parts)) | {"http": head, "payload": payload}


def http_header(arc: dict) -> bytes:
    """The record's HTTP header, or one made from the ARC fields."""
    if arc["http"]:
        return arc["http"] + END.encode()
    status = arc.get("status", "200")
    phrase = next((s.phrase for s in HTTPStatus if str(s.value) == status), "")
    return (f"HTTP/1.1 {status} {phrase}\r\nContent-Type: {arc['type']}\r\n"
            f"Content-Length: {len(arc['payload'])}{END}").encode()


def warc_date(date: str) -> str:
    """ARC's digits as an ISO time; the epoch where they are no full timestamp."""
    d = date if re.fullmatch(r"[0-9]{14}", date) else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def record_id(key: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc-record:{key}')}>"


def warc_record(key: int, first: int, record: bytes) -> bytes:
    """A WARC response, or a revisit where ``first`` is another record's key.

    ARC-Record-Key and ARC-Refers-To-Key carry the source keys along, and
    ARC-Payload-Length the size of the payload, which a revisit leaves out.
    """
    arc = parse_arc(record)
    payload, revisit = arc["payload"], first != key
    http = http_header(arc)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(key)}",
            f"WARC-Date: {warc_date(arc['date'])}", f"WARC-Target-URI: {arc['url']}", f"WARC-IP-Address: {arc['ip']}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
            f"ARC-Record-Key: {key}", f"ARC-Payload-Length: {len(payload)}"]
    if revisit:
        head += [f"WARC-Refers-To: {record_id(first)}", f"WARC-Profile: {PROFILE}", f"ARC-Refers-To-Key: {first}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + END.encode() + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` (key, record: ARC bytes) as gzipped WARC archives under ``path``.

    Archives hold about ARCHIVE_BYTES each, before compression.  Keys are whole numbers; rows that
    repeat a key with the payload's least key are all written in full.  Keys and
    digests alone decide what is written in full, so the records move only once.
    """
    records = records.select("key", "record")
    digests = written(records.mapInArrow(_digests, "key long, digest string, size long"), "payloads")
    archives = (digests.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES + 1
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"))
    places = digests.select("key", "digest").distinct().join(firsts, "digest").repartition(archives, "key", "digest")
    records.mapInArrow(_with_digest, "key long, digest string, record binary").repartition(archives, "key", "digest") \
        .join(places.hint("shuffle_hash"), ["key", "digest"]) \
        .mapInArrow(_warc, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", END).option("compression", "gzip").text(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        payloads = [parse_arc(r)["payload"] for r in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(map(payload_digest, payloads), pa.string()),
                                          pa.array(map(len, payloads), pa.int64())], ["key", "digest", "size"])


def _with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        digests = [payload_digest(parse_arc(r)["payload"]) for r in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(digests, pa.string()), b.column(1)],
                                         ["key", "digest", "record"])


def _warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        columns = {n: b.column(n).to_pylist() for n in ("key", "first", "record")}
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(warc_record, columns["key"], columns["first"], columns["record"]), pa.binary())], ["record"])


def parse_warc(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of each record, found by the declared lengths."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(END.encode(), at)
        lines = archive[at:end].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(END)
        stop = start + int(headers["Content-Length"])
        yield headers, view[start:stop]
        at = stop + len(END)


def read_warc(spark, path: str) -> DataFrame:
    """Records of the archives under ``path``, gzipped or not.

    One row per record: key, type, digest, payload length and payload (NULL
    for revisits), and the key that a revisit refers to."""
    schema = "key long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"

    def run(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows, content = [], archive.as_py()
                for headers, block in parse_warc(gzip.decompress(content) if content[:2] == GZIP else content):
                    payload = bytes(block).partition(END.encode())[2]
                    full = headers["WARC-Type"] == "response"
                    refers = headers.get("ARC-Refers-To-Key")
                    rows.append({"key": int(headers["ARC-Record-Key"]), "record_type": headers["WARC-Type"],
                                 "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "payload_bytes": int(headers["ARC-Payload-Length"]),
                                 "refers_to": int(refers) if refers else None, "payload": payload if full else None})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("key", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
