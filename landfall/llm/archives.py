"""Convert ARC web archives, the format before WARC, to WARC, and read WARC archives.

An ARC file starts with a record that names its version, which says what fields the header
line of each record has; the last one is always the length of what follows. A converted record
gets what WARC asks for and ARC lacks: an identifier, a time in the newer form, a type and a
digest. A payload seen before is not stored again: its record becomes a revisit.

Archives are written and read by Spark's own readers and writers, so they can lie in any store
that Spark reaches. Each file is read by one task, which holds its packed bytes and unpacks it
record by record; tasks write files of their own size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {b"1": 5, b"2": 10}  # fields of a header line, by version
LEAST_REVISIT = 1000  # bytes from which a repeated payload is stored once
_RECORD = (
    "record_id string, type string, uri string, ip string, date string, content_type string, "
    "head binary, payload binary, payload_bytes long, digest string"
)
_WARC = (
    "record_id string, type string, refers_to string, uri string, date string, head string, "
    "payload binary, payload_bytes long, digest string"
)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head, with the empty line that ends it, and its body."""
    ends = [(at + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def _opened(data: bytes) -> BinaryIO:
    """An archive's bytes as a file, unpacked only as far as it is read."""
    file = io.BytesIO(data)
    return gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file


def arc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of one ARC file, except for the version record that starts it."""
    file, after, fields = _opened(data), 0, ARC_FIELDS[b"1"]
    while line := file.readline():
        after += len(line)
        header = line.lstrip(b"\r\n")
        if not header:
            continue
        at = after - len(header)
        is_version = header.startswith(b"filedesc:")
        parts = header.rstrip(b"\r\n").rsplit(b" ", (ARC_FIELDS[b"1"] if is_version else fields) - 1)
        if not header.endswith(b"\n") or not parts[-1].isdigit():
            raise ValueError(f"{name}: no ARC header line at byte {at}")
        block = file.read(int(parts[-1]))
        after += len(block)
        if is_version:
            # A header line of version 2 also describes the file itself.
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            continue
        uri, ip, date, kind = (x.decode("utf-8", "replace") for x in parts[:4])
        head, payload = _split_http(block) if block.startswith(b"HTTP/") else (b"", block)
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
            "type": "response" if head else "resource",
            "uri": uri,
            "ip": ip,
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "content_type": "application/http; msgtype=response" if head else kind,
            "head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }


def warc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of one WARC file."""
    file = _opened(data)
    while line := file.readline():
        if not line.startswith(b"WARC/1."):
            continue
        field = {}
        while line := file.readline().rstrip(b"\r\n"):
            key, _, value = line.decode("utf-8", "replace").partition(": ")
            field[key.lower()] = value
        block = file.read(int(field["content-length"]))
        head, payload = _split_http(block) if "http" in field.get("content-type", "") else (b"", block)
        digest = field.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": field["warc-record-id"].strip("<>"),
            "type": field["warc-type"],
            "refers_to": field.get("warc-refers-to", "").strip("<>") or None,
            "uri": field.get("warc-target-uri"),
            "date": field.get("warc-date"),
            "head": head.decode("utf-8", "replace"),
            "payload": payload,
            "payload_bytes": int(field.get("payload-length", len(payload))),
            "digest": base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest(),
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["name"].to_pylist(), batch["content"]):
                found, size = [], 0
                for record in parse(data.as_py(), name):
                    found.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, kind)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, kind)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(rows, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files in a folder, with what its WARC record needs."""
    return _read(spark, path, arc_records, _RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder. A revisit has no payload of its own, but the
    size and digest of the one it refers to."""
    return _read(spark, path, warc_records, _WARC)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, keep: Column | None = None) -> None:
    """Write the records of the ARC files in ``arc_path`` as WARC files to ``warc_path``.

    Of records with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the largest
    ``keep`` (an expression over the columns of ``read_arc``; the latest one by default) stores
    the payload, and the others become revisits of it. An empty folder makes an empty archive.
    A damaged header line raises an error that names the file and the byte.
    """
    records = read_arc(spark, arc_path)
    order = F.struct(F.col("date") if keep is None else keep, "record_id")
    large = records.filter(F.col("payload_bytes") >= LEAST_REVISIT).select("record_id", "digest", order.alias("order"))
    stored = large.groupBy("digest").agg(F.max_by("record_id", "order").alias("refers_to"), F.count("*").alias("n"))
    revisits = large.join(stored.filter("n > 1"), "digest").filter("record_id != refers_to")
    rows = records.join(revisits.select("record_id", "refers_to"), "record_id", "left")
    again = F.col("refers_to").isNotNull()
    empty = F.lit(b"")
    block = F.concat("head", F.when(again, empty).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.col("digest")),
        F.when(again, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            line("Payload-Length", F.col("payload_bytes").cast("string")),
        )).otherwise(""),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a WARC record, as the text writer's separator.
    whole = F.concat(header.cast("binary"), block).cast("string").alias("value")
    rows.select(whole).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)
