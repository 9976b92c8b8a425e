"""ARC files of both versions, made up for the test, converted and read back."""

from __future__ import annotations

import gzip
import hashlib
import tracemalloc

import pytest
from pyspark.sql import functions as F

from landfall.llm.archives import arc_records, convert_arc, read_warc
from landfall.session import fresh_dir

FIELDS = {1: b"", 2: b"200 - - 0 x.arc "}


def arc(version, blocks):
    about = b"%d 0 test\nURL ...\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    for uri, block in blocks:
        out += b"%s 10.0.0.1 20010203040506 text/html %s%d\n%s\n" % (uri, FIELDS[version], len(block), block)
    return out


def test_converts_both_versions(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n"
    big, odd = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 100, b"\n\n 5\nWARC/1.0\n"
    (tmp_path / "a.arc").write_bytes(arc(1, [(b"http://a/1", http + big), (b"http://a/2", http + odd), (b"http://a/3", http)]))
    second = arc(2, [(b"http://b/1 2", http + big), (b"dns:b", b"plain"), (b"http://b/3", http + odd), (b"http://b/4", b"")])
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(second))
    to = fresh_dir(spark, "warc")
    convert_arc(spark, f"file://{tmp_path}", to, keep=F.col("uri"))
    got = {r.uri: r for r in read_warc(spark, to).collect()}
    payloads = {"http://a/1": big, "http://a/2": odd, "http://a/3": b"", "http://b/1 2": big, "dns:b": b"plain", "http://b/3": odd, "http://b/4": b""}
    assert set(got) == set(payloads)
    for uri, payload in payloads.items():
        row = got[uri]
        assert (row.payload_bytes, row.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert bytes(row.payload) == (b"" if uri == "http://a/1" else payload)
        assert row.date == "2001-02-03T04:05:06Z"
    assert got["http://a/1"].type == "revisit"
    assert got["http://a/1"].refers_to == got["http://b/1 2"].record_id
    assert got["dns:b"].type == got["http://b/4"].type == "resource"
    assert got["http://a/2"].type == got["http://b/3"].type == "response"


def test_damaged_header_is_named():
    with pytest.raises(ValueError, match="x: no ARC header line at byte"):
        list(arc_records(arc(1, [(b"u", b"abc")]) + b"rubbish\n", "x"))


def test_unpacks_record_by_record():
    data = gzip.compress(arc(1, [(b"http://a/%d" % i, b"%d " % i + bytes(1 << 20)) for i in range(48)]), 1)
    tracemalloc.start()
    assert [r["payload_bytes"] > 1 << 20 for r in arc_records(data, "x")] == [True] * 48
    assert tracemalloc.get_traced_memory()[1] < 12 << 20
    tracemalloc.stop()
