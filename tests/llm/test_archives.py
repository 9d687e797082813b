"""Web archives written by other tools, and paths as Spark resolves them."""

import base64
import gzip
import hashlib
import os

import pytest

from vitrine.llm import warc
from vitrine.llm.files import full_path, open_store


def record(kind, name, block, *headers, http=True):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID:<urn:{name}>", "Content-Length: " + str(len(block)), *headers]
    if http:
        lines.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def records():
    """Made-up records in the forms that crawlers write."""
    sha1 = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    long = b"\r\n\r\nlong" * 40_000
    return [
        (record("warcinfo", "info", b"software: none\r\n", http=False), None, 16),
        (record("response", "plain", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody", f"WARC-Payload-Digest: sha1:{sha1(b'body')}"), b"body", 4),
        (record("response", "long", b"HTTP/1.1 200 OK\r\n\r\n" + long, f"WARC-Payload-Digest: {sha1(long)}"), long, len(long)),
        (record("response", "chunks", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4;x=1\r\nab\r\n\r\n1\r\nc\r\n0\r\n\r\n",
                f"WARC-Payload-Digest: SHA1:{sha1(b'ab' + bytes([13, 10]) + b'c')}"), b"ab\r\nc", 5),
        (record("response", "joined", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nface\r\n it"), b"face\r\n it", 9),
        (record("response", "empty", b"HTTP/1.1 204 None\r\n\r\n"), b"", 0),
        (record("response", "broken", b"no header ends here"), b"", 0),
        (record("request", "ask", b"GET / HTTP/1.1\r\n\r\n"), None, 0),
        (record("resource", "file", b"as it is", http=False), b"as it is", 8),
        (record("revisit", "again", b"HTTP/1.1 200 OK\r\n\r\n"), None, None),
    ]


@pytest.mark.parametrize("name,pack", [("a.warc", lambda r: r), ("a.warc.gz", gzip.compress)])
def test_reads_archives_of_other_tools(spark, scratch, records, name, pack):
    with open(os.path.join(scratch, name), "wb") as out:
        out.write(b"".join(pack(r) for r, _, _ in records))
    warc.register(spark)
    read = spark.read.format("warc").option("verify", "true").load(scratch)
    names = [r.split(b"<urn:")[1].split(b">")[0].decode() for r, _, _ in records]
    assert [(r.record_id[5:-1], r.payload, r.payload_bytes) for r in read.collect()] == [
        (n, None if p is None else p, size) for n, (_, p, size) in zip(names, records)]
    narrow = spark.read.format("warc").schema("record_id string, payload_bytes long").load(scratch)
    assert {r.record_id[5:-1]: r.payload_bytes for r in narrow.collect()} == {n: s for n, (_, _, s) in zip(names, records)}
    assert [r.record_id for r in read.where("record_type = 'resource'").collect()] == ["<urn:file>"]


def test_wrong_digests_are_found(spark, scratch):
    with open(os.path.join(scratch, "a.warc"), "wb") as out:
        out.write(record("response", "x", b"HTTP/1.1 200 OK\r\n\r\nbody", "WARC-Payload-Digest: sha1:AAAA"))
    warc.register(spark)
    assert spark.read.format("warc").load(scratch).count() == 1
    with pytest.raises(Exception, match="does not match its digest"):
        spark.read.format("warc").option("verify", "true").load(scratch).collect()


def test_no_pages_make_no_records(spark, scratch):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0


def test_paths_without_a_scheme_lie_in_the_default_store(spark, scratch):
    """The cluster's default store is set for the test; nothing is read from it."""
    assert open_store(full_path(spark, scratch))[1] == scratch
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "viewfs://shared/")
    settings.set("fs.viewfs.mounttable.shared.link./data", f"file://{scratch}")
    try:
        assert full_path(spark, "/data/x") == "viewfs://shared/data/x"
        assert full_path(spark, f"file:{scratch}") == f"file:{scratch}"
    finally:
        settings.set("fs.defaultFS", before)
