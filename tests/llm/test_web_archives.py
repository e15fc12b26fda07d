"""Pages through an archive and back; payloads hold made-up record marks on purpose."""

import base64
import hashlib

import pytest

from trailcount.llm.warc import read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: {}\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"


def odd_pages():
    bodies = ["", None, "<p>é𝄞\r\n\r\nx", "WARC/1.1\r\n", "WARC/1.1\r\n\r\n\r\n", "a" + FAKE.format(40) * 3 + "b", FAKE.format(7), "WARWARC/1.1\r\n", "\r\n\r\n", "same", "same", "same"]
    return [(i, None if i % 5 == 0 else f"http://x/{i}\n", b, "kept") for i, b in enumerate(bodies + [f"page {i} " + FAKE.format(i) * (i % 3) for i in range(60)])]


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_every_page_comes_back(spark, tmp_path, split_bytes):
    rows = odd_pages()
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = {int(r.page_id): r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [r[0] for r in rows]
    last = {r[2] or "": r[0] for r in rows}
    for i, url, body, _ in rows:
        r, raw = got[i], (body or "").encode()
        stored = last[body or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, body or "") if stored == i else ("revisit", str(stored), None))
        assert r.url == (url and url.strip())


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
