import gzip
import hashlib
import io
import random

import pytest

from barflow.llm.queries import archived_pages
from barflow.llm.warc import archive_pages, read_archives, record, records, write_archives
from barflow.sources.tables import table_path


def test_round_trip(spark, scratch):
    random.seed(6)
    texts = ["p" * 99, "q" * 100, "é" * 50, "é" * 49, "", None, "long " * 60_000, "\r\n\r\nWARC/1.1\r\n" * 20]
    rows = [(i * 3 % 61, f"http://x/{i} ü\r\n", random.choice(texts), "x") for i in range(60)] + [(None, None, "q" * 100, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    got = read_archives(write_archives(pages, f"{scratch}/warc", archive_bytes=2000)).collect()
    first = {}
    for i, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(html) if first.get(html, i) != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers, True))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert archive_pages(pages.limit(0)).count() == 0


def test_broken_archives_are_noticed():
    good = record("response", "urn:page:1", "2025-01-01T00:00:00Z", b"text", hashlib.sha256(b"text").hexdigest())
    wrong = record("response", "urn:page:2", "2025-01-01T00:00:00Z", b"text", "0")
    found = list(records(io.BytesIO(good + wrong).read, with_payload=True))
    assert [(r["payload"], r["valid"]) for r in found] == [(b"text", True), (b"text", False)]
    plain = gzip.decompress(good)
    at = plain.index(b"Content-Length: ", plain.index(b"msgtype")) + 16
    for broken in (good[:-20], gzip.compress(b"x" + plain), gzip.compress(plain + b"more"), gzip.compress(plain[:at] + b"9" + plain[at:])):
        with pytest.raises(ValueError):
            list(records(io.BytesIO(broken).read))


def test_archived_pages_tell_whether_they_are_whole(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"page {i % 2} " * 30) for i in range(4)], "page_id long, url string, html string")
    pages.write.parquet(table_path(str(scratch), "pages"))
    assert [r.valid for r in archived_pages(spark, str(scratch)).collect()] == [True] * 4
