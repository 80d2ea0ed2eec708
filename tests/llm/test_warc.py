"""Archives hold each payload once and give every page back."""

import base64
import datetime as dt
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cumulus.llm import warc as W

WHEN = dt.datetime(2024, 5, 6, 7, 8, 9)


def pages(spark):
    """Made-up pages: copies, payloads that hold records themselves, and rows without an id, address or text."""
    quoted = "WARC/1.1\r\nWARC-Record-ID: <urn:archive:x:1>\r\n\r\nWARC/1.1\r\n\r\n\r\n"
    rows = [(k, f"http://a.example/{k}", "<p>same é</p>") for k in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u\r\nContent-Length: 3", quoted), (103, "u", quoted + "x"), (104, "u", "\r\n" * 9),
             (105, "u", "once"), (105, "u", "once"), (None, "u", "<p>same é</p>"), (None, "u", "no id"), (106, "u", "long " * 200_000)]
    return spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, type string").repartition(5)


@pytest.mark.parametrize("smallest", [0, 100])
def test_every_page_is_read_back(spark, tmp_path, smallest):
    source = pages(spark)
    name = W.write_archive(source, f"{tmp_path}/warc", WHEN, smallest=smallest)
    records = W.read_archive(spark, f"{tmp_path}/warc", name)
    expected, greatest = [], {}
    given = [(r.page_id, (r.html or "").encode()) for r in source.collect()]
    for page, payload in given:
        greatest[payload] = max(greatest.get(payload, -1), -1 if page is None else page)
    for page, payload in given:
        original = greatest[payload]
        same = len(payload) < smallest or original in (page, -1)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(("" if page is None else str(page), "response" if same else "revisit", "" if same else str(original), digest, payload))
    got = W.resolved(records, "payload").select("id", "type", F.coalesce("refers_to", F.lit("")), "digest", "payload").collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(expected)
    stored = records.where("payload is not null").count()
    assert stored == sum(e[1] == "response" for e in expected)


def test_files_are_plain_records(spark, tmp_path):
    W.write_archive(pages(spark).where("page_id < 2").coalesce(1), f"{tmp_path}/warc", WHEN)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(Path(tmp_path, "warc").glob("part-*")))
    seen = []
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        version, *fields = head.decode().split("\r\n")
        fields = dict(f.split(": ", 1) for f in fields)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z" and rest[size : size + 4] == b"\r\n\r\n"
        seen.append((fields["WARC-Type"], rest[:size].split(b"\r\n\r\n", 1)[1].decode()))
        data = rest[size + 4 :]
    assert sorted(seen) == [("response", "<p>same é</p>"), ("revisit", "")]


def test_empty_table(spark, tmp_path):
    name = W.write_archive(pages(spark).where("false"), f"{tmp_path}/warc", WHEN)
    assert W.read_archive(spark, f"{tmp_path}/warc", name).count() == 0
