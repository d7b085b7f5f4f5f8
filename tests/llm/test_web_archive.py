import base64
import hashlib

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flightdeck.llm import web_archive
from flightdeck.llm.web_archive import archived_pages, field, read_archive, record_bytes, write_archive
from flightdeck.sources.storage import new_run_dir
from tests.conftest import ODD, SF

PAGES = "id long, url string, payload binary"


@pytest.mark.parametrize("tables", [SF, ODD])
def test_each_distinct_page_is_a_response_and_the_others_revisit_it(spark, tables):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    first = {}
    for i, html in sorted(pages):
        first.setdefault(html, i)
    expected = {
        (i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), *(("response", None) if first[html] == i else ("revisit", first[html])))
        for i, html in pages
    }
    assert {tuple(r) for r in archived_pages(spark, tables).collect()} == expected


def archive(spark, rows, **options):
    path = new_run_dir(spark, "archive")
    write_archive(spark.createDataFrame(rows, PAGES), path, **options)
    return path


def test_records_come_back_byte_for_byte_and_payloads_are_stored_once(spark):
    path = archive(spark, [(1, "http://a", b"same"), (2, None, b"same"), (3, "http://c\r\nX: 1", None), (4, "", b"\x00\xff")], date=F.lit("2026-01-02 03:04:05").cast("timestamp"))
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = read_archive(spark, path)
    got = {r.id: r for r in records.select("id", "payload", record_bytes(F.col("head"), F.col("payload")).alias("record")).collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {1: b"same", 2: b"same", 3: b"", 4: b"\x00\xff"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 4\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(b"same").digest())
    assert bytes(got[1].record) == (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:1>\r\nWARC-Date: 2026-01-02T03:04:05Z\r\nWARC-Target-URI: http://a\r\n"
        b"WARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: " + str(len(http) + 4).encode() + b"\r\n\r\n"
        + http + b"same\r\n\r\n"
    )
    assert b"WARC-Refers-To: <urn:x-page:1>" in bytes(got[2].record) and bytes(got[2].record).endswith(http + b"\r\n\r\n")
    assert b"WARC-Target-URI: http://c X: 1\r\n" in bytes(got[3].record)


def test_repeated_and_null_ids_short_payloads_and_empty_tables(spark):
    rows = [(1, "a", b"x" * 9), (1, "a", b"x" * 9), (None, "b", b"x" * 9), (5, "c", b"s"), (6, "d", b"s")]
    records = read_archive(spark, archive(spark, rows, least_bytes=5))
    got = sorted((r.id or 0, r.kind) for r in records.select("id", field(F.col("head"), "WARC-Type").alias("kind")).collect())
    assert got == [(0, "revisit"), (1, "response"), (1, "response"), (5, "response"), (6, "response")]
    assert read_archive(spark, archive(spark, [])).count() == 0


def test_a_payload_with_many_records_is_read_in_copies(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "SHARED_BY", 10)
    path = archive(spark, [(i, "u", b"same") for i in range(200)] + [(999, "u", b"other")])
    assert spark.read.parquet(f"{path}/records").select("digest", "copy").distinct().count() > 15
    assert sorted((r.id, bytes(r.payload)) for r in read_archive(spark, path).collect()) == [(i, b"same") for i in range(200)] + [(999, b"other")]


def test_a_damaged_payload_is_an_error(spark):
    path, damaged = archive(spark, [(1, "a", b"whole")]), new_run_dir(spark, "damaged")
    spark.read.parquet(f"{path}/records").write.parquet(f"{damaged}/records")
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"broken")).write.parquet(f"{damaged}/payloads")
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        read_archive(spark, damaged).collect()
