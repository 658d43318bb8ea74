"""WARC archives round-trip every page, use standard gzip, and report corrupt records."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexmill.llm import warc
from lexmill.llm.warc import read_archives, resolve_revisits, write_archives
from lexmill.llm.warc_records import encode_record, read_records
from tests.llm.texts import random_text
from tests.support import bag, table

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"
# Synthetic pages. Duplicate payloads become revisit records only at 1000 bytes or more.
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    (1, "http://a.test/1", LARGE, 0),
    (9, "http://a.test/9", LARGE, 0),
    (9, "http://a.test/9", LARGE, 0),
    (None, "http://a.test/none", LARGE, 0),
    (3, "http://a.test/3", SMALL, 0),
    (4, "http://a.test/4", SMALL, 0),
    (5, None, None, 0),
    (
        6,
        "http://a.test/é\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        0,
    ),
    (7, "http://a.test/long", random_text(1, 600_000), 0),
]
VALID_RECORD = encode_record(
    {"WARC-Type": "resource"}, random.Random(1).randbytes(40_000)
)


def member(headers, block):
    return gzip.compress(b"WARC/1.0\r\n" + headers + b"\r\n\r\n" + block + b"\r\n\r\n")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "crawl 100%"
    write_archives(table(spark, PAGES_SCHEMA, ROWS).repartition(3), str(path))
    return path


@pytest.mark.parametrize("streamed", [True, False])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, folder, streamed, monkeypatch
):
    if not streamed:
        monkeypatch.setattr(warc, "STREAMED_SCHEMES", {})
    ids = {
        name: F.col("headers")[name].cast("bigint")
        for name in ("page-id", "refers-to-page-id")
    }
    records = (
        read_archives(spark, str(folder))
        .filter("record_type != 'warcinfo'")
        .withColumns(ids)
    )
    revisits = records.filter("record_type != 'response'")
    assert bag(revisits, "record_type", *ids, "payload").keys() == {
        ("revisit", 1, 9, None),
        ("revisit", None, 9, None),
    }
    payloads = [(page_id, (html or "").encode()) for page_id, _, html, _ in ROWS]
    expected = [
        (page_id, body, len(body), hashlib.sha1(body).hexdigest())
        for page_id, body in payloads
    ]
    actual = bag(
        resolve_revisits(records),
        "page-id",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == {row: expected.count(row) for row in expected}
    urls = {"about:blank", "http://a.test/%C3%A9%0D%0AWARC-Type:%20forged"}
    assert urls <= {row.url for row in records.select("url").collect()}


def test_index_entries_point_to_single_record_gzip_members(spark, folder):
    entries = spark.read.parquet(f"{folder}/index").collect()
    assert len(entries) == len(ROWS) and not list(folder.glob("*.open"))
    for entry in (entry for entry in entries if entry.page_id):
        archive_bytes = Path(entry.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(
            archive_bytes[entry.offset : entry.offset + entry.length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"\nPage-ID: %d\r" % entry.page_id in record
        )


# Each of these is deliberately corrupted for the test.
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (member(b"Content-Length: 3", b"four"), "Content-Length"),
        (member(b"Content-Length: 5", b"four"), "Content-Length"),
        (member(b"Content-Length: 1", bytes(50_000_000)), "Content-Length"),
        (member(b"Content-Length: -4", b"four"), "missing"),
        (
            member(b"Content-Length: 1\r\nWARC-Block-Digest: sha1:" + b"A" * 32, b"x"),
            "block",
        ),
        (
            member(b"Content-Length: 1\r\nWARC-Payload-Digest: md5:" + b"0" * 32, b"x"),
            "payload",
        ),
        (gzip.compress(b"no record"), "headers do not end"),
        (VALID_RECORD[:20_000] + b"flipped" + VALID_RECORD[20_007:], "decompressing"),
        (b"not gzip at all", "decompressing"),
    ],
    ids=lambda value: value if isinstance(value, str) else "member",
)
def test_reader_reports_corrupt_record_and_continues(damaged, complaint):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert complaint in corrupt.error and corrupt[:2] == (
        len(VALID_RECORD),
        len(damaged),
    )
    assert before.payload == after.payload and len(after.payload) == 40_000


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    headers = (
        b"content-length:4\r\nX-Note: two\r\n lines\r\nWARC-Block-Digest: SHA-256:"
        + digest
    )
    (record,) = read_records(io.BytesIO(member(headers, b"body")))
    assert (record.error, record.payload, record.headers["x-note"]) == (
        None,
        b"body",
        "two lines",
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-5])
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    assert bag(lenient_df, "error").keys() == {
        (None,),
        ("the archive ends inside a record",),
    }
    with pytest.raises(Exception, match=f"byte {len(VALID_RECORD)}: the archive ends"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    path = str(tmp_path / "empty")
    pages = table(spark, PAGES_SCHEMA, [])
    assert (
        write_archives(pages, path).count() == read_archives(spark, path).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, path)


def test_reads_archives_recursively(spark, tmp_path):
    for subdir in ("", "one", "two/deeper", "day=3"):
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / subdir / "part.warc.gz").write_bytes(VALID_RECORD * 2)
    assert read_archives(spark, str(tmp_path)).count() == 8


def test_write_fails_fast_on_unsupported_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri())
    with pytest.raises(ValueError, match="not to viewfs:"):
        write_archives(
            table(spark, PAGES_SCHEMA, ROWS[:1]), "viewfs://archives/mounted/crawl"
        )
    assert not list(tmp_path.iterdir())
