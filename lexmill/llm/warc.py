"""Write pages to ``.warc.gz`` archives and read archives into a DataFrame.

Each task streams whole archives through Arrow's file systems: a shared mount, HDFS, S3 and so on.
Archives on a file system that only Spark can open are read through Spark.
"""

import hashlib
import io
import re
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.columns import as_text, join_lookup
from lexmill.llm.tasks import Batches, batch_rows, map_batches
from lexmill.llm.warc_records import (
    CorruptRecordError,
    Record,
    encode_record,
    format_digest,
    parse_digest,
    read_records,
)
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.sources.filesystem import Location
from lexmill.sources.workspace import staged_briefly, write_table

REVISIT_BYTES = 1000
BUFFER_BYTES = 4 * 2**20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
NO_URL = "about:blank"

# Maps Hadoop URI schemes to Arrow schemes for the file systems that Arrow can stream.
STREAMED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

PLACE = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX = pa.schema({"page_id": pa.int64(), "url": pa.string(), **PLACE})
RECORDS = pa.schema(
    {
        **PLACE,
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record, and the others become revisit records that reference it and have no payload.
    The IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. The returned table,
    saved as ``index``, lists each record's ``archive``, ``offset`` and ``length``; its presence
    marks the output as complete. Each archive is renamed to its final name only once fully written,
    and a retried task overwrites it.

    Null HTML is treated as empty and a null URL as ``about:blank``. URLs are percent-encoded as
    needed for headers. Rows tied for the largest ID all become responses, and null IDs sort lowest.
    Each page is one record regardless of size. Other columns are ignored, and empty input produces
    no archives. A scheme not in ``STREAMED_SCHEMES`` raises ``ValueError`` before any work starts.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    if not _can_stream(target):
        raise ValueError(
            f"archives go to {', '.join(STREAMED_SCHEMES)} only, not to {folder}"
        )
    payload = as_text("html").cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )

    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write = partial(
        _write_archive, target.qualified(), date.strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with staged_briefly(duplicates_df.drop("copies"), "originals") as originals:
        target.make_folder()
        joined_df = join_summary(
            hashed_df, broadcast_if_small(originals), ["content"]
        ).drop("content")
        return write_table(map_batches(joined_df, write, INDEX), f"{folder}/index")


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path``, validating record lengths and digests.

    Each row holds one record's ``archive``, ``offset``, ``length``, ``record_type``, ``url``,
    ``headers`` (keyed by lowercase name) and ``payload``. ``payload_bytes`` and ``payload_digest``
    (hex) describe the full payload, which for a revisit is stored in another record. Missing fields
    are null. A corrupt record raises an error if ``strict`` is set, and otherwise yields a row with
    an ``error``. Subfolders are read recursively, and a folder without archives produces no rows.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.load(path, "binaryFile")
    can_stream = _can_stream(Location(spark, path))

    def read_rows(batches: Batches) -> Iterator[tuple[dict, int]]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            archive = file["path"].as_py()
            if can_stream:
                filesystem, file_path = _resolve_filesystem(archive)
                raw = filesystem.open_input_file(file_path)
            else:
                raw = pa.BufferReader(file["content"].as_buffer())
            with io.BufferedReader(raw, BUFFER_BYTES) as source:
                for record in read_records(source):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{archive}, byte {record.offset}: {record.error}"
                        )
                    yield _record_to_row(archive, record), record.length + len(
                        record.payload or b""
                    )

    input_df = files.select("path") if can_stream else files.select("path", "content")
    return map_batches(
        input_df,
        lambda batches: batch_rows(read_rows(batches), RECORDS, BUFFER_BYTES),
        RECORDS,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit from ``read_archives`` with its referenced payload, or null if missing."""
    headers = F.col("headers")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.filter(is_revisit)
        .select(headers["warc-refers-to"].alias("id"))
        .distinct()
    )
    payloads = records.filter(~is_revisit).select(
        headers["warc-record-id"].alias("id"), "payload"
    )
    originals = payloads.join(referenced_ids, "id", "left_semi").dropDuplicates(["id"])
    joined_df, payload_col = join_lookup(
        records.filter(is_revisit), headers["warc-refers-to"], originals
    )
    resolved_df = joined_df.withColumn("payload", F.col(payload_col)).drop(payload_col)
    return records.filter(~is_revisit).unionByName(resolved_df)


def _can_stream(location: Location) -> bool:
    return location.qualified().partition(":")[0] in STREAMED_SCHEMES


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, authority, name = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups("")
    return FileSystem.from_uri(
        f"{STREAMED_SCHEMES.get(scheme, scheme)}://{authority}{quote(name)}"
    )


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"

    def write_pages(first: dict) -> Iterator[tuple[dict, int]]:
        filesystem, output_dir = _resolve_filesystem(folder)
        temp_path = f"{output_dir}/_{uuid4().hex}.open"
        with filesystem.open_output_stream(temp_path, None, BUFFER_BYTES) as sink:
            offset = sink.write(_warcinfo_record(name, date))
            for page in chain([first], pages):
                length = sink.write(_page_record(date, **page))
                entry = {
                    "archive": f"{folder}/{name}",
                    "offset": offset,
                    "length": length,
                }
                yield {"page_id": page["page_id"], "url": page["url"], **entry}, length
                offset += length
        filesystem.move(temp_path, f"{output_dir}/{name}")

    if first_page := next(pages, None):
        yield from batch_rows(write_pages(first_page), INDEX, BUFFER_BYTES)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, b"software: lexmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    def format_target_uri(address: str | None) -> str:
        return NO_URL if address is None else quote(address, safe=string.punctuation)

    digest = format_digest(hashlib.sha1(payload).digest())
    http_head = HTTP_HEAD.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers | revisit_headers, http_head)


def _record_to_row(archive: str, record: Record) -> dict:
    headers, payload = record.headers, record.payload
    size = None if payload is None else len(payload)
    if headers.get("warc-type") == "revisit":
        content_length = record.http_headers.get("content-length", "")
        payload = None
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
    digest = headers.get("warc-payload-digest")
    return {
        **record._asdict(),
        "archive": archive,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": parse_digest(digest)[1].hex() if digest else None,
    }
