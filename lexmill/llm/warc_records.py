"""Read and write compressed WARC files (WARC 1.1, ISO 28500) with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 2**14
INFLATE_BYTES = 2**20
MAX_HEADER_BYTES = 2**25


class CorruptRecordError(ValueError):
    """Raised when a gzip member is not exactly one complete record with valid digests."""


class Record(NamedTuple):
    """A parsed record, or an ``error``, for the ``length`` archive bytes starting at ``offset``.

    Header names are lowercased. ``payload`` is the content block without any ``http_headers``.
    """

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm name and digest bytes."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if "=" not in value and len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member. Add its length and block digest; omit null headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Stream records from a seekable archive, keeping one in memory at a time.

    Corrupt byte ranges are yielded as error records, and reading resumes at the next gzip header.
    """
    offset, size = 0, source.seek(0, io.SEEK_END)
    while offset < size:
        source.seek(offset)
        try:
            content = _verify_record(*_parse_member(_inflate(source)))
            record = Record(offset, source.tell() - offset, *content)
        except (ValueError, zlib.error) as error:
            record = Record(
                offset,
                _find_next_member(source, offset) - offset,
                {},
                {},
                None,
                str(error),
            )
        yield record
        offset += record.length


def _inflate(source: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in bounded chunks, then seek to the end of that member."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        chunk = decompressor.unconsumed_tail or source.read(READ_BYTES)
        content = decompressor.decompress(chunk, INFLATE_BYTES)
        if not (chunk or content or decompressor.eof):
            raise CorruptRecordError("the archive ends inside a record")
        yield content
    source.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """A member's headers, and the block that their Content-Length delimits."""
    content = bytearray()
    while BLANK_LINE not in content:
        chunk = next(chunks, None)
        if chunk is None or len(content) > MAX_HEADER_BYTES:
            raise CorruptRecordError("the headers do not end")
        content += chunk
    raw_headers, _, content = content.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if (
        not raw_headers.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("the version line or the Content-Length is missing")
    length = int(headers["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(BLANK_LINE):
            break
    if content[length:] != BLANK_LINE:
        raise CorruptRecordError("the block does not have its Content-Length")
    return headers, bytes(memoryview(content)[:length])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _verify_record(headers: dict[str, str], block: bytes) -> tuple[dict, dict, bytes]:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    is_incomplete = headers.get("warc-type") == "revisit" or "warc-truncated" in headers
    for part, content in (
        ("block", block),
        ("payload", None if is_incomplete else payload),
    ):
        if digest_header := headers.get(f"warc-{part}-digest"):
            algorithm, expected_digest = parse_digest(digest_header)
            if (
                content is not None
                and hashlib.new(algorithm, content).digest() != expected_digest
            ):
                raise CorruptRecordError(f"the {part} does not have its digest")
    return headers, _parse_headers(raw_http_headers), payload


def _find_next_member(source: BinaryIO, offset: int) -> int:
    """Return the position of the next gzip header after ``offset``, or the archive size if none."""
    start = offset + 1
    while True:
        source.seek(start)
        chunk = source.read(READ_BYTES)
        if GZIP_MAGIC in chunk:
            return start + chunk.index(GZIP_MAGIC)
        if len(chunk) < READ_BYTES:
            return start + len(chunk)
        start += len(chunk) - len(GZIP_MAGIC) + 1
