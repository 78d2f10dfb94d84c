"""Parse individual WARC records (ISO 28500), uncompressed or stored as one gzip member each."""

import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

# read(offset, size) returns up to size bytes starting at the given file offset.
Reader = Callable[[int, int], bytes]

_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 24
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the payload without any HTTP header."""

    headers: dict[str, str]
    payload: bytes


def plain_record_end(read: Reader, offset: int) -> int | None:
    """Return the end offset of the record at ``offset``, or None if it is invalid or truncated."""
    size = _CHUNK_BYTES
    while (header_end := (buffer := read(offset, size)).find(BLANK_LINE)) < 0:
        if len(buffer) < size or size >= _MAX_HEADER_BYTES:
            return None
        size *= 8
    length_match = _CONTENT_LENGTH.search(buffer, 0, header_end + 2)
    if length_match is None:
        return None
    content_end = offset + header_end + len(BLANK_LINE) + int(length_match[1])
    is_terminated = read(content_end, len(BLANK_LINE)) == BLANK_LINE
    return content_end + len(BLANK_LINE) if is_terminated else None


def gzip_member_end(read: Reader, offset: int) -> int | None:
    """Return the end offset of the gzip member at ``offset``, or None if invalid or truncated."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        chunk = decompressor.unconsumed_tail
        if not chunk:
            chunk = read(offset, _CHUNK_BYTES)
            offset += len(chunk)
        try:
            if not decompressor.decompress(chunk, 128 * _CHUNK_BYTES) and not chunk:
                return None
        except zlib.error:
            return None
    return offset - len(decompressor.unused_data)


def parse_record(data: bytes) -> Record:
    """Parse ``data``, which must contain exactly one record, optionally gzip-compressed."""
    record = zlib.decompress(data, wbits=31) if data.startswith(GZIP_MAGIC) else data
    end = plain_record_end(lambda offset, size: record[offset : offset + size], 0)
    if not record.startswith(WARC_MAGIC) or end != len(record):
        raise ValueError(
            "each gzip member of an archive must hold exactly one WARC record"
        )
    header, _, content = record[: -len(BLANK_LINE)].partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if headers.get("content-type", "").startswith("application/http"):
        content = content.partition(BLANK_LINE)[2]
    return Record(headers, content)
