"""Low-level serialisation and parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

Fields = dict[str, list[str]]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE_RE = re.compile(rb"\n\r?\n")
_FOLDED_LINE_RE = re.compile(r"\n[ \t]+")
_RECORD_HEADER_RE = re.compile(rb"\s*+WARC/[^\n]*+\n(?:[^\r\n][^\n]*+\n)*+\r?\n")
_READ_CHUNK_BYTES = 4096
_SHORT_RECORD_BYTES = 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated and cannot be read any further."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialise fields as header lines, skipping None values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member, so readers can seek to any record."""
    header = format_fields({**fields, "Content-Length": len(block)})
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block)
    # For short records, initialising full-size zlib tables costs more than the compression itself.
    window_bits, memory_level = (
        (10, 3) if len(record) <= _SHORT_RECORD_BYTES else (15, 7)
    )
    compressor = zlib.compressobj(1, wbits=16 + window_bits, memLevel=memory_level)
    return compressor.compress(record) + compressor.flush()


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into lists of values keyed by lower-case name, joining folded lines."""
    fields: Fields = {}
    for line in _FOLDED_LINE_RE.sub(
        " ", lines.decode(errors="replace").replace("\r", "")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def parse_http_message(block: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and body."""
    head, *body = _BLANK_LINE_RE.split(block, maxsplit=1)
    start_line, _, headers = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        parse_fields(headers),
        b"".join(body),
    )


def parse_archive(content: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header and block from a plain or gzipped archive, decompressing lazily."""
    buffer, header, length = bytearray(), None, 0
    for chunk in (
        _iter_decompressed_chunks(content)
        if content.startswith(_GZIP_MAGIC)
        else _iter_chunks(content)
    ):
        buffer += chunk
        while True:
            if header is None and (header_match := _RECORD_HEADER_RE.match(buffer)):
                header = parse_fields(header_match[0])
                length = _parse_content_length(header)
                del buffer[: header_match.end()]
            if header is None or len(buffer) < length:
                break
            yield header, bytes(buffer[:length])
            del buffer[:length]
            header = None
        if header is None and not b"WARC/".startswith(buffer.lstrip()[:5]):
            raise CorruptArchiveError("no record starts here")
    if header is not None or buffer.strip():
        raise CorruptArchiveError("a record is cut off")


def _parse_content_length(header: Fields) -> int:
    raw_length = header.get("content-length", [""])[0]
    if not raw_length.isdecimal():
        raise CorruptArchiveError("a record has no length")
    return int(raw_length)


def _iter_chunks(content: bytes) -> Iterator[bytes]:
    return (
        content[offset : offset + _READ_CHUNK_BYTES]
        for offset in range(0, len(content), _READ_CHUNK_BYTES)
    )


def _iter_decompressed_chunks(content: bytes) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits=31)
    try:
        for compressed in _iter_chunks(content):
            while compressed:
                if decompressor.eof:
                    decompressor = zlib.decompressobj(wbits=31)
                yield decompressor.decompress(compressed)
                compressed = decompressor.unused_data
    except zlib.error as error:
        raise CorruptArchiveError(str(error)) from error
    if not decompressor.eof:
        raise CorruptArchiveError("a gzip member is cut off")
