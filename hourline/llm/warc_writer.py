"""Write pages as WARC transactions: a request, a response or revisit, and a metadata record."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct, unhex, when

from hourline.llm.arrays import text_or_empty
from hourline.llm.batches import flat_map
from hourline.llm.warc_format import format_fields, format_record
from hourline.operators.frames import LookupTable
from hourline.workspace import change_suffix

PAGE_ID_FIELD = "page-id"
DEFAULT_CAPTURE_TIME = datetime.fromtimestamp(0, UTC)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ROW_SEPARATOR = b"\0"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 0,
) -> None:
    """Write `page_id`, `url` and `html` as `.warc.gz` files to `output_dir`, which must not exist.

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the page with the largest
    id gets the response record and the others get revisit records. Null HTML is treated as empty, a
    null URL becomes `about:blank`, and a null id is omitted from the metadata and sorts lowest.
    Record ids are derived from the row, so a retried task writes identical bytes and duplicate rows
    form a single capture. Other columns are ignored, and empty input produces no records.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        struct("page_id", "url").alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    by_content = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.max("page").alias("original"), count("*").alias("n")
    ).filter("n > 1")
    with_original = hashed_pages.join(
        LookupTable.of_growing(duplicates.drop("n")).joinable(), "content", "left"
    )
    is_revisit = col("original") != col("page")
    captures = with_original.select(
        "page",
        when(is_revisit, col("original")).alias("original"),
        F.sha1("payload").alias("sha1"),
        length("payload").alias("size"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("body"),
    )
    gzip_members = flat_map(
        captures,
        partial(_serialise_capture, captured_at.astimezone(UTC)),
        "value binary",
    )
    # The text sink commits files atomically on any file system and writes the bytes unchanged.
    gzip_members.select(col("value").cast("string")).write.text(
        output_dir, "none", _ROW_SEPARATOR.decode()
    )
    change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def _serialise_capture(captured_at: datetime, *capture) -> Iterator[tuple[bytes]]:
    """Yield a capture's gzip members without the last byte, which the sink's row separator restores.

    The last member is the short metadata record, so its final byte (the most significant byte of
    the gzip size field) is always zero.
    """
    gzip_members = b"".join(
        format_record(*record)
        for record in _build_capture_records(captured_at, *capture)
    )
    yield (gzip_members.removesuffix(_ROW_SEPARATOR),)


def _build_capture_records(
    captured_at: datetime,
    page: dict,
    original: dict | None,
    sha1: str,
    size: int,
    body: bytes,
) -> Iterator[tuple[dict, bytes]]:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    target_uri = _target_uri(page)
    response_id = _make_record_id(page, sha1, "answer")

    def build_header(
        record_type: str, record_id: str, content_type: str, extra_fields: dict
    ) -> dict:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        return (
            common_fields
            | {"WARC-Target-URI": target_uri, "Content-Type": content_type}
            | extra_fields
        )

    def build_related_header(record_type: str, content_type: str) -> dict:
        link = {"WARC-Concurrent-To": response_id}
        return build_header(
            record_type, _make_record_id(page, sha1, record_type), content_type, link
        )

    host = target_uri.partition("//")[2].partition("/")[0]
    request = f"GET {target_uri.partition('#')[0]} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_related_header(
        "request", "application/http;msgtype=request"
    ), request.encode()

    response_fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"
    }
    if original:
        response_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, sha1, "answer"),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    record_type = "revisit" if original else "response"
    http_headers = format_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    )
    response_header = build_header(
        record_type, response_id, "application/http;msgtype=response", response_fields
    )
    yield response_header, b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (http_headers, body)

    metadata = format_fields({PAGE_ID_FIELD: page["page_id"]})
    yield build_related_header("metadata", "application/warc-fields"), metadata


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _make_record_id(page: dict, sha1: str, role: str) -> str:
    """Return a deterministic version 8 (custom) UUID derived from a SHA-256 hash."""
    digest = hashlib.sha256(
        repr((page["page_id"], page["url"], sha1, role)).encode()
    ).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[13:16]}-a{digest[17:20]}-{digest[20:32]}>"
