"""Read WARC archives and assemble their records into one nested row per capture.

A capture's records can appear in any order and in different archives, so they are joined on record
id. Payloads are kept out of aggregations and can be omitted entirely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from hourline.llm.batches import flat_map
from hourline.llm.components import connected_components
from hourline.llm.rows import deduplicate_by_key
from hourline.llm.warc_format import (
    CorruptArchiveError,
    Fields,
    parse_archive,
    parse_fields,
    payload_digest,
    parse_http_message,
)
from hourline.operators.crowding import salted_join
from hourline.workspace import materialize

RECORD_COLUMNS = {
    "record_type": "string",
    "record_id": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "target_uri": "string",
    "date": "string",
    "start_line": "string",
    "fields": "array<struct<name: string, value: string>>",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "problem": "string",
}

_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
_MESSAGE_COLUMNS = ("record_id", "start_line", "fields", "payload", "problem")
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one `RECORD_COLUMNS` row per record.

    `fields` holds a record's HTTP headers or metadata fields. Size and digest are computed from the
    payload, except for revisits, which only have a declared digest. `problem` reports a mismatch
    between the computed and declared digests. A corrupt archive yields its readable records followed
    by a `damaged` row. Each task holds one compressed archive at a time, which Spark limits to 2 GB.
    """
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return flat_map(
        files.select("path", "content"), partial(_parse_archive_rows, payloads), schema
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, with its related records nested.

    Each capture has `capture_id`, `record_type`, `target_uri`, `date`, `refers_to`, the `response`,
    and `requests` and `metadata` arrays sorted by record id. A record belongs to a capture if either
    references the other via `concurrent_to`, directly or through any number of links that do not
    pass through another capture's response. A revisit takes its payload from the record it refers
    to, and has a null payload if that record is missing.

    Records are deduplicated by id. Records without an id, and orphaned request or metadata records,
    are dropped. Empty input yields empty output.
    """
    records_with_id = records.select(*RECORD_COLUMNS).filter(
        col("record_id").isNotNull()
    )
    deduplicated = materialize(deduplicate_by_key(records_with_id, "record_id"))
    record_type = col("record_type")
    message = struct(*_MESSAGE_COLUMNS)
    related_records = (
        deduplicated.filter(record_type.isin("request", "metadata"))
        .join(_map_records_to_captures(deduplicated), "record_id")
        .groupBy("capture_id")
        .agg(
            collect_set(when(record_type == "request", message)).alias("requests"),
            collect_set(when(record_type == "metadata", message)).alias("metadata"),
        )
    )
    responses = _resolve_revisit_payloads(
        deduplicated.filter(record_type.isin(*_CAPTURE_RECORD_TYPES))
    )
    return responses.join(
        related_records, col("record_id") == col("capture_id"), "left"
    ).select(
        col("record_id").alias("capture_id"),
        *("record_type", "target_uri", "date", "refers_to"),
        struct("start_line", "fields", *_PAYLOAD_COLUMNS, "problem").alias("response"),
        *(
            sort_array(array_distinct(coalesce(name, array()))).alias(name)
            for name in ("requests", "metadata")
        ),
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each `record_id` to every `capture_id` it is linked to, directly or transitively."""
    response_ids = records.filter(
        col("record_type").isin(*_CAPTURE_RECORD_TYPES)
    ).select("record_id")
    edges = records.select("record_id", explode("concurrent_to").alias("other"))
    symmetric_edges = edges.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    direct_links = symmetric_edges.join(response_ids, "record_id", "left_semi").toDF(
        "capture_id", "record_id"
    )

    edges_from_related = records.filter(
        ~col("record_type").isin(*_CAPTURE_RECORD_TYPES)
    ).select(
        explode("concurrent_to").alias("record_id"), col("record_id").alias("other")
    )
    endpoints = ("record_id", "other")
    edges_between_related = (
        edges_from_related.filter("record_id != other")
        .join(response_ids, "record_id", "left_anti")
        .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("root"))
    )
    components = connected_components(edges_between_related)
    members = components.selectExpr(
        "explode(array(node, root)) AS record_id", "root"
    ).distinct()
    capture_roots = (
        direct_links.join(members, "record_id").select("capture_id", "root").distinct()
    )
    return direct_links.union(
        capture_roots.join(members, "root").select("capture_id", "record_id")
    )


def _resolve_revisit_payloads(responses: DataFrame) -> DataFrame:
    is_revisit = col("record_type") == "revisit"
    originals = responses.filter(~is_revisit)
    payloads = originals.select("record_id", struct(*_PAYLOAD_COLUMNS)).toDF(
        "refers_to", "of"
    )
    joined = salted_join(
        responses.filter(is_revisit), payloads, ["refers_to"], "record_id"
    )
    resolved = joined.withColumns(
        {name: coalesce(f"of.{name}", name) for name in _PAYLOAD_COLUMNS}
    )
    return originals.unionByName(resolved.drop("of"))


def _parse_archive_rows(payloads: bool, path: str, content: bytes) -> Iterator[tuple]:
    def to_row(values: dict) -> tuple:
        return tuple(map(values.get, RECORD_COLUMNS))

    try:
        for header, block in parse_archive(content):
            yield to_row(_parse_record(header, block, payloads))
    except CorruptArchiveError as error:
        yield to_row({"record_type": "damaged", "problem": f"{path}: {error}"})


def _parse_record(header: Fields, block: bytes, payloads: bool) -> dict:
    def get_header(name: str) -> str:
        return header.get(name, [""])[0]

    content_type = get_header("content-type").lower()
    if content_type.startswith("application/http"):
        start_line, fields, payload = parse_http_message(block)
    elif content_type.startswith("application/warc-fields"):
        start_line, fields, payload = None, parse_fields(block), b""
    else:
        start_line, fields, payload = None, {}, block

    algorithm, _, declared_digest = (
        get_header("warc-payload-digest").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    record = {
        "record_type": get_header("warc-type").lower(),
        "record_id": get_header("warc-record-id").strip("<>") or None,
        "concurrent_to": [
            linked_id.strip("<>") for linked_id in header.get("warc-concurrent-to", [])
        ],
        "refers_to": get_header("warc-refers-to").strip("<>") or None,
        "target_uri": get_header("warc-target-uri") or None,
        "date": get_header("warc-date") or None,
        "start_line": start_line,
        "fields": [
            (name, value) for name, values in fields.items() for value in values
        ],
    }
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    computed_digest = payload_digest(payload)
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": computed_digest,
        "payload": payload if payloads else None,
        "problem": (
            None
            if declared_digest in (None, computed_digest)
            else "payload differs from its digest"
        ),
    }
