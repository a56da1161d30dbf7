"""Tests for WARC round trips and for reading synthetic archives that mimic other crawlers."""

import base64
import gzip
import hashlib

import pytest

from hourline.llm import queries
from hourline.llm.warc_format import CorruptArchiveError, parse_archive
from hourline.llm.warc_reader import assemble_captures, read_records
from hourline.llm.warc_writer import write_archives
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# The third page is crafted to look like the start of another WARC record.
PAGES = [
    (1, "http://a.example/1", "<p>é😀</p>"),
    (7, "http://b.example/é x\r\nWARC-Type: forged", "<p>é😀</p>"),
    (3, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (4, "http://a.example/1", None),
    (2, "", ""),
    (None, "http://a.example/long", generate_text(0, 100_000)),
]


def build_warc_record(
    record_type, record_id, block=b"", content_type="application/http", **link_headers
):
    fields = {
        "WARC-Type": record_type,
        "warc-record-id": f"<urn:{record_id}>",
        "Content-Type": content_type,
    }
    lines = [f"{field}: {value}" for field, value in fields.items()]
    for field, target_ids in link_headers.items():
        lines += [
            f"WARC-{field.replace('_', '-')}:\r\n <urn:{target_id}>"
            for target_id in target_ids.split()
        ]
    header = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crawl")
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [*PAGES, PAGES[0]], SCHEMA)
    )
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return (
        data_dir / "archives",
        queries.archived_pages(spark, str(data_dir), str(data_dir)).collect(),
    )


def test_duplicate_payloads_become_revisits_of_largest_page_id(archived):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {1: 7, 2: 4}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    expected = [build_expected_row(page_id, html) for page_id, _, html in PAGES]
    assert sorted(map(tuple, archived[1]), key=str) == sorted(expected, key=str)


def test_archives_are_valid_gzip_and_deduplicate_payloads(archived):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archived[0].glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert (
        content.count(PAGES[0][2].encode()) == 1
        and b"\nWARC-Type: forged" not in content
    )


def test_assembles_records_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    metadata_type = "application/warc-fields"
    first_archive = [
        build_warc_record("warcinfo", "info"),
        build_warc_record(
            "metadata",
            "m1",
            b"hops: L\r\nlink: x\r\nlink: y\r\n",
            metadata_type,
            Concurrent_To="q1",
        ),
        build_warc_record(
            "response",
            "r1",
            b"HTTP/1.1 200 OK\nServer: s\n\nbody",
            Concurrent_To="q1 gone",
        ),
        build_warc_record(
            "request", "q2", b"GET /2 HTTP/1.1\r\n\r\n", Concurrent_To="r2"
        ),
        build_warc_record("request", "orphan", Concurrent_To="lost"),
    ]
    second_archive = [
        build_warc_record(
            "request", "q1", b"POST /1 HTTP/1.1\r\n\r\nform", Concurrent_To="r1"
        ),
        build_warc_record(
            "revisit",
            "r2",
            b"HTTP/1.1 200 OK\r\n\r\n",
            Refers_To="r1",
            Concurrent_To="m3",
        ),
        build_warc_record("metadata", "m2", b"", metadata_type, Concurrent_To="r2"),
        build_warc_record("metadata", "m3", b"", metadata_type),
        build_warc_record("revisit", "r3", Refers_To="gone"),
        first_archive[2],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive) + b"made-up damage")
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive))
    )
    records_df = read_records(spark, str(tmp_path))
    r1, r2, r3 = sorted(assemble_captures(records_df).collect())

    assert (r1.response.payload, r1.response.fields) == (b"body", [("server", "s")])
    assert [(request.start_line, request.payload) for request in r1.requests] == [
        ("POST /1 HTTP/1.1", b"form")
    ]
    assert [record.fields for record in r1.metadata] == [
        [("hops", "L"), ("link", "x"), ("link", "y")]
    ]
    assert (r2.refers_to, r2.response.payload, r2.response.payload_bytes) == (
        "urn:r1",
        b"body",
        4,
    )
    assert [record.record_id for record in r2.requests + r2.metadata] == [
        "urn:q2",
        "urn:m2",
        "urn:m3",
    ]
    assert (r3.response.payload, r3.requests, r3.metadata) == (None, [], [])
    (corrupt_record,) = records_df.filter("problem IS NOT NULL").collect()
    assert (
        corrupt_record.record_type == "damaged"
        and "first.warc" in corrupt_record.problem
    )


def test_follows_links_transitively_but_not_through_responses(spark, tmp_path):
    records = [
        build_warc_record("response", "r1"),
        build_warc_record("request", "m0", Concurrent_To="r1 m0"),
        *(
            build_warc_record("metadata", f"m{n}", Concurrent_To=f"m{n - 1}")
            for n in range(1, 5)
        ),
        build_warc_record("metadata", "m5", Concurrent_To="m3 m4 m6"),
        build_warc_record("metadata", "m6"),
        build_warc_record("response", "r2", Concurrent_To="r1"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(records))
    r1, r2 = sorted(assemble_captures(read_records(spark, str(tmp_path))).collect())
    assert [record.record_id for record in r1.requests + r1.metadata] == [
        f"urn:m{n}" for n in range(7)
    ]
    assert r2.requests + r2.metadata == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_archive_yields_complete_records_before_raising(pack):
    blocks = {"a": b"kept", "b": bytes(range(256))}
    archive = b"".join(
        pack(build_warc_record("resource", *item)) for item in blocks.items()
    )
    records = parse_archive(archive[:-100])
    assert next(records)[1] == b"kept"
    with pytest.raises(CorruptArchiveError):
        next(records)


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(create_local_dataframe(spark, [], SCHEMA), f"{tmp_path}/archives")
    assert assemble_captures(read_records(spark, f"{tmp_path}/archives")).isEmpty()
