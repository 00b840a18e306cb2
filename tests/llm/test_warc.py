"""All pages and WARC records in this file are synthetic test data."""

from __future__ import annotations

import gzip
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from lastro.llm import queries
from lastro.llm.warc_reader import assemble_captures, read_records
from lastro.llm.warc_records import CorruptArchiveError, serialize_record, parse_records
from lastro.llm.warc_writer import write_archives
from lastro.runtime.session import settings
from tests.llm.support import count_sql_rows, count_values, make_df, format_schema
from tests.support import records

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1."


def make_pages_df(spark, rows):
    schema = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return make_df(spark, schema, rows, clashing=True)


def make_warc_record(record_type: str, id: str, *concurrent_ids: str) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: {other_id}\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n  {id}\r\n{concurrent_headers}Content-Length: 0"
    return f"{header}\r\n\r\n\r\n\r\n".encode()


def summarize_capture(capture: dict) -> tuple:
    ids = (
        [record["record_id"] for record in capture[name] or []]
        for name in ("requests", "metadata")
    )
    return (capture["response"] or {}).get("record_type"), *ids


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_records_are_parsed_by_content_length_across_chunk_boundaries(size):
    blocks = [WARC_LIKE_PAYLOAD.encode(), b"", bytes(range(256))]
    content = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    chunks = [
        content[offset : offset + size] for offset in range(0, len(content), size)
    ]
    assert [block for _, block in parse_records(chunks)] == blocks
    for corrupt_content in (content[:-10], b"junk" + content):
        with pytest.raises(CorruptArchiveError):
            list(parse_records([corrupt_content]))


def test_captures_are_assembled_across_files_from_references_in_either_direction(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("warcinfo", "w"),
    ]
    plain_records += [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("metadata", "m2", "r1", "r2"),
    ]
    gzip_records = [
        make_warc_record("revisit", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("response", "r3"),
    ]
    gzip_records += [make_warc_record("request", "lost", "absent"), *plain_records[:2]]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = records(assemble_captures(read_records(spark, str(tmp_path))))
    assert sorted(
        (capture["capture_id"], *summarize_capture(capture)) for capture in captures
    ) == [
        ("lost", None, ["lost"], []),
        ("r1", "revisit", ["q1"], ["m1", "m2"]),
        ("r2", "response", ["q2"], ["m2"]),
        ("r3", "response", [], []),
    ]


def test_capture_with_many_related_records_is_split_across_rows(spark, tmp_path):
    metadata_records = [make_warc_record("metadata", f"m{n}", "r") for n in range(500)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("response", "r"), *metadata_records])
    )
    rows = records(
        assemble_captures(read_records(spark, str(tmp_path)), companions_per_row=50)
    )
    assert [row["part"] for row in rows if row["response"]] == [0]
    assert sum(len(row["metadata"]) for row in rows) == 500
    assert max(len(row["metadata"]) for row in rows) < 100


@pytest.mark.parametrize("split_bytes", [257, 1000])
def test_uncompressed_file_is_read_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    blocks = [
        WARC_LIKE_PAYLOAD.encode() * (n % 4) + bytes(range(256))[-n:] for n in range(60)
    ]
    content = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        rows = records(read_records(spark, str(tmp_path)))
    assert [row["payload"] for row in rows] == blocks


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", "r")[:30])
    with pytest.raises(Exception, match="cut.warc: the last record is cut off"):
        read_records(spark, str(tmp_path)).collect()


def test_writer_rolls_over_files_and_compresses_each_record_separately(spark, tmp_path):
    output_dir = tmp_path / "web [archive] 100%"
    rows = [
        (n, f"http://example.org/é {n}\r\nX: y#top", f"{WARC_LIKE_PAYLOAD}{n}")
        for n in range(30)
    ]
    files = records(
        write_archives(make_pages_df(spark, rows), str(output_dir), max_file_bytes=3000)
    )
    assert len(files) == len(list(output_dir.iterdir())) > 3
    assert sum(file["captures"] for file in files) == 30
    gzip_member = zlib.decompressobj(wbits=31).decompress(
        min(output_dir.iterdir()).read_bytes()
    )
    assert [fields["warc-type"] for fields, _ in parse_records([gzip_member])] == [
        "request"
    ]

    captures_df = assemble_captures(read_records(spark, str(output_dir)))
    actual = count_values(
        captures_df, "requests[0].start_line", "string(response.payload)"
    )
    request_template = "GET /%C3%A9%20{}%0D%0AX:%20y HTTP/1.1"
    assert actual == Counter((request_template.format(n), html) for n, _, html in rows)
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(output_dir))


def test_handles_edge_case_rows(spark, tmp_path):
    short_html = "é" * 49 + "x"
    shared_html = "é" * 50
    long_html = "<p>" * 1_000_000
    expected = [
        (1, None, None),
        (2, "", None),
        (3, short_html, None),
        (4, short_html, None),
        (7, shared_html, 5),
    ]
    expected += [
        (5, shared_html, None),
        (None, shared_html, 5),
        (8, long_html, None),
        (9, long_html, 8),
    ]
    rows = [
        (id, None if id == 5 else "http://example.org", html)
        for id, html, _ in expected
    ]
    make_pages_df(spark, rows + rows[4:6]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert count_values(queries.archived_pages(spark, str(tmp_path))) == Counter(
        (
            id,
            len(body),
            sha256(body).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for id, html, refers_to in expected
        for body in [(html or "").encode()]
    )


def test_handles_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.archived_pages(spark, medium_dir)
    assert format_schema(result_df) == (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
        " refers_to bigint"
    )
    assert count_values(result_df) == count_sql_rows(
        medium_dir, "pages", queries.ARCHIVED_PAGES_SQL
    )
