"""Archive web pages as WARC files with deduplicated payloads."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.warc_records import serialize_record
from lastro.llm.workers import map_batches
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import materialize

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to an empty ``folder`` and return a file manifest.

    Every page gets a request, a response and a metadata record with its id, each compressed
    separately. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id gets the response, and the others get a revisit record that refers to it.

    Null html becomes an empty payload, a null url becomes "about:blank", and null ids sort last.
    Duplicate rows get the same record ids, so they form one capture. Other columns are ignored, and
    empty input produces no files. Writes are idempotent: a retried task rewrites the same files.
    """
    target = HadoopPath(pages.sparkSession, folder)
    if not target.is_empty():
        raise FileExistsError(folder)
    target.make_folder()
    output_uri = target.qualified()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        captures = (
            _serialize_capture(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        yield list(_write_files(captures, output_uri, max_file_bytes))

    ordered = _mark_duplicate_payloads(pages, min_revisit_bytes).sortWithinPartitions(
        "page", "digest"
    )
    return materialize(
        map_batches(
            ordered, write_partition, "file string, captures bigint, bytes bigint"
        )
    )


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page``, ``payload``, ``digest`` and, for duplicates, the ``original`` page."""
    payloads = pages.selectExpr(
        """struct(page_id IS NULL AS unnamed, bigint(page_id) AS id,
            coalesce(make_valid_utf8(url), 'about:blank') AS url) AS page""",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    duplicates = (
        payloads.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return payloads.join(materialize(duplicates.drop("copies")), "digest", "left")


def _serialize_capture(row: dict, date: str) -> bytes:
    """Serialize a page as gzipped request, response (or revisit) and metadata records."""
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = row["digest"]
    uri = quote(page["url"], _URI_SAFE_CHARS)
    response_id = _record_id("response", page, digest)

    def build_record(
        record_type: str, record_id: str, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields = {
            **common_fields,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Type": content_type,
        }
        return gzip.compress(serialize_record(fields, block), compresslevel=1, mtime=0)

    def build_companion(record_type: str, content_type: str, block: str) -> bytes:
        fields = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _record_id(record_type, page, digest),
            content_type,
            fields,
            block.encode(),
        )

    record_type, fields = "response", {"WARC-Payload-Digest": f"sha256:{digest}"}
    response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page):
        response += payload
    else:
        record_type = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id("response", original, digest)
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], _URI_SAFE_CHARS)

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["unnamed"] else f"{PAGE_ID_FIELD}: {page['id']}\r\n"
    return (
        build_companion("request", "application/http; msgtype=request", request)
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            fields,
            response,
        )
        + build_companion("metadata", "application/warc-fields", metadata)
    )


def _record_id(record_type: str, page: dict, digest: str) -> str:
    name = f"{record_type} {page['id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _write_files(
    captures: Iterator[bytes], output_uri: str, max_bytes: int
) -> Iterator[dict]:
    """Write each file to a hidden path, then rename it so readers never see partial output."""
    filesystem, folder = _resolve_filesystem(output_uri)
    task = TaskContext.get()
    for file_idx, first_capture in zip(count(), captures):
        name = f"part-{task.partitionId():06d}-{file_idx:04d}.warc.gz"
        tmp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as file:
            num_captures, num_bytes = 1, file.write(first_capture)
            while num_bytes < max_bytes and (capture := next(captures, None)):
                num_captures, num_bytes = num_captures + 1, num_bytes + file.write(
                    capture
                )
        filesystem.move(tmp_path, f"{folder}/{name}")
        yield {
            "file": f"{output_uri}/{name}",
            "captures": num_captures,
            "bytes": num_bytes,
        }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
