"""Read WARC files as records, and assemble the records of each capture into one nested row."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.warc_records import (
    BLANK_LINE,
    RECORD_START,
    CorruptArchiveError,
    parse_fields,
    parse_records,
)
from lastro.llm.workers import batch_rows, map_batches
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import materialize

RECORD_SCHEMA = """file string, record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, payload_digest string, start_line string,
    headers map<string, string>, payload binary"""

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_IS_REQUEST_OR_METADATA = "record_type IN ('request', 'metadata')"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files in ``folder``, one row per record.

    HTTP messages are split into ``start_line``, ``headers`` and the raw ``payload``. The named
    fields of a metadata record become its ``headers``. A corrupt file raises an error that includes
    its path. Each file is streamed through a single task, so it need not fit in memory.
    """

    def read_chunks(glob_pattern: str) -> DataFrame:
        # The separator only splits the stream into manageable rows; it is restored for parsing.
        reader = spark.read.options(
            pathGlobFilter=glob_pattern, recursiveFileLookup=True
        )
        raw_df = reader.text(
            HadoopPath(spark, folder).pattern, lineSep=RECORD_START.decode()
        )
        return raw_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "binary(value) AS piece",
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        rows = (
            row
            for b in batches
            for row in zip(b["file"].to_pylist(), b["piece"].to_pylist())
        )
        by_file = groupby(rows, itemgetter(0))
        records = (
            record
            for file, file_rows in by_file
            for record in _records(file, file_rows)
        )
        return batch_rows(records, lambda record: len(record["payload"]) + 1024)

    # Spark reads uncompressed files in splits that may start mid-record, so restore file order.
    uncompressed = read_chunks("*.warc").withColumn(
        "place", F.monotonically_increasing_id()
    )
    ordered = uncompressed.repartition("file").sortWithinPartitions(
        "file", "split", "place"
    )
    return map_batches(
        read_chunks("*.warc.gz").union(ordered.drop("place")),
        parse_partition,
        RECORD_SCHEMA,
    )


def assemble_captures(records: DataFrame, companions_per_row: int = 1000) -> DataFrame:
    """Group WARC records into one nested row per capture.

    Returns ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``. ``records`` must
    have ``record_id``, ``record_type`` and ``concurrent_to``; all its columns are nested.

    A capture is a response, revisit or resource record plus its companions: the request and
    metadata records that reference it or that it references, in any file. A companion linked only
    to another companion joins that one's capture. An unlinked companion forms its own capture with
    a null response. Records are deduplicated by id, and a missing id is replaced by a digest of the
    record. Other record types are dropped.

    A capture with more than ``companions_per_row`` companions is split into rows of about that
    size. The additional rows have ``part`` above 0 and a null response.
    """
    record_struct = F.struct("*")
    record_id = F.coalesce("record_id", F.sha2(F.to_json(record_struct), 256)).alias(
        "id"
    )
    keyed = materialize(
        records.select(record_id, "record_type", record_struct.alias("record"))
    )
    responses = keyed.filter(_IS_RESPONSE).dropDuplicates(["id"])
    companions = keyed.filter(_IS_REQUEST_OR_METADATA).dropDuplicates(["id"])

    capture_ids = _resolve_capture_ids(keyed)
    num_parts = F.ceil(F.count("*") / companions_per_row).alias("parts")
    part_counts = capture_ids.groupBy("capture_id").agg(num_parts)
    assignments = capture_ids.join(
        materialize(part_counts.filter("parts > 1")), "capture_id", "left"
    )
    nested = (
        companions.join(assignments, "id", "left")
        .groupBy(
            F.coalesce("capture_id", "id").alias("capture_id"),
            F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("part"),
        )
        .agg(
            _collect_records("request").alias("requests"),
            _collect_records("metadata").alias("metadata"),
        )
    )
    return responses.join(
        nested, F.expr("id = capture_id AND part = 0"), "full"
    ).selectExpr(
        "coalesce(id, capture_id) AS capture_id",
        "coalesce(part, 0) AS part",
        "record AS response",
        "requests",
        "metadata",
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the ``id`` of each linked record to every ``capture_id`` it belongs to."""
    refs = records.select(
        "id", "record_type", F.explode("record.concurrent_to").alias("other")
    )
    from_responses = refs.filter(_IS_RESPONSE).selectExpr(
        "other AS id", "id AS capture_id"
    )
    from_companions = refs.filter(_IS_REQUEST_OR_METADATA).select("id", "other")
    response_ids = records.filter(_IS_RESPONSE).selectExpr("id AS other")
    to_responses = from_companions.join(response_ids, "other", "left_semi").select(
        "id", "other"
    )
    direct = materialize(from_responses.union(to_responses).distinct())

    unmatched_refs = materialize(
        from_companions.join(response_ids, "other", "left_anti")
    )
    if unmatched_refs.isEmpty():
        return direct
    edges = unmatched_refs.selectExpr("stack(2, id, other, other, id) AS (id, other)")
    min_capture_ids = direct.groupBy(F.col("id").alias("other")).agg(
        F.min("capture_id").alias("home")
    )
    indirect = edges.join(direct, "id", "left_anti").join(
        materialize(min_capture_ids), "other"
    )
    return direct.union(
        materialize(indirect.groupBy("id").agg(F.min("home").alias("capture_id")))
    )


def _collect_records(record_type: str) -> Column:
    """Collect a group's records of one type, sorted by id. Ids must be distinct."""
    records = F.collect_list(
        F.when(F.col("record_type") == record_type, F.struct("id", "record"))
    )
    sorted_records = F.array_sort(
        records, lambda a, b: F.when(a.id < b.id, -1).otherwise(1)
    )
    return sorted_records.getField("record")


def _records(file: str, rows: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    chunks = (RECORD_START + chunk if i else chunk for i, (_, chunk) in enumerate(rows))
    try:
        for fields, block in parse_records(chunks):
            yield _record_row(file, fields, block)
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{file}: {error}") from None


def _record_row(file: str, fields: dict[str, str], block: bytes) -> dict:
    content_type = fields.get("content-type", "")
    start_line = None
    headers = ""
    if content_type.startswith("application/http"):
        header_bytes, _, block = block.partition(BLANK_LINE)
        start_line, _, headers = header_bytes.decode("latin-1").partition("\r\n")
    elif content_type.startswith("application/warc-fields"):
        headers = block.decode(errors="replace")
    return {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "start_line": start_line,
        "headers": parse_fields(headers),
        "payload": block,
    }
