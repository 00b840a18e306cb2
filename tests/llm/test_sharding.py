from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from lastro.llm import queries
from lastro.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_untouched,
    count_values,
    make_documents_df,
    stored,
)
from tests.support import values


def reference_shard_assignment(
    entries: list[tuple[str, int, int]], max_bytes: int, prefix: str = ""
) -> dict:
    """Map each id to a shard by recursively splitting oversized buckets on the next hash bit."""
    if len(entries) <= 1 or sum(size for _, _, size in entries) <= max_bytes:
        return {id: f"b{prefix}" for _, id, _ in entries}
    left, right = (
        reference_shard_assignment(
            [e for e in entries if e[0].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
        for child_prefix in (prefix + "0", prefix + "1")
    )
    return left | right


def make_sized_df(spark, count: int):
    """Build (id, size) rows, a few of which exceed the shard limit to force deep bucket splits."""
    return spark.range(count).selectExpr("id", "if(id % 97 = 0, 5000, id % 50) AS size")


def test_only_oversized_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr("lastro.llm.sharding._BITS_PER_LEVEL", 4)
    df = make_sized_df(spark, 3000)
    entries = values(df.selectExpr("lpad(bin(xxhash64(id)), 64, '0')", "id", "size"))
    sharded_df = assign_shards(df, "id", F.col("size"), max_bytes=2000)
    assert values(sharded_df, "id", "shard") == sorted(
        reference_shard_assignment(entries, 2000).items()
    )


def test_adding_data_moves_rows_only_to_child_shards(spark):
    before, after = (
        dict(values(assign_shards(spark.range(count), "id", F.lit(1), 100)))
        for count in (700, 800)
    )
    assert all(after[id].startswith(shard) for id, shard in before.items())
    assert 0 < sum(after[id] != shard for id, shard in before.items()) < len(before)


def test_hot_key_is_split_into_overflow_shards_within_size_limit(spark):
    df = make_sized_df(spark, 3000).selectExpr("*", "if(id % 3 = 0, NULL, id) AS key")
    sharded_df = assign_shards(df, "key", F.col("size"), max_bytes=2000)
    assert values(sharded_df, "id") == list(zip(range(3000)))
    shards = values(sharded_df.groupBy("shard").agg(F.sum("size"), F.count("*")))
    assert all(size <= 2000 or row_count == 1 for _, size, row_count in shards)
    assert 12 < sum("-" in name for name, _, _ in shards) < 50


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    sharded_df = assign_shards(spark.range(3000), "id", F.lit(1), max_bytes=70)
    files = write_shards(sharded_df, str(tmp_path / "shards")).inputFiles()
    files_per_task = Counter(re.search(r"/part-(\d+)", file)[1] for file in files)
    assert len(files) >= 60
    assert max(files_per_task.values()) <= 2


def test_handles_edge_case_rows(spark, tmp_path):
    df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True).withColumn(
        "Shard", F.lit(1)
    )
    sharded_df = assign_shards(df, "doc_id", F.octet_length("text"), max_bytes=1500)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert count_values(written_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)
    assert len(written_df.inputFiles()) == len(count_values(written_df, "shard"))
    assert_other_columns_untouched(written_df)
    empty_df = assign_shards(df.limit(0), "doc_id", F.octet_length("text"))
    assert write_shards(empty_df, str(tmp_path / "none")).isEmpty()


def test_document_shards_query_covers_hash_space_within_size_limit(spark, medium_dir):
    result_df = queries.document_shards(spark, medium_dir, max_bytes=100_000)
    documents = stored(medium_dir, "documents", "doc_id", "text")
    assert values(result_df, "doc_id", "n_bytes") == sorted(
        (id, len(t.encode())) for id, t in documents
    )
    shards = values(result_df.groupBy("shard", "depth").sum("n_bytes"))
    assert all(
        len(name) == depth + 1 and size <= 100_000 for name, depth, size in shards
    )
    assert sum(2.0**-depth for _, depth, _ in shards) == 1
