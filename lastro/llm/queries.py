"""Queries that apply the corpus operators, with default settings, to a folder of Parquet tables.

Queries that can be expressed in SQL are accompanied by an equivalent DuckDB statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.byte_bpe import Vocabulary, decode_ids, encode_documents
from lastro.llm.chain_model import LinearChainCRF
from lastro.llm.credentials import find_credentials
from lastro.llm.documents import sanitized_text
from lastro.llm.line_dedup import dedup_lines
from lastro.llm.packing import SequenceLimits, pack_texts, explode_segments
from lastro.llm.projected_search import approximate_neighbours
from lastro.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from lastro.llm.segment_search import exact_top_k
from lastro.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from lastro.llm.simhash import group_near_duplicates
from lastro.llm.tokens import token_count, tokenizer_file
from lastro.llm.warc_reader import assemble_captures, read_records
from lastro.llm.warc_writer import PAGE_ID_FIELD, write_archives
from lastro.runtime.scratch import materialize, create_scratch_folder
from lastro.sources.feeds import Feeds

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Every document token counts towards the loss, and documents may be split to reduce padding.
DOCUMENT_LIMITS = SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, max_padding=16
)

# Each packing task ends with an underfilled sequence, so tasks must be large enough to amortize it.
_MIN_DOCUMENTS_PER_TASK = 500

_IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of secret assignments, access keys and long hex strings, a digest
    of their spans, and the spans of all findings, including linked weak ones."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint")

    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(F.filter("findings", lambda f: f.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th id."""
    vectors = _read_embeddings(spark, data_dir)
    return approximate_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the line quality model on the labelled documents, excluding the held-out third."""
    labels = Feeds(spark, data_dir).table("labels")
    return train_quality_model(
        _read_documents(spark, data_dir), labels.filter(f"NOT {_IS_HELD_OUT}")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    return score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "quality.score",
        f"int(quality.score >= {QUALITY_THRESHOLD}) AS predicted",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, length(line_key) >= 10
        AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, and return each document's total and dropped line
    counts with a digest of the remaining text."""
    deduplicated = dedup_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "lines.*", F.sha2(sanitized_text(), 256).alias("kept_sha256")
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
judged AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
"""


def archived_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return one summary row per capture.

    A revisit record reports the payload size and digest of the response it refers to.
    """
    output_dir = destination or create_scratch_folder(spark, "archives").path
    write_archives(Feeds(spark, data_dir).table("pages"), output_dir)
    records = read_records(spark, output_dir).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        f"bigint(headers['{PAGE_ID_FIELD}']) AS page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "if(record_type = 'response', sha2(payload, 256), NULL) AS payload_digest",
    )
    with_page_id = F.col("response").withField("page_id", F.expr("metadata[0].page_id"))
    captures = materialize(
        assemble_captures(records).select(F.inline(F.array(with_page_id)))
    )

    payload_cols = ["payload_bytes", "payload_digest"]
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", *payload_cols
    )
    revisits = captures.drop(*payload_cols).join(originals, "refers_to")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", F.col("original").alias("refers_to")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write documents to shards of at most ``max_bytes`` of text and return the shard assignments.

    ``depth`` is the number of hash bits shared by all documents in the shard.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    sharded = assign_shards(
        Feeds(spark, data_dir).table("documents"), "doc_id", text_bytes, max_bytes
    )
    stored = write_shards(
        sharded, destination or (create_scratch_folder(spark, "shards") / "table").path
    )
    depth = F.length(F.substring_index("shard", "-", 1)) - 1
    return stored.select(
        "doc_id", "shard", depth.alias("depth"), text_bytes.alias("n_bytes")
    )


TOP_QUANTISED_MATCHES_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def top_quantised_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner products for every 50th id, after quantising in steps of 1/256."""
    quantised = F.expr(
        "transform(embedding, x -> if(abs(x) < 1e15, floor(256 * double(x)), NULL))"
    )
    vectors = _read_embeddings(spark, data_dir).withColumn("embedding", quantised)
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near-duplicates."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    vocabulary = Vocabulary.read(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_documents(_read_documents(spark, data_dir), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each segment's document and sequence offsets, checksum and ids."""
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    num_partitions = max(1, documents.count() // _MIN_DOCUMENTS_PER_TASK)
    sequences = pack_texts(
        documents.coalesce(num_partitions), tokenizer, END_OF_DOCUMENT, DOCUMENT_LIMITS
    )
    return explode_segments(sequences).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed 2048-token sequences."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).table("documents").select("doc_id", "text")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).table("embeddings").select("vec_id", "embedding")
