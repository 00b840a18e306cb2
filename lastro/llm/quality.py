"""Score documents by the proportion of their text in high-quality lines.

A conditional random field labels each line as good or bad based on its own features and those of
adjacent lines. A document's score is the length-weighted mean of its lines' probabilities of being
good. Scoring takes a single pass over whole texts, without a shuffle.

A null or empty text is scored as one empty line. Only the text is used, so null ids, duplicate rows
and other columns pass through unchanged. An empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.chain_model import LinearChainCRF, fit_crf
from lastro.llm.documents import doc_id, unique_column_name, sanitized_text
from lastro.llm.line_features import FEATURE_COUNT, extract_line_features
from lastro.llm.workers import map_batches, prepare_workers

QUALITY_THRESHOLD = 0.5

_LINES_PER_BATCH = 20_000


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 32,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit the model to ``labels``, which map ``doc_id`` to a ``quality`` of 0 or 1.

    Training uses a hash-based sample of at most ``max_documents`` labelled documents, with at most
    ``max_lines`` consecutive lines from each. This bounds the data that is broadcast and collected.
    Lines inherit their document's label. Documents are concatenated in pairs so that the model also
    sees transitions between good and bad text.

    Labels with a null id or any other quality value are ignored, and conflicting labels resolve to
    the minimum. With no labels, every score is 0.5.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = documents.select(doc_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def sample_line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lines = extract_line_features(batch["text"])
            window_sizes = np.minimum(lines.counts, max_lines)
            starts = _start_offsets(lines.counts) + batch["draw"].to_numpy() % (
                lines.counts - window_sizes + 1
            )
            windows = [
                lines.features[start : start + n].tobytes()
                for start, n in zip(starts, window_sizes)
            ]
            yield {"draw": batch["draw"], "label": batch["label"], "lines": windows}

    hashed = labelled.select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", sanitized_text()
    )
    featurized = map_batches(
        hashed, sample_line_features, "draw bigint, label int, lines binary"
    )
    sample = featurized.distinct().orderBy("draw").limit(max_documents).collect()

    features = np.frombuffer(b"".join(row.lines for row in sample), np.float32)
    features = features.reshape(-1, FEATURE_COUNT)
    counts = np.array([len(row.lines) // (4 * FEATURE_COUNT) for row in sample], int)
    line_labels = np.repeat(np.array([row.label for row in sample], int), counts)
    start_mask = _position_mask(_start_offsets(counts)[::2], len(features))
    return fit_crf(
        _design_matrix(features, start_mask), line_labels, start_mask, penalty
    )


def score_quality(
    documents: DataFrame, model: LinearChainCRF, name: str = "quality"
) -> DataFrame:
    """Add or replace the struct column ``name``, with fields ``score`` (the document's score from
    0 to 1) and ``lines`` (each line's probability of being good)."""
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("score double, lines array<float>")
    def score_texts(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        starts = _start_offsets(lines.counts)
        start_mask = _position_mask(starts, len(lines.lengths))
        probabilities = model.marginals(
            _design_matrix_batches(lines.features, start_mask), start_mask
        )
        weights = lines.lengths + 1
        scores = np.add.reduceat(probabilities * weights, starts) / np.add.reduceat(
            weights, starts
        )
        offsets = pa.array(np.append(starts, len(probabilities)), pa.int32())
        line_scores = pa.ListArray.from_arrays(
            offsets, probabilities.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [np.clip(scores, 0, 1), line_scores], ["score", "lines"]
        )

    # Mark the UDF nondeterministic, or Spark runs it for a score filter and again for the column.
    return documents.withColumn(
        name, score_texts.asNondeterministic()(sanitized_text())
    )


def filter_by_quality(
    documents: DataFrame, model: LinearChainCRF, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    name = unique_column_name(documents, "_quality")
    return (
        score_quality(documents, model, name)
        .filter(F.col(name).score >= min_score)
        .drop(name)
    )


def _design_matrix(features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, each line's features, and the length-weighted
    features of the current, previous and next lines."""
    weighted = features * features[:, :1]
    prev_weighted = np.roll(weighted, 1, axis=0) * ~start_mask[:, None]
    next_weighted = np.roll(weighted * ~start_mask[:, None], -1, axis=0)
    return np.hstack(
        [np.ones((len(features), 1)), features, weighted, prev_weighted, next_weighted]
    )


def _design_matrix_batches(
    features: np.ndarray, start_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``_design_matrix`` in batches, since a row uses far more memory than a short line."""
    for start in range(0, len(start_mask), _LINES_PER_BATCH):
        window = slice(max(start - 1, 0), start + _LINES_PER_BATCH + 1)
        yield _design_matrix(features[window], start_mask[window])[
            start - window.start :
        ][:_LINES_PER_BATCH]


def _start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _position_mask(positions: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[positions] = True
    return mask
