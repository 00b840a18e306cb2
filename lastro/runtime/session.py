"""Spark session setup and the configuration that the jobs depend on."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Hashes, calendar fields and delays are defined in UTC. Lookup joins rely on adaptive query
# execution (AQE) to split skewed partitions, even if that adds a shuffle downstream.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance tuning only, so values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Validation is CPU-heavy per shuffled byte, so keep more partitions for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # With few partitions, even one with a third of all rows is under the default skew factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Use a shuffled hash join to avoid sorting when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # A task writes this many table partitions concurrently before it has to sort, and thus spill.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# Above this partition count Spark averages shuffle block sizes, which hides skew from AQE. The
# setting keeps accurate sizes for blocks larger than the given multiple of the median.
_MAX_PARTITIONS_WITH_ACCURATE_SIZES = 2000
_SKEWED_BLOCK_FACTOR_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# Static configuration that can only be set at session startup.
STARTUP_SETTINGS = {
    _SKEWED_BLOCK_FACTOR_SETTING: "2",
    # A load has more distinct plans than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus defaults for any unset options."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    averages_block_sizes = (
        get_shuffle_partitions(spark) > _MAX_PARTITIONS_WITH_ACCURATE_SIZES
    )
    if (
        averages_block_sizes
        and spark.conf.get(_SKEWED_BLOCK_FACTOR_SETTING, None) is None
    ):
        warnings.warn(
            f"joins may overlook hot keys without {_SKEWED_BLOCK_FACTOR_SETTING}",
            stacklevel=2,
        )
    return spark


def build_session(
    name: str = "lastro", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and partitions come from ``config`` or the cluster."""
    builder = SparkSession.builder.appName(name)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(config or {})}).getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``num_partitions`` initial shuffle partitions inside the ``with`` block."""
    overrides = {"spark.sql.shuffle.partitions": str(num_partitions)}
    return settings(
        spark, overrides if num_partitions > get_shuffle_partitions(spark) else {}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
