"""Split a table into size-limited shards using extendible hashing.

A shard holds the rows whose key hashes share a bit prefix. All rows start in one bucket, and only
oversized buckets are split on their next bit. As the table grows, shards that still fit therefore
keep their names and their rows. Only built-in Spark functions are used.

The directory maps hash prefixes to shards. It is built in levels: the first has a few slots per
shard, and each deeper level covers only the slots that are still oversized. A single deep bucket
therefore doesn't double the whole directory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import quoted
from lastro.operators.lookups import lookup
from lastro.operators.sequences import with_read_order_number
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import materialize
from lastro.runtime.session import get_shuffle_partitions

DEFAULT_SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 63
_BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class _DirectoryLevel:
    """Maps each occupied ``depth``-bit ``slot`` to its ``bucket``, or null if it must be split."""

    depth: int
    slots: DataFrame


def assign_shards(
    df: DataFrame,
    key: Column | str,
    row_size: Column,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Add a ``shard`` column: "b" followed by the leading bits of the key's hash.

    The total ``row_size`` of a shard is at most ``max_bytes``, except that an oversized row gets
    its own shard. Null is a valid key, and a null size counts as 0. Rows with the same key can't be
    split by hash, so if they exceed the limit they go to overflow shards, whose names have a
    dash-separated suffix. An existing ``shard`` column is replaced. Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = df.select(
        F.struct(*(quoted(name) for name in df.columns if name.lower() != "shard")),
        F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS),
        F.greatest(row_size.cast("bigint"), F.lit(0)),
    ).toDF("row", "hash", "bytes")

    assigned = hashed.withColumn("home", F.lit(None))
    levels = _build_hash_directory(materialize(hashed.drop("row")), max_bytes)
    for level in levels:
        joined = assigned.withColumn("slot", _hash_prefix(level.depth)).join(
            level.slots, "slot", "left"
        )
        assigned = joined.select(
            *hashed.columns, F.coalesce("home", "bucket").alias("home")
        )
    sharded = assigned.withColumn(
        "shard", F.expr("'b' || lpad(bin(home.prefix), home.depth, '0')")
    )

    if any(not level.slots.filter("bucket.overflows").isEmpty() for level in levels):
        overflow = _assign_overflow_shards(sharded.filter("home.overflows"), max_bytes)
        sharded = (
            sharded.filter("NOT home.overflows").select("row", "shard").union(overflow)
        )
    return sharded.select("row.*", "shard")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write each shard as one Parquet file in a new ``folder``, and return the stored rows.

    There are at least as many partitions as shards, and the partition id comes from the shard's
    bit-reversed prefix. A task therefore rarely writes more than one or two shards at any scale.
    """
    spark = sharded.sparkSession
    target = HadoopPath(spark, folder)
    num_partitions = max(
        sharded.select("shard").distinct().count(), get_shuffle_partitions(spark)
    )
    partitioned = sharded.repartitionById(
        num_partitions, F.pmod(_shard_number(), F.lit(num_partitions)).cast("int")
    )
    partitioned.write.parquet(target.path, partitionBy="shard")
    return spark.read.schema(sharded.schema).parquet(target.pattern)


def _build_hash_directory(entries: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = min(_HASH_BITS, math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + 2)
    levels = []
    while True:
        levels.append(
            _DirectoryLevel(
                depth, materialize(_split_buckets(entries, min_depth, depth, max_bytes))
            )
        )
        oversized = levels[-1].slots.filter("bucket IS NULL")
        if oversized.isEmpty():
            return levels
        entries = materialize(
            entries.join(oversized, _hash_prefix(depth) == F.col("slot"), "left_semi")
        )
        min_depth = depth + 1
        depth = min(_HASH_BITS, depth + _BITS_PER_LEVEL)


def _split_buckets(
    entries: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shortest-prefix bucket that fits in ``max_bytes`` or can't be split.

    Rows are aggregated once per slot, and the slot totals are rolled up to all shorter prefixes.
    """
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("members").alias("members"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    row_stats = entries.selectExpr(
        "*", "1L AS members", "hash AS least", "hash AS greatest"
    )
    slots = row_stats.groupBy(_hash_prefix(depth).alias("slot")).agg(*aggregations)
    prefixes = slots.withColumn(
        "depth", F.expr(f"explode(sequence({min_depth}, {depth}))")
    )
    prefixes = prefixes.withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - depth)")
    )
    buckets = prefixes.groupBy("depth", "prefix").agg(*aggregations)
    eligible_buckets = buckets.filter(
        f"bytes <= {max_bytes} OR least = greatest"
    ).selectExpr(
        "depth",
        "prefix",
        f"struct(depth, prefix, bytes > {max_bytes} AND members > 1 AS overflows) AS bucket",
    )
    matched = lookup(
        prefixes.select("slot", "depth", "prefix"), eligible_buckets, "depth", "prefix"
    )
    return matched.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow shards by numbering rows in read order per key and power-of-2 size class."""
    with_size_class = df.selectExpr(
        "row",
        "shard",
        "length(bin(bytes)) AS size_bits",
        "spark_partition_id() AS piece",
    )
    numbered = with_read_order_number(
        with_size_class, ["shard", "size_bits"], "piece", "ordinal"
    )
    rows_per_shard = f"greatest({max_bytes} DIV (shiftleft(1L, size_bits) - 1), 1)"
    return numbered.selectExpr(
        "row",
        f"concat_ws('-', shard, size_bits, (ordinal - 1) DIV {rows_per_shard}) AS shard",
    )


def _shard_number() -> Column:
    """Return the shard's bit-reversed prefix as an integer, or a hash for overflow shards.

    No shard's bits are a prefix of another's, so the reversed values are distinct too.
    """
    reversed_prefix = F.expr("bigint(conv('0' || reverse(substr(shard, 2)), 2, 10))")
    return F.when(F.col("shard").contains("-"), F.xxhash64("shard")).otherwise(
        reversed_prefix
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)
