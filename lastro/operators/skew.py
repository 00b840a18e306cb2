"""Handle data skew by grouping rows by key without sending a hot key to a single task.

``split_hot_keys`` repartitions the rows of non-hot keys once; every later aggregate or window on
that key reuses the shuffle. The rows of hot keys stay distributed across the cluster, and each
operator has a separate code path for them: it pre-aggregates before the shuffle, or splits the key
into slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import key_hash, is_in
from lastro.operators.frames import union_all
from lastro.runtime.session import get_shuffle_partitions

# A key is hot if it has at least this many rows and would fill half an average shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.lastro.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# The sampling fraction is chosen so that the smallest hot key appears about this many times.
_SAMPLES_PER_HOT_KEY = 100


class DedupSplit(NamedTuple):
    """Possible duplicates (``grouped``) and unique rows that need no deduplication (``single``)."""

    grouped: DataFrame
    single: DataFrame


@dataclass(frozen=True)
class KeyedRows:
    """Rows split into two DataFrames with disjoint keys. ``hot`` is None if no key is hot.

    ``hot_share`` is the estimated fraction of rows that had a hot key at detection time. If the
    input was pre-filtered for deduplication, ``single`` holds the unique rows as a third part that
    is never shuffled.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_share: float = 0.0
    single: DataFrame | None = None

    def transform(self, func: Callable[..., DataFrame], *args) -> KeyedRows:
        """Apply ``func`` to each part. It must work row by row or aggregate within a key."""
        hot = None if self.hot is None else func(self.hot, *args)
        single = None if self.single is None else func(self.single, *args)
        return replace(
            self, ordinary=func(self.ordinary, *args), hot=hot, single=single
        )

    def rows(self) -> DataFrame:
        """Return the union of all parts."""
        parts = (self.ordinary, self.hot, self.single)
        return union_all(part for part in parts if part is not None)


def split_hot_keys(
    data: DataFrame | DedupSplit, *keys: str, hot: Mapping[int, float] | None = None
) -> KeyedRows:
    """Split off the hot keys and repartition the rest by ``keys``. Null is a regular key value.

    Hot keys are detected by sampling ``data``, unless ``hot`` supplies them from a cheaper source.
    """
    if isinstance(data, DedupSplit):
        return replace(split_hot_keys(data.grouped, *keys, hot=hot), single=data.single)
    shares = estimate_hot_key_shares(data, keys) if hot is None else hot
    if not shares:
        return KeyedRows(keys, data.repartition(*keys))
    is_hot = is_in(key_hash(keys), sorted(shares))
    non_hot_df = data.filter(f"NOT {is_hot}").repartition(*keys)
    return KeyedRows(keys, non_hot_df, data.filter(is_hot), sum(shares.values()))


def estimate_hot_key_shares(
    df: DataFrame, keys: Sequence[str], among: str = "true"
) -> dict[int, float]:
    """Map each hot key's hash to its share of the sampled rows that match the ``among`` predicate.

    By definition there are at most two hot keys per shuffle partition. Sampling only decides which
    code path a key takes, and both paths produce the same rows.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    max_keys = 2 * get_shuffle_partitions(spark)
    sample = (
        df.sample(fraction, seed=0)
        .filter(among)
        .selectExpr(f"{key_hash(keys)} AS value")
    )
    frequent_keys = (
        sample.rollup("value").count().filter(f"count >= {min_rows * fraction}D")
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).head(max_keys + 1))
    total = counts.pop(None, 0)
    return {
        value: count / total
        for value, count in counts.items()
        if count * max_keys >= total
    }
