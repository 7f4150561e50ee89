"""Handle data skew in joins with hot key detection, salting and broadcasting.

A single account can hold a third of all postings, and null or placeholder ids are just as common.
Hot key detection only affects how rows are distributed across tasks, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from cupel.errors import ConfigError
from cupel.functions import column

HOT_KEY_MIN_ROWS_CONF = "spark.cupel.hotKey.minRows"
DEFAULT_HOT_KEY_MIN_ROWS = 50_000
# Any key outside the top 1,000 accounts for less than 0.1% of the table.
MAX_HOT_KEYS = 1_000
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

# Slices are hash-partitioned, so they must be much smaller than a shuffle partition to distribute evenly.
_SLICES_PER_PARTITION = 4
_MIN_SLICES = 128
_SLICES_FOR_SMALLEST_HOT_KEY = 8
# Expected sample size for the smallest hot key, enough to estimate its row count to within about 10%.
_SAMPLES_PER_HOT_KEY = 100
_SALT_COL = "_cupel_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``rows`` maps key hash to estimated row count. Falsy if empty."""

    rows: Mapping[int, int] = field(default_factory=dict)
    slice_rows: int = DEFAULT_HOT_KEY_MIN_ROWS

    def __bool__(self) -> bool:
        return bool(self.rows)

    @property
    def fan_out(self) -> int:
        """The number of slices needed for the largest hot key."""
        return math.ceil(max(self.rows.values(), default=1) / self.slice_rows)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true where the row's ``keys`` form a hot key."""
        return hash_keys(keys).isin(list(self.rows))


def hash_keys(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Null keys are hashed too."""
    return xxhash64(*map(column, keys))


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count threshold below which a key is not worth splitting."""
    return max(
        1, int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(DEFAULT_HOT_KEY_MIN_ROWS)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Scan the key columns once to find keys that would fill a large share of a shuffle partition.

    Row counts are estimated from the key hashes of a random sample (1 row in 500 by default).
    """
    spark = df.sparkSession
    min_rows = get_hot_key_min_rows(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_df = (
        df.select(*map(column, keys))
        .sample(fraction=sample_fraction, seed=0)
        .select(hash_keys(keys).alias("key"))
    )
    top_keys = (
        sample_df.rollup("key").count().orderBy(desc("count")).take(1 + MAX_HOT_KEYS)
    )
    estimated_counts = {key: round(count / sample_fraction) for key, count in top_keys}
    # Key hashes are never null, so the null key is the rollup's grand total.
    total_rows = estimated_counts.pop(None, 0)
    num_slices = max(_MIN_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    slice_rows = math.ceil(
        max(min_rows / _SLICES_FOR_SMALLEST_HOT_KEY, total_rows / num_slices)
    )
    return HotKeys(
        {
            key: count
            for key, count in estimated_counts.items()
            if count > max(min_rows, slice_rows)
        },
        slice_rows,
    )


def can_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Scan ``df`` and return whether its JSON-serialized size is small enough to broadcast."""
    size_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is at most ``max_bytes``; otherwise leave it for a shuffle join."""
    return broadcast(df) if can_broadcast(df, max_bytes) else df


def left_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join ``fact_df`` to ``lookup_df`` on ``keys``, preserving the column order of ``fact_df``."""
    key_aliases = {name: f"_cupel_key_{i}" for i, name in enumerate(keys)}
    join_conditions = [
        (
            column(name).eqNullSafe(col(alias))
            if match_nulls
            else column(name) == col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def salted_left_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join ``fact_df`` to ``lookup_df`` on ``keys``, salting hot keys to mitigate skew.

    ``lookup_df`` can be any size but should have only one or a few rows per key. For hot keys, fact rows
    are salted across many tasks and lookup rows are replicated for each salt; other keys join as usual.
    Pass ``hot`` if ``fact_df`` is expensive to compute and a cheaper table has a similar key distribution.
    """
    for name in keys:
        if (
            fact_df.schema[name].dataType.simpleString()
            != lookup_df.schema[name].dataType.simpleString()
        ):
            raise ConfigError(
                f"key {name} must have the same type on both sides of a lookup"
            )
    hot = find_hot_keys(fact_df, keys) if hot is None else hot
    if not hot:
        return left_join(fact_df, lookup_df, keys, match_nulls=match_nulls)

    # The salt must be deterministic across task retries, so use a hash rather than a random number.
    # Including the partition id spreads out exact duplicates.
    atomic_cols = [
        column(struct_field.name)
        for struct_field in fact_df.schema
        if isinstance(struct_field.dataType, AtomicType)
    ]
    num_salts = when(hot.holds(keys), hot.fan_out).otherwise(1)
    salted_df = fact_df.withColumn(
        _SALT_COL, pmod(F.hash(spark_partition_id(), *atomic_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return left_join(
        salted_df, replicated_df, [*keys, _SALT_COL], match_nulls=match_nulls
    ).drop(_SALT_COL)


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like :func:`salted_left_join`, but broadcast ``lookup_df`` if it is at most ``max_bytes``. It is scanned twice."""
    if can_broadcast(lookup_df, max_bytes):
        return left_join(fact_df, broadcast(lookup_df), keys)
    return salted_left_join(fact_df, lookup_df, keys)
