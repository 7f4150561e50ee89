"""Weighted rendezvous hashing: every shard bids for every record, and the highest bid wins.

A bid depends only on the record's key and the shard's own number and weight. So a new shard takes records only
into itself, a shard that goes gives up only its own, and each gets a share in proportion to its weight
(Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005 for the weights). All of it is built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from cupel.errors import ConfigError
from cupel.functions import column
from cupel.operators.skew import (
    left_join,
    broadcast_if_small,
    find_hot_keys,
    hash_keys,
    get_shuffle_partitions,
)
from cupel.sources.workspace import materialize

Weights = Mapping[int, float]

_SLICES_PER_PARTITION = 16


def equal_shard_weights(count: int) -> dict[int, float]:
    """The shards 0 to ``count - 1``, all of one weight."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_keys(keys: Sequence[str], weights: Weights) -> Column:
    """The shard that wins a row with these ``keys``. Null is a key like any other."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ConfigError(
            "sharding needs at least one shard, and a positive, finite weight for each"
        )

    def bid(shard: int, weight: float) -> Column:
        draw = (
            shiftrightunsigned(xxhash64(hash_keys(keys), lit(shard)), 12) + 0.5
        ) / float(1 << 52)
        return struct(
            (log(draw) / float(weight)).alias("bid"), lit(shard).alias("shard")
        )

    return array_max(array(*(bid(shard, weight) for shard, weight in weights.items())))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, keys: Sequence[str], weights: Weights
) -> DataFrame:
    """``records`` with their ``shard`` and their ``slot`` in it, which counts from 0 without gaps.

    Columns of these two names are replaced. Rows with equal keys, null and repeated rows included, share a shard
    and get a slot each; an empty table stays empty. Slots follow the hash of the key, so a shard is well mixed.

    No task numbers a whole shard. A shard is cut into slices, each slice is numbered on its own, and a table with
    one row per slice gives its first slot. The rows of a hot key are dealt over all slices.
    """
    if {"shard", "slot"} & {key.lower() for key in keys}:
        raise ConfigError(
            "shard and slot are results of sharding, so they cannot be its keys"
        )
    records = records.drop("shard", "slot")
    unused = "_" * max(map(len, records.columns))
    part = f"{unused}slice"
    first_slot = f"{unused}first_slot"
    slices = math.ceil(
        _SLICES_PER_PARTITION
        * get_shuffle_partitions(records.sparkSession)
        / max(len(weights), 1)
    )
    key_slice = floor(shiftrightunsigned(hash_keys(keys), 32) * slices / float(1 << 32))

    placed = records.withColumns(
        {"shard": shard_for_keys(keys, weights), part: key_slice}
    )
    if hot := find_hot_keys(records, keys):
        # Only their position tells exact copies apart, and that is stable only once it is written.
        dealt = pmod(xxhash64(monotonically_increasing_id()), lit(slices))
        placed = materialize(
            placed.withColumn(part, when(hot.holds(keys), dealt).otherwise(col(part)))
        )

    earlier = Window.partitionBy("shard").orderBy(part)
    sizes = placed.groupBy("shard", part).count()
    starts = materialize(
        sizes.select(
            "shard",
            part,
            (F.sum("count").over(earlier) - col("count")).alias(first_slot),
        )
    )

    content = [
        column(field.name)
        for field in records.schema
        if isinstance(field.dataType, AtomicType)
    ]
    order = [shiftrightunsigned(hash_keys(keys), 1), xxhash64(lit(0), *content)]
    numbered = placed.withColumn(
        "slot", row_number().over(Window.partitionBy("shard", part).orderBy(*order)) - 1
    )
    started = left_join(numbered, broadcast_if_small(starts), ["shard", part])
    return started.withColumn("slot", col(first_slot) + col("slot")).drop(
        part, first_slot
    )


def plan_rebalance(
    records: DataFrame, keys: Sequence[str], before: Weights, after: Weights
) -> DataFrame:
    """The ``records`` that change shard when the weights change, with ``from_shard`` and ``to_shard``."""
    moves = records.withColumns(
        {
            "from_shard": shard_for_keys(keys, before),
            "to_shard": shard_for_keys(keys, after),
        }
    )
    return moves.filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, keys: Sequence[str], weights: Weights, path: str
) -> None:
    """Write ``records`` with their slots to a new Parquet folder that has a subfolder per shard."""
    assign_shards(records, keys, weights).write.partitionBy("shard").parquet(path)
