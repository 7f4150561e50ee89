"""String similarity join that finds all names within edit distance 2 without an all-pairs comparison.

Each name is split into three segments. Two edits leave at least one segment unchanged, and a similar
name contains it at one of a few known positions (Li et al., "Pass-Join", VLDB 2011). Each name is
therefore indexed in one bucket per segment, and probes the buckets that could index a name of the
same length or up to two characters shorter.

Names that share a segment stay within edit distance 2 after it is removed from both. An oversized
bucket, such as that of a common first name, is therefore split again on the remaining characters,
until every bucket is small or contains only mutually similar names. No matching pair is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    bit_count,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    reverse,
    sequence,
    split,
    stack,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from cupel.operators.skew import salted_left_join, get_shuffle_partitions
from cupel.sources.workspace import Workspace, checkpoint, scratch_space

MAX_EDIT_DISTANCE = 2
# Buckets with more indexed names than this are split again.
CROWD = 256

_IDS_PER_TILE = 256


def find_similar_names(names_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of different names in the same block that are within edit distance 2.

    ``names_df`` has one row per ``block`` and ``name``. The result contains both input rows as the
    structs ``a`` and ``b``, and their ``distance``.
    """
    entries_df = checkpoint(
        names_df.select(
            struct("*").alias("b"), _char_parity_mask(col("name")).alias("letters")
        )
    )
    with scratch_space(names_df.sparkSession, "names") as scratch:
        return checkpoint(
            _compare_candidates(_build_candidate_buckets(entries_df, scratch))
        )


def _compare_candidates(probes_df: DataFrame) -> DataFrame:
    indexed_df = probes_df.filter("is_filed").select(
        "bucket", col("b").alias("a"), col("letters").alias("filed_letters")
    )
    a, b = col("a.name"), col("b.name")
    passes_parity_filter = (
        bit_count(col("letters").bitwiseXOR(col("filed_letters")))
        <= 2 * MAX_EDIT_DISTANCE
    )
    return (
        salted_left_join(probes_df, indexed_df, ["bucket"])
        .filter(
            passes_parity_filter
            & ((col("growth") > 0) | (a < b))
            & (col("a.block") == col("b.block"))
        )
        .select("a", "b", levenshtein(a, b, MAX_EDIT_DISTANCE).alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def find_similar_name_pairs(records: DataFrame) -> DataFrame:
    """Return each pair of IDs with names within edit distance 2 in the same block, and its minimum ``distance``.

    ``records`` has the columns ``id``, ``block`` and ``name``; rows with a null in any of them are ignored.
    Names are compared once, regardless of how many IDs share them. The result has ``id_a`` < ``id_b`` and is
    inherently quadratic in the number of IDs that share a name and block, so such groups are joined in tiles.
    """
    # Filtering before the checkpoint would make Spark compute every name and block twice.
    members_df = checkpoint(records.select("block", "name", "id").distinct()).dropna()
    names_df = members_df.groupBy("block", "name").agg(count("*").alias("ids"))
    name_struct = struct(*names_df.columns)
    exact_matches_df = names_df.filter(col("ids") > 1).select(
        name_struct.alias("a"), name_struct.alias("b"), lit(0).alias("distance")
    )
    matches_df = find_similar_names(names_df).union(checkpoint(exact_matches_df))

    def join_ids(side: str) -> DataFrame:
        join_condition = [
            col(f"{side}.{name}") == col(name) for name in ("block", "name")
        ]
        return matches_df.join(members_df, join_condition).select(
            *matches_df.columns, col("id").alias(f"id_{side}")
        )

    num_tiles = ceil(col("a.ids") / _IDS_PER_TILE)
    left_df = join_ids("a").withColumn("tile", pmod(xxhash64("id_a"), num_tiles))
    right_df = join_ids("b").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    join_keys = [*matches_df.columns, "tile"]
    # An explicit partition count stops AQE from coalescing the tiles because their input is small.
    return (
        left_df.repartition(get_shuffle_partitions(records.sparkSession), *join_keys)
        .join(right_df.hint("shuffle_merge"), join_keys)
        .filter(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
        )
        .agg(F.min("distance").alias("distance"))
    )


def _build_candidate_buckets(entries_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Return each ``bucket`` an entry probes for names ``growth`` characters shorter.

    ``is_filed`` marks the buckets in which the entry is also indexed.
    """
    name = col("b.name")
    length_diff = col("growth")
    probes_df = entries_df.withColumn(
        "growth", explode(lit(list(range(MAX_EDIT_DISTANCE + 1))))
    ).withColumns(
        {
            "bucket": xxhash64("b.block", length(name) - length_diff),
            "is_filed": length_diff == 0,
            "rest": name,
        }
    )
    finished_dfs = []
    while True:
        probes_df = _split_into_segments(probes_df)
        splittable_df = probes_df.filter(
            col("is_filed") & (length("rest") > MAX_EDIT_DISTANCE)
        )
        oversized_df = scratch.keep(
            splittable_df.groupBy("bucket").count().filter(col("count") > CROWD)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, probes_df)
        flagged_df = salted_left_join(probes_df, oversized_df, ["bucket"])
        is_oversized = col("count").isNotNull()
        finished_dfs.append(flagged_df.filter(~is_oversized).drop("count"))
        probes_df = _strip_common_affixes(
            scratch.keep(flagged_df.filter(is_oversized).drop("count").distinct()),
            scratch,
        )


def _split_into_segments(probes_df: DataFrame) -> DataFrame:
    """Emit a row per possibly unchanged segment, removing it from ``rest`` and hashing it into ``bucket``.

    An unchanged first segment is not shifted, and an unchanged last segment is shifted by the full length
    difference. Otherwise each of the two contains one edit, which shifts the middle segment by at most one.
    """
    length_diff = col("growth")
    segment = col("third")
    shift = col("shift")
    alignments = [(0, 0), (2, length_diff), (1, -1), (1, 0), (1, 1)]
    alignment_rows = stack(
        lit(len(alignments)),
        *(lit(value) for alignment in alignments for value in alignment),
    ).alias("third", "shift")
    start, end = (
        floor(boundary * col("length") / 3) for boundary in (segment, segment + 1)
    )
    span = [bound.cast("int") for bound in (start + shift + 1, end - start)]
    return (
        probes_df.withColumn("length", length("rest") - length_diff)
        .select("*", alignment_rows)
        .filter((segment != 1) | (length_diff - shift <= 1))
        .withColumns(
            {
                "bucket": xxhash64("bucket", segment, substr("rest", *span)),
                "is_filed": col("is_filed") & (shift == 0),
                "rest": overlay("rest", lit(""), *span),
            }
        )
        .select(*probes_df.columns)
    )


def _strip_common_affixes(probes_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Trim each ``rest`` by the length of the prefix and suffix common to all names indexed in its bucket.

    These affixes do not distinguish the names, and trimming two strings equally never increases their edit distance.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        return (
            array_position(
                zip_with(min_chars, max_chars, lambda x, y: x == y), False
            ).cast("int")
            - 1
        )

    remainder = col("rest")
    prefix_length = col("head")
    suffix_length = col("tail")
    by_bucket = probes_df.filter("is_filed").groupBy("bucket")
    affixes_df = scratch.keep(
        by_bucket.agg(
            common_prefix_length(remainder).alias("head"),
            common_prefix_length(reverse(remainder)).alias("tail"),
        )
    )
    trimmed = substr(
        remainder, prefix_length + 1, length(remainder) - prefix_length - suffix_length
    )
    return (
        salted_left_join(probes_df, affixes_df, ["bucket"])
        .withColumn("rest", trimmed)
        .drop("head", "tail")
    )


def _char_parity_mask(name: Column) -> Column:
    """Return a 64-bit mask of the characters that occur an odd number of times. One edit flips at most two bits."""

    def toggle_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char) % 64)
        )

    return aggregate(
        array_remove(split(name, ""), ""), lit(0).cast("bigint"), toggle_bit
    )
