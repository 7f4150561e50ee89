"""Exact Jaccard similarity self-join on word shingles, implemented as a T-occurrence search over inverted lists.

1. ``build_shingle_sets`` drops shingles that occur in only one document, which eliminates most documents. Identical
   sets are then deduplicated.
2. The sets are partitioned into size-bounded segments by an anchor token that near-duplicates tend to share. If an
   anchor is skewed (its sets overflow a segment), the sets similar to its most central set are first clustered into a
   family. Family members need no pairwise comparison, so the cost stays linear for large near-duplicate clusters.
3. Prefix filtering: two similar sets must share a prefix token. An index of each family's prefix tokens therefore
   yields the candidate segment pairs. The smaller segment of a pair (the guest) is sent to the larger one (the host).
4. Each segment builds an inverted index, which is probed by its own sets and by its guests (see ``divide_skip``).

Candidates are never capped and similarities are never approximated; shingles are identified by 59-bit hashes. A search
skips only sets already connected to the query, so the output edges give the same connected components as the full set
of similar pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import flatten_list_array, concat_ranges
from cupel.llm.corpus import Corpus
from cupel.llm.divide_skip import InvertedIndex
from cupel.llm.shingle_sets import compute_prefix_lengths, build_shingle_sets
from cupel.llm.workers import Batches, map_batches
from cupel.matching.components import connected_components
from cupel.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    get_shuffle_partitions,
)
from cupel.sources.workspace import Workspace, materialize, scratch_space

_SET_COLUMNS = ("doc", "size", "tokens")
# Role of a set in a search: both indexed and used as a query (resident), index only (host), or query only (guest).
_RESIDENT, _HOST, _GUEST = range(3)
# Minimum cost of a set, in tokens. This also bounds the number of sets per segment.
_MIN_SET_COST = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` words becomes a
    single shingle. A null text, or one without words, has no shingles and matches nothing.
    ``segment_tokens`` bounds the work per search and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    segment_tokens: int = 100_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ConfigError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for each row.

        Other columns are ignored. Rows with duplicate or null ids are treated as regular documents; ``component_id``
        is null if every id in the component is null. Empty input returns an empty result.
        """
        return self._grouped(Corpus.of(docs)).select(
            "doc_id", "n_shingles", col("keeper.id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the minimum id in each component. Rows with the same id and text collapse to one."""
        corpus = Corpus.of(docs)
        duplicates = materialize(
            self._grouped(corpus).filter(col("doc") != col("keeper.doc")).select("doc")
        )
        rows = docs.select(corpus.number.alias("doc"), struct("*").alias("row"))
        rows = rows if corpus.has_unique_ids else rows.dropDuplicates(["doc"])
        return rows.join(broadcast_if_small(duplicates), "doc", "left_anti").select(
            "row.*"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _grouped(self, corpus: Corpus) -> DataFrame:
        """Return each row's ``doc`` key and the canonical document (``keeper``) of its component."""
        with scratch_space(corpus.docs.sparkSession, "jaccard") as scratch:
            sets = build_shingle_sets(
                corpus.texts(), self.shingle_words, self._ratio, scratch
            )
            components = connected_components(
                self._links(sets.filter(col("anchor").isNotNull()), scratch)
            )
            labelled = sets.select("doc", col("size").alias("n_shingles")).join(
                components.select(col("node").alias("doc"), "component"), "doc", "left"
            )
            rows = materialize(
                corpus.per_row(
                    labelled.withColumn("component", coalesce("component", "doc"))
                )
            )
        if corpus.has_unique_ids:
            return rows.withColumn(
                "keeper",
                struct(*(col("component").alias(name) for name in ("id", "doc"))),
            )
        canonical = F.min(
            struct(
                col("doc_id").isNull(), col("doc_id").cast("long").alias("id"), "doc"
            )
        )
        return salted_left_join(
            rows,
            rows.groupBy("component").agg(canonical.alias("keeper")),
            ["component"],
        )

    def _links(self, sets: DataFrame, scratch: Workspace) -> DataFrame:
        duplicate_edges = scratch.keep(_copies(sets))
        unclustered = sets.join(duplicate_edges, "doc", "left_anti")
        families = []
        edges = [duplicate_edges]
        while (
            skewed_anchors := self._crowded_anchors(unclustered, scratch)
        ) is not None:
            matched = scratch.keep(self._join_centres(unclustered, skewed_anchors))
            edges.append(matched)
            families.append(
                unclustered.join(matched, "doc").withColumn(
                    "family", xxhash64(lit("centre"), "other")
                )
            )
            unclustered = scratch.keep(unclustered.join(matched, "doc", "left_anti"))
            # Another iteration is only worthwhile if the centres matched a large share of the skewed anchors' sets.
            if 4 * matched.count() < skewed_anchors.agg(F.sum("sets")).first()[0]:
                break

        segments = [
            self._sliced(unclustered, "anchor").withColumn("family", col("segment"))
        ]
        segments += [self._sliced(family, "family") for family in families]
        members = reduce(
            DataFrame.union,
            (part.select("segment", "family", *_SET_COLUMNS) for part in segments),
        )
        members = scratch.keep(
            _repartition_by_keys(members, "segment").sortWithinPartitions("segment")
        )
        search_input = members.join(self._roster(members, scratch), "segment")
        return reduce(
            DataFrame.union, [*edges, self._search(search_input, "host", "bundle")]
        )

    def _slices(self, total_cost: Column) -> Column:
        return ceil(total_cost / self.segment_tokens).alias("slices")

    def _crowded_anchors(self, sets: DataFrame, scratch: Workspace) -> DataFrame | None:
        """Return skewed anchors (spanning several segments) with their most central set, or None if there are none."""
        centre = F.max(struct("centrality", "doc"))["doc"].alias("centre")
        anchors = sets.groupBy("anchor").agg(
            self._slices(F.sum(_set_cost())), count("*").alias("sets"), centre
        )
        skewed_anchors = scratch.keep(
            anchors.filter((col("slices") > 2) & (col("sets") > 8))
        )
        return None if skewed_anchors.isEmpty() else skewed_anchors

    def _join_centres(self, sets: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
        """Return edges to each skewed anchor's centre from its similar sets, including a self-loop for the centre."""
        skewed_sets = salted_left_join(sets, skewed_anchors, ["anchor"]).filter(
            col("slices").isNotNull()
        )
        guests = skewed_sets.withColumns(
            {"slice": pmod(xxhash64("doc"), "slices"), "role": lit(_GUEST)}
        )
        centres = sets.join(
            skewed_anchors.withColumn("doc", col("centre")).drop("anchor"), "doc"
        )
        hosts = centres.withColumn("slice", _explode_range("slices")).withColumn(
            "role", lit(_HOST)
        )
        return self._search(guests.unionByName(hosts), "anchor", "slice")

    def _sliced(self, sets: DataFrame, key: str) -> DataFrame:
        """Add a ``segment`` column that hash-partitions the sets sharing a ``key`` into size-bounded slices."""
        slice_counts = (
            sets.groupBy(key)
            .agg(self._slices(F.sum(_set_cost())))
            .filter(col("slices") > 1)
        )
        salt = pmod(xxhash64("doc"), coalesce("slices", lit(1)))
        return salted_left_join(sets, slice_counts, [key]).withColumn(
            "segment", xxhash64(lit(key), key, salt)
        )

    def _roster(self, members: DataFrame, scratch: Workspace) -> DataFrame:
        """Assign each ``segment`` to its searches, with its role in each. A host's guests are batched into bundles."""
        segments = members.groupBy("family", "segment").agg(
            F.sum(_set_cost()).alias("volume")
        )
        sizes = segments.select("family", struct("volume", "segment").alias("sized"))
        pairs = (
            self._meetings(members, scratch)
            .join(sizes.toDF("a", "of_a"), "a")
            .join(sizes.toDF("b", "of_b"), "b")
        )
        ordered = pairs.select(
            greatest("of_a", "of_b").alias("host"), least("of_a", "of_b").alias("guest")
        )
        segment_pairs = scratch.keep(
            ordered.select(col("host.segment").alias("host"), "guest.*")
        )

        bundles = segment_pairs.groupBy("host").agg(self._slices(F.sum("volume")))
        guests = salted_left_join(segment_pairs, bundles, ["host"]).withColumn(
            "bundle", pmod("segment", "slices")
        )
        hosts = (
            segments.withColumn("host", col("segment"))
            .join(bundles, "host", "left")
            .fillna({"slices": 1})
        )
        hosts = hosts.withColumn("bundle", _explode_range("slices"))
        role = when(col("bundle") == 0, _RESIDENT).otherwise(_HOST).alias("role")
        key_columns = ["segment", "host", "bundle"]
        return hosts.select(*key_columns, role).union(
            guests.select(*key_columns, lit(_GUEST))
        )

    def _meetings(self, members: DataFrame, scratch: Workspace) -> DataFrame:
        """Return the candidate pairs of families (``a``, ``b``) that share a prefix token."""
        schema = "token long, family long, of_smaller boolean"
        entries = map_batches(
            members.select("family", "size", "tokens"),
            partial(_emit_prefix_tokens, self._ratio),
            schema,
        )
        prefix_index = scratch.keep(
            entries.groupBy("token", "family").agg(
                F.max("of_smaller").alias("of_smaller")
            )
        )
        short_prefixes = prefix_index.filter("of_smaller").select(
            "token", col("family").alias("other")
        )
        pairs = prefix_index.join(short_prefixes, "token").filter(
            col("family") != col("other")
        )
        return pairs.select(
            least("family", "other").alias("a"), greatest("family", "other").alias("b")
        ).distinct()

    def _search(self, sets: DataFrame, *keys: str) -> DataFrame:
        # A family is already connected, and a segment's sets either all belong to one family or all belong to none.
        is_connected = (
            col("family") != col("segment") if "family" in sets.columns else lit(False)
        )
        sets = sets.select(
            *keys, "role", *_SET_COLUMNS, is_connected.alias("connected")
        )

        def search_group(group: pa.Table) -> pa.Table:
            return _find_spanning_edges(self._ratio, group)

        return (
            _repartition_by_keys(sets, *keys)
            .groupBy(*keys)
            .applyInArrow(search_group, "doc long, other long")
        )


def _set_cost() -> Column:
    return greatest(col("size"), lit(_MIN_SET_COST))


def _explode_range(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _repartition_by_keys(sets: DataFrame, *keys: str) -> DataFrame:
    # These rows are expensive to process for their size, so set the partition count to stop AQE from coalescing them.
    return sets.repartition(get_shuffle_partitions(sets.sparkSession), *keys)


def _copies(sets: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate set to the identical set with the minimum ``doc``."""
    digest_columns = ["size", "digest_high", "digest_low"]
    unpruned = sets.filter(size("tokens") == col("size"))
    unpruned = unpruned.select(
        "doc",
        "size",
        *(xxhash64(lit(name), "tokens").alias(name) for name in digest_columns[1:]),
    )
    canonical = unpruned.groupBy(*digest_columns).agg(F.min("doc").alias("other"))
    return (
        salted_left_join(unpruned, canonical, digest_columns)
        .filter(col("doc") != col("other"))
        .select("doc", "other")
    )


def _emit_prefix_tokens(threshold: Fraction, batches: Batches) -> Batches:
    """Yield prefix tokens by family. ``of_smaller`` flags the shorter prefix needed for the smaller set of a pair."""
    for batch in batches:
        (tokens, offsets), sizes = (
            flatten_list_array(batch["tokens"]),
            batch["size"].to_numpy(),
        )
        lengths = compute_prefix_lengths(sizes, np.diff(offsets), threshold)
        short_lengths = compute_prefix_lengths(
            sizes, np.diff(offsets), 2 * threshold / (1 + threshold)
        )
        entries = {
            "token": tokens[concat_ranges(offsets[:-1], lengths)],
            "family": np.repeat(batch["family"].to_numpy(), lengths),
            "of_smaller": concat_ranges(0, lengths) < np.repeat(short_lengths, lengths),
        }
        deduped = (
            pa.table(entries)
            .group_by(["token", "family"], use_threads=False)
            .aggregate([("of_smaller", "any")])
        )
        yield from deduped.rename_columns(list(entries)).to_batches()


def _find_spanning_edges(threshold: Fraction, sets: pa.Table) -> pa.Table:
    """Return edges that transitively connect each query in ``sets`` to all similar indexed sets."""
    sets = sets.sort_by(
        [("role", "ascending"), ("size", "ascending"), ("doc", "ascending")]
    )
    roles, docs, sizes = (sets[name].to_numpy() for name in ("role", "doc", "size"))
    flat_tokens, offsets = flatten_list_array(sets["tokens"])
    tokens = np.split(flat_tokens, offsets[1:-1])
    indexed_rows = np.flatnonzero(roles != _GUEST)
    index = InvertedIndex(tokens[: len(indexed_rows)], sizes[indexed_rows], threshold)
    labels = indexed_rows * (not sets["connected"][0].as_py())
    edges = []
    for query in np.flatnonzero(roles != _HOST):
        label = labels[query] if query < len(labels) else query
        pending = (indexed_rows < query) & (labels != label)
        while (
            pending.any()
            and (
                matches := next(
                    index.search(tokens[query], sizes[query], pending), None
                )
            )
            is not None
        ):
            for other in matches:
                if labels[other] != label:
                    labels[labels == labels[other]] = label
                    edges.append((docs[query], docs[other]))
            pending &= (indexed_rows > matches[-1]) & (labels != label)
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc", "other"])
