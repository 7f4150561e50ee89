"""Approximate nearest neighbours by shifted space-filling curves (Liao, Lopez and Leutenegger 2001).

Spark range-partitions all vectors by their keys on several Hilbert curves, and each ordering is stored as pages of
consecutive vectors. A query is routed to the pages within a window around its own key on every curve. Each page ranks
its vectors by exact inner product, and the per-page rankings are merged.

The required window size depends on the data, so it is calibrated: a sample of queries is answered by brute force, and
the smallest window that reaches the target recall is chosen. Structured data needs only a small window; for pure noise
the search approaches a full scan, as it must for any index.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)
from cupel.llm.corpus import deterministic_uniform
from cupel.llm.hilbert import HilbertCurves
from cupel.llm.workers import Batches, map_batches
from cupel.operators.skew import get_shuffle_partitions
from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import Workspace, materialize, scratch_space

logger = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

_RANKINGS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
# Per-task memory limits: queries per page slice, scores per matrix product block, and vector components per page.
_QUERIES_PER_SLICE = 4_096
_SCORES_PER_BLOCK = 1 << 17
_MAX_VALUES_PER_PAGE = 1 << 22


class SearchWindow(NamedTuple):
    """The number of rows to search on each side of a query's page (``reach``), and its measured ``recall``."""

    reach: int
    recall: float


class CurveOrdering(NamedTuple):
    """The sorted page ids of one curve (``pages``), with each page's last key and row offsets (``bounds``)."""

    pages: np.ndarray
    last_keys: np.ndarray
    bounds: np.ndarray

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key's home page: the first that could contain it, where equal vectors start."""
        return np.minimum(np.searchsorted(self.last_keys, keys), len(self.pages) - 1)

    def windows(self, keys: np.ndarray, reach: int) -> pa.ListArray:
        """Return the ids of the pages within ``reach`` rows of each key's home page."""
        home_indices = self.homes(keys)
        starts = np.searchsorted(
            self.bounds[1:], self.bounds[home_indices] - reach, side="right"
        )
        counts = (
            np.searchsorted(self.bounds[:-1], self.bounds[home_indices + 1] + reach)
            - starts
        )
        return to_list_array(
            self.pages[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def reach_needed(self, keys: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Return the minimum reach at which each key's window includes the corresponding entry of ``pages``."""
        endpoints = np.sort(
            [self.homes(keys), np.searchsorted(self.pages, pages)], axis=0
        )
        return np.maximum(
            self.bounds[endpoints[1]] - self.bounds[endpoints[0] + 1] + 1, 0
        )


@dataclass(frozen=True)
class CurveIndex:
    """A Hilbert curve index: stored ``pages`` of vectors, and a broadcast routing table (``guide``) for queries.

    The routing table has three values per page, and each curve has on the order of sqrt(vector count) pages.
    """

    dimensions: int
    pages: DataFrame
    guide: Broadcast[tuple[HilbertCurves, list[CurveOrdering]]]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        workspace: Workspace,
        *,
        curves: int = 4,
        axes: int = 12,
        sample_size: int = 10_000,
        seed: int = 0,
    ) -> CurveIndex | None:
        """Index all valid rows of ``embeddings``, or return None if there are none. The sample only scales the grids."""
        length_counts = (
            _filter_valid_vectors(embeddings)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        if (
            most_common := length_counts.orderBy(desc("count"), "length").first()
        ) is None:
            return None
        dimensions, count = most_common
        vectors = _filter_valid_vectors(embeddings, dimensions)
        spark = embeddings.sparkSession
        fitted_curves = HilbertCurves.fit(
            _to_matrix(_sample_vectors(vectors, count, sample_size)["embedding"]),
            curves,
            axes,
            seed,
        )

        def add_curve_keys(batches: Batches) -> Batches:
            for batch in batches:
                for curve, keys in enumerate(
                    fitted_curves.keys(_to_matrix(batch["embedding"]))
                ):
                    yield batch.append_column(
                        "curve", pa.repeat(curve, len(keys))
                    ).append_column("key", pa.array(keys))

        list_type = vectors.schema["embedding"].dataType.simpleString()
        sort_cols = ["curve", "key", "vec_id"]
        sorted_df = (
            map_batches(
                vectors,
                add_curve_keys,
                f"vec_id long, embedding {list_type}, curve long, key long",
            )
            .repartitionByRange(get_shuffle_partitions(spark), *sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        page_rows = max(
            1, min(4 * math.isqrt(count), _MAX_VALUES_PER_PAGE // dimensions)
        )
        schema = f"page long, curve long, last_key long, vec_ids array<long>, numbers {list_type}"
        pages = workspace.keep(
            map_batches(sorted_df, partial(_build_pages, page_rows), schema)
        )

        page_metadata = (
            pages.select("curve", "page", "last_key", F.size("vec_ids").alias("rows"))
            .toArrow()
            .to_pandas()
        )
        orderings = [
            CurveOrdering(
                group["page"].to_numpy(),
                group["last_key"].to_numpy(),
                lengths_to_offsets(group["rows"].to_numpy()),
            )
            for _, group in page_metadata.sort_values("page").groupby("curve")
        ]
        return cls(
            dimensions, pages, spark.sparkContext.broadcast((fitted_curves, orderings))
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, probes: int = 256
    ) -> SearchWindow:
        """Find the smallest window that reaches the target ``recall`` at ``k`` on up to ``probes`` sampled queries."""
        queries, (curves, orderings) = (
            _filter_valid_vectors(queries, self.dimensions),
            self.guide.value,
        )
        sample = _sample_vectors(queries, queries.count(), probes)
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["embedding"], self.dimensions)

        def rank_brute_force(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _rank_page(k, ids, vectors, batch.slice(row, 1))

        ground_truth = _merged(
            map_batches(
                self.pages.where(col("curve") == 0), rank_brute_force, _RANKINGS_SCHEMA
            ),
            k,
        )
        vector_pages = self.pages.select(
            "curve", "page", explode("vec_ids").alias("vec_id")
        )
        # Safe to broadcast: the ground truth has at most probes * k rows.
        neighbour_pages = (
            vector_pages.join(broadcast(ground_truth), "vec_id")
            .distinct()
            .toArrow()
            .to_pandas()
        )
        if neighbour_pages.empty:
            return SearchWindow(k + 1, 1.0)
        curve_reaches = []
        for curve, keys in enumerate(curves.keys(vectors, as_queries=True)):
            pairs = neighbour_pages[neighbour_pages["curve"] == curve].merge(
                pd.DataFrame({"query_id": ids, "key": keys})
            )
            curve_reaches.append(
                pairs.assign(
                    reach=orderings[curve].reach_needed(pairs["key"], pairs["page"])
                )
            )
        min_reaches = (
            pd.concat(curve_reaches).groupby(["query_id", "vec_id"])["reach"].min()
        )
        reach = max(k + 1, int(min_reaches.quantile(recall, interpolation="higher")))
        return SearchWindow(reach, float((min_reaches <= reach).mean()))

    def search(
        self, queries: DataFrame, k: int, reach: int, scratch: Workspace
    ) -> DataFrame:
        """Return each query's top ``k`` within its windows. Hot pages are salted to split their queries into slices."""
        routing_table, queries = self.guide, _filter_valid_vectors(
            queries, self.dimensions
        )

        def route_queries(batches: Batches) -> Batches:
            curves, orderings = routing_table.value
            for batch in batches:
                for ordering, keys in zip(
                    orderings,
                    curves.keys(_to_matrix(batch["embedding"]), as_queries=True),
                ):
                    yield batch.append_column("pages", ordering.windows(keys, reach))

        def rank_slice(slice_queries: pa.Table, page: pa.Table) -> pa.Table:
            ids = slice_queries["vec_id"].to_numpy()
            vectors = _to_matrix(slice_queries["embedding"])
            return pa.Table.from_batches(_rank_page(k, ids, vectors, page))

        routed_queries = scratch.keep(
            map_batches(
                queries, route_queries, f"{queries.schema.toDDL()}, pages array<long>"
            )
        )
        query_pages = routed_queries.select(
            "vec_id", "embedding", explode("pages").alias("page")
        )
        slice_counts = (
            query_pages.groupBy("page")
            .agg(ceil(F.count("*") / _QUERIES_PER_SLICE).alias("slices"))
            .toArrow()
        )
        # Safe to broadcast: like the routing table, the slice counts have one row per page.
        page_queries, pages = (
            df.join(
                broadcast(queries.sparkSession.createDataFrame(slice_counts)), "page"
            )
            for df in (query_pages, self.pages)
        )
        page_queries = page_queries.withColumn(
            "slice", pmod(xxhash64("vec_id"), "slices")
        )
        pages = pages.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        group_cols = ["page", "slice"]
        page_queries, pages = (
            df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
            for df in (page_queries, pages)
        )
        return _merged(
            page_queries.cogroup(pages).applyInArrow(rank_slice, _RANKINGS_SCHEMA), k
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Find the approximate top ``k`` rows of ``embeddings`` by inner product for each row of ``queries``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The result has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and a double-precision ``score``. Ties are broken by the smaller id, and a query never
    matches its own id. The search window is calibrated against brute force to reach the target ``recall``.

    A row is skipped if its id is null, or if its vector is null, all zeros, contains a null or non-finite value, or is
    not of the most common length. Duplicate ids are returned once, with their best score. Empty input returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ConfigError("k must be positive, and recall above 0 and at most 1")
    with scratch_space(embeddings.sparkSession, "neighbours") as scratch:
        if (index := CurveIndex.build(embeddings, scratch)) is None:
            return create_literal_df(embeddings.sparkSession, [], NEIGHBOURS_SCHEMA)
        window = index.calibrate(queries, k, recall)
        logger.info(
            "searching %d rows to either side, for a measured recall of %.3f", *window
        )
        return materialize(index.search(queries, k, window.reach, scratch))


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)
    return (
        valid_df
        if dimensions is None
        else valid_df.where(F.size("embedding") == dimensions)
    )


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Sample up to ``size`` of the ``count`` vectors, choosing those with the smallest id hashes."""
    sample_key = deterministic_uniform("vec_id")
    sample = (
        vectors.where(sample_key * count < 2 * size)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else vectors.limit(size).toArrow()


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int = -1) -> np.ndarray:
    return flatten_list_array(lists)[0].astype(float).reshape(len(lists), dimensions)


def _build_pages(page_rows: int, batches: Batches) -> Batches:
    """Group the sorted rows of a range partition into pages. Page ids follow key order across all partitions."""
    for page_id, rows in enumerate(
        _chunk_by_curve(page_rows, batches), TaskContext.get().partitionId() << 32
    ):
        ids = rows["vec_id"].combine_chunks()
        values = rows["embedding"].combine_chunks().flatten()
        yield pa.record_batch(
            {
                "page": [page_id],
                "curve": [rows["curve"][0].as_py()],
                "last_key": [rows["key"][-1].as_py()],
                "vec_ids": to_list_array(ids, [0, len(ids)]),
                "numbers": to_list_array(values, [0, len(values)]),
            }
        )


def _chunk_by_curve(size: int, batches: Batches) -> Iterator[pa.Table]:
    """Split ``batches`` into chunks of at most ``size`` rows, each from a single curve."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        offsets = find_run_offsets(rows["curve"].to_numpy())
        starts = [
            start
            for run_start, run_end in zip(offsets, offsets[1:])
            for start in range(run_start, run_end, size)
        ]
        yield from (rows[start:end] for start, end in zip(starts, starts[1:]))
        pending = [rows[starts[-1] :]]
    yield from pending


def _rank_page(
    k: int, query_ids: np.ndarray, queries: np.ndarray, page: pa.Table | pa.RecordBatch
) -> Batches:
    ids = flatten_list_array(page["vec_ids"])[0]
    vectors = flatten_list_array(page["numbers"])[0].astype(float).reshape(len(ids), -1)
    num_candidates = min(len(ids), k + len(ids) - len(np.unique(ids)))
    max_norm = np.linalg.norm(vectors, axis=1).max()
    block_size = max(1, _SCORES_PER_BLOCK // len(ids))
    for start in range(0, len(queries), block_size):
        block, block_ids = (
            queries[start : start + block_size],
            query_ids[start : start + block_size],
        )
        is_not_self = block_ids[:, None] != ids
        scores = np.where(is_not_self, block @ vectors.T, -np.inf)
        # A matrix product may round equal vectors differently, so rescore every pair near or above the cutoff.
        cutoff = np.partition(scores, -num_candidates, axis=1)[
            :, -num_candidates
        ] - 1e-12 * max_norm * np.linalg.norm(block, axis=1)
        rows, columns = np.nonzero(is_not_self & (scores >= cutoff[:, None]))
        chunks = np.array_split(
            np.arange(len(rows)), 1 + len(rows) * vectors.shape[1] // _SCORES_PER_BLOCK
        )
        exact_scores = np.concatenate(
            [
                (block[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        yield _best(k, block_ids[rows], ids[columns], exact_scores)


def _best(
    k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct ids and their scores."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[
        ~pd.DataFrame({"query": query_ids[order], "id": ids[order]})
        .duplicated()
        .to_numpy(bool)
    ]
    offsets = find_run_offsets(query_ids[order])
    counts = np.minimum(np.diff(offsets), k)
    top_indices = order[concat_ranges(offsets[:-1], counts)]
    list_arrays = [
        to_list_array(values[top_indices], lengths_to_offsets(counts))
        for values in (ids, scores)
    ]
    return pa.record_batch(
        [query_ids[order[offsets[:-1]]], *list_arrays],
        ["query_id", "vec_ids", "scores"],
    )


def _merged(rankings: DataFrame, k: int) -> DataFrame:
    """Merge partial ``rankings`` into the top ``k`` per query, streaming each partition in query id order."""

    def merge_top_k(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.Table.from_batches(
                [*pending, batch.cast(pending[0].schema) if pending else batch]
            )
            (ids, offsets), (scores, _) = flatten_list_array(
                rows["vec_ids"]
            ), flatten_list_array(rows["scores"])
            top_k = _best(
                k, np.repeat(rows["query_id"].to_numpy(), np.diff(offsets)), ids, scores
            )
            yield top_k[:-1]
            pending = [top_k[-1:]]
        yield from pending

    partitioned = rankings.repartition(
        get_shuffle_partitions(rankings.sparkSession), "query_id"
    )
    merged = map_batches(
        partitioned.sortWithinPartitions("query_id"), merge_top_k, _RANKINGS_SCHEMA
    )
    ranked = merged.select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
    return ranked.select("query_id", col("pos") + 1, "col.*").toDF(
        "query_id", "rank", "vec_id", "score"
    )
