"""Approximate nearest neighbour search by Euclidean distance, using LSH collision counting over single projections.

Based on Gan et al., "Locality-sensitive hashing scheme based on dynamic collision counting" (2012), with the windows
centred on the query as in Huang et al., "Query-aware locality-sensitive hashing" (2015). Vectors are partitioned into
shards. A task indexes its shard one block at a time, and each query's running top-k is carried over to set its initial
window width in the next block. The per-shard top-k results are then merged.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedmart.session import materialize, task_count

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERY_BATCH_SIZE = 256
_MAX_RADIUS_GROWTH = 4.0

# The ids and distances of a query's nearest vectors so far, nearest first.
_TopK = tuple[np.ndarray, np.ndarray]
_EMPTY_TOP_K: _TopK = (np.empty(0, np.int64), np.empty(0))


class LshSettings(NamedTuple):
    """Parameters for LSH collision counting.

    At radius `r`, a vector collides under a projection if it falls within `half_width * r` of the query. The radius
    grows by a factor of at least `growth` at each step. `miss_rate` bounds the probability that a vector within the
    radius has too few collisions to be verified. More `projections` give fewer false positives at the same miss rate.
    """

    projections: int = 96
    half_width: float = 1.2
    growth: float = 1.1
    miss_rate: float = 0.08
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a vector to be verified by exact distance."""
        probability = 2 * NormalDist().cdf(self.half_width) - 1
        collision_dist = NormalDist(
            self.projections * probability,
            math.sqrt(self.projections * probability * (1 - probability)),
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))

    def directions(self, dimensions: int) -> np.ndarray:
        """Return random directions with a Gaussian vector's norm, in orthogonal sets to reduce count variance."""
        rng = np.random.default_rng(self.seed)
        set_size = min(dimensions, self.projections)
        samples = rng.normal(
            size=(-(-self.projections // set_size), dimensions, set_size)
        )
        orthogonal_sets = np.linalg.qr(samples).Q.mT
        return np.concatenate(orthogonal_sets)[: self.projections] * math.sqrt(
            dimensions
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: LshSettings = LshSettings(),
    block_rows: int = 8192,
    shard_rows: int = 131072,
    block_queries: int = 65536,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an array `embedding`. The score is the exact distance in double precision,
    and ties go to the smaller id. A query never matches its own id or a vector of a different dimension, and matches
    all others if there are at most `k`. Rows are dropped if their id is null or their vector is null, empty, zero, or
    has a null or non-finite component. Results are deduplicated by id, keeping the minimum distance.

    A task holds about `shard_rows` vectors, `block_queries` queries and an index of `block_rows` vectors. Queries are
    replicated to every shard, so larger shards shuffle less data. Shards are made smaller if needed to use all cores.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = materialize(_prepare_vectors(vectors), "vectors"), materialize(
        _prepare_vectors(queries), "query-vectors"
    )
    spark = vectors.sparkSession
    num_vectors = vectors.count()
    num_shards = max(
        1,
        -(-num_vectors // shard_rows),
        min(spark.sparkContext.defaultParallelism, num_vectors // block_rows),
    )
    num_groups = max(1, -(-queries.count() // block_queries))
    vectors = vectors.withColumn("share", _one_of(num_shards)).withColumn(
        "group", _explode_range(num_groups)
    )
    queries = queries.withColumn("share", _explode_range(num_shards)).withColumn(
        "group", _one_of(num_groups)
    )

    def search(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_shard(vector_table, query_table, k, settings, block_rows)

    group_keys = ("share", "group", "dimensions")
    num_tasks = task_count(spark)
    grouped_vectors, grouped_queries = (
        df.repartition(num_tasks, *group_keys).groupBy(*group_keys)
        for df in (vectors, queries)
    )
    neighbours = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    neighbours = (
        neighbours.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    vector_table: pa.Table,
    query_table: pa.Table,
    k: int,
    settings: LshSettings,
    block_rows: int,
) -> pa.Table:
    """Search a shard block by block, returning at most `k` rows per query across all blocks."""
    if not len(vector_table) or not len(query_table):
        return _RESULT_SCHEMA.empty_table()
    vector_table, (query_ids, queries), top_k = (
        vector_table.combine_chunks(),
        _to_numpy_arrays(query_table),
        [_EMPTY_TOP_K] * len(query_table),
    )
    # Sorting by digest makes each block an unbiased sample and keeps blocks deterministic across task retries.
    order = np.argsort(vector_table["digest"].to_numpy())
    for block in np.array_split(order, -(-len(order) // block_rows)):
        index = _CollisionIndex(*_to_numpy_arrays(vector_table.take(block)), settings)
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_k[batch] = index.search(
                query_ids[batch], queries[batch], k, top_k[batch]
            )
    ids, distances = zip(*top_k)
    columns = [
        np.repeat(query_ids, list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(distances),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid_vectors.select(
        col("vec_id").cast("long"), "embedding"
    ).distinct()
    return deduplicated.withColumns(
        {"dimensions": size("embedding"), "digest": xxhash64("vec_id", "embedding")}
    )


def _one_of(count: int) -> Column:
    return pmod("digest", lit(count)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


class _CollisionIndex:
    """An LSH index over one block of vectors, holding each projection's sorted values and their row indices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: LshSettings):
        self._ids = ids
        self._vectors = vectors
        self._hashing = settings
        self._directions = settings.directions(vectors.shape[1])
        projected = self._project(vectors)
        self._rows = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, self._rows, axis=1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        initial_top_k: Sequence[_TopK] = (),
    ) -> list[_TopK]:
        """Widen each query's windows until `k` verified vectors lie within its radius, or all are verified.

        Increasing the radius requires no rehashing: only newly covered entries are counted. A query that already has
        `k` neighbours in `initial_top_k` starts at the k-th distance, so it needs only one iteration.
        """
        threshold = self._hashing.threshold
        centres = self._project(queries)
        low = high = self._positions(centres, "left")
        top_k = list(initial_top_k) or [_EMPTY_TOP_K] * len(queries)
        active = np.arange(len(queries))
        initial_kth_distances = [
            distances[-1] if len(distances) == k else 0.0 for _, distances in top_k
        ]
        radius = np.maximum(self._first_radius(centres, low), initial_kth_distances)
        collisions = np.zeros((len(queries), len(self._ids)), np.int16)
        while len(active):
            half_widths = self._hashing.half_width * radius[active]
            new_low = self._positions(centres[:, active] - half_widths, "left")
            new_high = self._positions(centres[:, active] + half_widths, "right")
            still_active = np.zeros(len(active), bool)
            for i, query_idx in enumerate(active):
                counts = collisions[query_idx]
                unverified = counts < threshold
                counts += self._count(
                    np.append(new_low[i], high[i]), np.append(low[i], new_high[i])
                )
                candidate_rows = np.flatnonzero(
                    unverified
                    & (counts >= threshold)
                    & (self._ids != query_ids[query_idx])
                )
                _, distances = top_k[query_idx] = self._verify(
                    queries[query_idx], candidate_rows, *top_k[query_idx], k
                )
                kth_distance = distances[-1] if len(distances) == k else math.inf
                still_active[i] = (
                    kth_distance > radius[query_idx] and counts.min() < threshold
                )
                # Collision counts grow no faster than the radius, so a smaller increase would yield no new candidates.
                growth_factor = min(
                    _MAX_RADIUS_GROWTH,
                    threshold / max(1, counts[counts < threshold].max(initial=0)),
                )
                radius[query_idx] = min(
                    kth_distance,
                    radius[query_idx] * max(self._hashing.growth, growth_factor),
                )
            active = active[still_active]
            low = new_low[still_active]
            high = new_high[still_active]
        return top_k

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.nan_to_num(self._directions @ vectors.T)

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion point for each query and projection, as an index into the flattened sorted arrays."""
        positions = [
            np.searchsorted(sorted_values, targets, side)
            for sorted_values, targets in zip(self._values, values)
        ]
        return np.stack(positions, axis=1) + np.arange(len(positions)) * len(self._ids)

    def _first_radius(self, centres: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Estimate an initial radius at which a typical window holds a few entries, regardless of the data's scale."""
        adjacent = np.clip(
            positions.T - np.arange(len(centres))[:, None] * len(self._ids) + 1,
            0,
            len(self._ids) - 1,
        )
        gaps = np.abs(np.take_along_axis(self._values, adjacent, axis=1) - centres)
        min_radius = np.abs(centres).max(axis=0) * 1e-9 + np.finfo(float).tiny
        return np.maximum(np.median(gaps, axis=0), min_radius)

    def _count(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        rows = self._rows.ravel()
        covered = np.concatenate(
            [rows[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
        )
        return np.bincount(covered, minlength=len(self._ids))

    def _verify(
        self,
        query: np.ndarray,
        candidate_rows: np.ndarray,
        ids: np.ndarray,
        distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact distances for `candidate_rows` and merge them into the current top-k, deduplicating by id."""
        if not len(candidate_rows):
            return ids, distances
        ids = np.append(ids, self._ids[candidate_rows])
        distances = np.append(
            distances,
            np.sqrt(np.square(self._vectors[candidate_rows] - query).sum(axis=1)),
        )
        nearest = np.lexsort((ids, distances))
        nearest = nearest[np.sort(np.unique(ids[nearest], return_index=True)[1])[:k]]
        return ids[nearest], distances[nearest]
