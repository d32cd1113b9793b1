import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmart.llm import queries
from feedmart.llm.neighbours import (
    LshSettings,
    _CollisionIndex,
    _search_shard,
    find_nearest_neighbours,
)
from tests.builders import create_dataframe, rows, sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours: list[tuple], vectors: np.ndarray) -> float:
    """Return recall@10 and assert that every score is the exact distance. IDs are indices into `vectors`."""
    hits = 0
    for query_id, _, vec_id, score in neighbours:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert vec_id != query_id and score == pytest.approx(
            distances[vec_id], rel=1e-12
        )
        hits += distances[vec_id] <= np.sort(distances)[10]
    return hits / len(neighbours)


@pytest.mark.parametrize("scale", [1e-6, 1e5])
def test_recall_across_blocks_with_a_dense_cluster_at_any_scale(spark, scale):
    rng = np.random.default_rng(4)
    vectors = (
        np.concatenate([rng.normal(size=(1_400, 24)), rng.normal(3, 0.01, (700, 24))])
        * scale
    )
    vectors_df = create_dataframe(
        spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist()))
    )
    neighbours = sorted_rows(
        find_nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 50 = 0"),
            block_rows=500,
            block_queries=16,
        )
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 2_100, 50) for rank in range(1, 11)
    ]
    assert recall(neighbours, vectors) >= 0.95


def test_recall_on_embeddings_table(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    neighbours = rows(queries.nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert (
        len(neighbours) == len(embeddings) // 10
        and recall(neighbours, np.array(embeddings["embedding"].to_pylist())) >= 0.95
    )


def test_most_vectors_are_pruned_before_verification(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(4_000, 32))
    verified = []
    original_verify = _CollisionIndex._verify
    monkeypatch.setattr(
        _CollisionIndex,
        "_verify",
        lambda *args: verified.extend(args[2]) or original_verify(*args),
    )
    _CollisionIndex(np.arange(4_000), vectors, LshSettings()).search(
        np.arange(10), vectors[:10], 10
    )
    assert len(verified) < 0.2 * 10 * 4_000


def make_vector_partition(vectors: np.ndarray) -> pa.Table:
    digests = np.random.default_rng(0).permutation(len(vectors))
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": vectors.tolist(),
            "digest": digests,
        }
    )


def test_multi_block_shard_returns_one_top_k_per_query_regardless_of_row_order():
    vectors = np.random.default_rng(2).normal(size=(6_000, 32))
    shard = make_vector_partition(vectors)
    neighbours = _search_shard(shard, shard[:40], 10, LshSettings(), 100)
    unranked = [
        (row["query_id"], None, row["vec_id"], row["score"])
        for row in neighbours.to_pylist()
    ]
    assert len(neighbours) == 400 and recall(unranked, vectors) >= 0.95
    assert _search_shard(shard[::-1], shard[:40], 10, LshSettings(), 100) == neighbours


def test_search_with_previous_top_k_expands_windows_once_per_query(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(2_000, 32))
    calls = []
    original_count = _CollisionIndex._count
    first_index, second_index = (
        _CollisionIndex(ids, vectors[ids], LshSettings())
        for ids in np.split(np.arange(2_000), 2)
    )
    previous_top_k = first_index.search(np.arange(10), vectors[:10], 10)
    monkeypatch.setattr(
        _CollisionIndex,
        "_count",
        lambda *args: calls.append(args) or original_count(*args),
    )
    second_index.search(np.arange(10), vectors[:10], 10, previous_top_k)
    assert len(calls) == 10


def test_duplicates_with_smaller_ids_in_later_blocks_replace_earlier_matches():
    shard = make_vector_partition(np.tile([0.1, 0.2, 0.3], (300, 1)))
    assert _search_shard(shard, shard[2:3], 3, LshSettings(), 7)[
        "vec_id"
    ].to_pylist() == [0, 1, 3]


def test_handles_ties_invalid_vectors_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    data = [(0, [1.0, 0.0])] * 2 + [
        (9, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (4, [50.0, 0.0]),
    ]
    data += [
        (None, [1.0, 0.0]),
        (7, [1.0, 0.0, 0.0]),
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_conflicting_columns(create_dataframe(spark, VECTOR_SCHEMA, data))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), block_rows=3
    )
    assert sorted_rows(neighbours_df) == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_dataframe(
        spark, VECTOR_SCHEMA, [(n, [0.1, 0.2, 0.3]) for n in range(300)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), k=3, block_rows=100
    )
    assert sorted_rows(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3)]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for data in ([], [(0, [1.0])]):
        assert (
            rows(
                find_nearest_neighbours(
                    create_dataframe(spark, VECTOR_SCHEMA, data),
                    create_dataframe(spark, VECTOR_SCHEMA, data),
                )
            )
            == []
        )
