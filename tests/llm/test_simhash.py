from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedmart.llm import queries, simhash
from tests.builders import rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    sort_nulls_first,
    edge_case_documents,
    prose,
    brute_force_component_ids,
)

NEAR_DUPLICATE_DOCUMENTS = [
    (100 + n, edited(prose(n % 3, 900), n % 4, n)) for n in range(150)
]


def brute_force_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    ids, fingerprints = zip(
        *(
            (doc_id, brute_force_fingerprint(text))
            for doc_id, text, *_ in [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_DOCUMENTS]
        )
    )
    groups = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    return sort_nulls_first(list(zip(ids, fingerprints, groups)))


@pytest.mark.parametrize("length", [1, 2, 5])
def test_fingerprints_match_brute_force_for_short_and_long_texts(length):
    for text in (
        "",
        "a",
        "A  b",
        "a b c d e f",
        " " * 300_000 + "a" + " " * 300_000 + "b c",
        prose(1, 70_000),
    ):
        assert simhash.fingerprint(
            text.encode(), length
        ) % 2**64 == brute_force_fingerprint(text, length)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_hamming_radius_per_bucket(
    radius,
):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((400, 64)) < (radius + 1) / 100, axis=1)
        .view(np.int64)
        .ravel()
    )
    fingerprints = flip_masks ^ rng.integers(-(2**63), 2**63)
    buckets = np.sort(rng.choice(5, 400, p=[0.01, 0.5, 0.3, 0.01, 0.18]))
    actual_pairs = np.concatenate(
        list(
            simhash._find_near_pairs(
                pa.table({"node": fingerprints, "bucket": buckets}), radius
            )
        ),
        axis=1,
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected_pairs = [
        [a, b]
        for a, b in combinations(range(400), 2)
        if buckets[a] == buckets[b] and distances[a, b] <= radius
    ]
    assert expected_pairs and sorted(actual_pairs.T.tolist()) == expected_pairs


def test_groups_match_brute_force(spark, tmp_path, expected):
    edge_case_documents(spark, NEAR_DUPLICATE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted_rows(queries.simhash_groups(spark, str(tmp_path)))
    assert actual == [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]


def test_tiling_oversized_cells_preserves_groups(spark, expected):
    groups_df = simhash.group_near_duplicates(
        edge_case_documents(spark, NEAR_DUPLICATE_DOCUMENTS), cell_rows=3
    )
    assert (
        sort_nulls_first(
            [(doc_id, value % 2**64, group) for doc_id, value, group in rows(groups_df)]
        )
        == expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, expected):
    docs_df = edge_case_documents(
        spark, [*NEAR_DUPLICATE_DOCUMENTS, *NEAR_DUPLICATE_DOCUMENTS]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert sorted_rows(deduplicated_df, "doc_id") == sort_nulls_first(
        list({(group,) for *_, group in expected})
    )
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        rows(deduplicated_df)
    ) <= set(rows(docs_df))


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.group_near_duplicates(documents(spark, []))) == []
