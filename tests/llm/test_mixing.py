import random
from collections import Counter

import pytest

from feedmart.llm import mixing
from tests.builders import create_dataframe, rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    edge_case_documents,
    prose,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, quality double"
WEIGHT_SCHEMA = "source string, weight double"


def brute_force_targets(sizes: dict, weights: dict) -> dict:
    targets, total = {}, sum(sizes.values())
    while True:
        remaining, uncapped = total - sum(targets.values()), [
            source for source in sizes if source not in targets
        ]
        allocations = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped


def test_source_sizes_are_within_half_a_document_of_capped_targets(spark):
    rng = random.Random(1)
    counts = {"Z": 3, "a": 40, "hot": 3_000, "small": 400, "é": 700, "💊": 1, None: 250}
    sources = [source for source, count in counts.items() for _ in range(count)]
    data = [
        (n, source, rng.randint(0, 100) * (source != "💊"), rng.random())
        for n, source in enumerate(sources)
    ]
    stats_df = create_dataframe(spark, SIZED_DOCUMENT_SCHEMA, data)
    weights_df = mixing.assign_cyclic_weights(stats_df, [5, 2, 1])
    assert dict(rows(weights_df)) == dict(zip(counts, [5, 2, 1, 5, 2, 1, 5]))

    mix_rows = mixing.mix_sources(stats_df, weights_df).collect()

    sizes = {
        source: sum(row[2] for row in data if row[1] == source) for source in counts
    }
    for source, target in brute_force_targets(sizes, dict(rows(weights_df))).items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 50
        epochs = target // max(1, sizes[source])
        assert {row.copies for row in source_rows} <= {
            epochs,
            min(3, epochs + 1),
        } and len(source_rows) == counts[source]
    assert sorted(
        mixing.mix_sources(stats_df.repartition(5), weights_df).collect()
    ) == sorted(mix_rows)


def test_document_stats_cover_all_chunks_of_long_text(spark):
    stats_df = mixing.compute_document_stats(
        documents(spark, [(1, "same " * 200_000), (2, "to fro " * 100_000)])
    )
    assert sorted_rows(stats_df, "doc_id", "size", "quality") == [
        (1, 200_000, 1 / 200_000),
        (2, 200_000, 1.0),
    ]


def test_sampling_is_weighted_by_quality(spark):
    stats_df = create_dataframe(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(n, "a", 1, (0.2, 0.8)[n % 2]) for n in range(20_000)],
    )
    mix_df = mixing.mix_sources(
        stats_df, create_dataframe(spark, WEIGHT_SCHEMA, [("a", 1.0)]), share=0.5
    )
    sample_counts = dict(rows(mix_df.groupBy("quality").sum("copies")))
    # With exponential sampling keys, the unsampled fraction of one quality group is a power of that of the other.
    assert sample_counts[0.2] + sample_counts[0.8] == 10_000
    assert (1 - sample_counts[0.2] / 10_000) ** 4 == pytest.approx(
        1 - sample_counts[0.8] / 10_000, abs=0.03
    )


def test_handles_missing_weights_sizes_and_quality_scores(spark):
    data = [
        (1, "a", 4, None),
        (2, "a", None, float("nan")),
        (3, "unlisted", 90, 1.0),
        (4, "unwanted", 6, 1.0),
    ]
    weights_df = create_dataframe(
        spark,
        WEIGHT_SCHEMA,
        [("a", 1.0), ("a", 1.0), ("unwanted", -1.0), ("absent", 9.0)],
    )
    mix_df = mixing.mix_sources(
        create_dataframe(spark, SIZED_DOCUMENT_SCHEMA, data), weights_df
    )
    assert sorted_rows(mix_df, "doc_id", "target", "copies") == [
        (1, 12, 3),
        (2, 12, 3),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_resampling_matches_plan_and_preserves_edge_case_rows(spark):
    docs_df = edge_case_documents(spark, [(100 + n, prose(n), "c") for n in range(50)])
    stats_df = mixing.compute_document_stats(docs_df)
    weights_df = mixing.assign_cyclic_weights(stats_df, [5, 2, 1])
    planned_copies = Counter()
    for doc_id, source, copies in rows(
        mixing.mix_sources(stats_df, weights_df), "doc_id", "source", "copies"
    ):
        planned_copies[doc_id, source] += copies

    resampled_df = mixing.resample_documents(
        docs_df, mixing.plan_mix(stats_df, weights_df)
    )

    assert Counter(rows(resampled_df, "doc_id", "source")) == +planned_copies
    assert resampled_df.dtypes == docs_df.dtypes and set(rows(resampled_df)) <= set(
        rows(docs_df)
    )
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    edge_case_df = stats_df.filter("not doc_id between 100 and 150 or doc_id is null")
    assert sorted_rows(edge_case_df, "doc_id", "size") == sort_nulls_first(word_counts)


def test_repetitive_or_noisy_text_has_lower_quality_than_prose(spark):
    stats_df = mixing.compute_document_stats(
        documents(spark, [(1, "ab cd"), (2, "ab ab"), (3, "a1 c!"), (4, None)])
    )
    assert [quality for _, quality in sorted_rows(stats_df, "doc_id", "quality")] == [
        1.0,
        0.5,
        0.6,
        0.0,
    ]


def test_empty_input_returns_empty_mix(spark):
    stats_df = mixing.compute_document_stats(documents(spark, []))
    assert (
        rows(mixing.mix_sources(stats_df, mixing.assign_cyclic_weights(stats_df, [1])))
        == []
    )
