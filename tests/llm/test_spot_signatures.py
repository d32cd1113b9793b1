import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from feedmart.llm.spot_signatures import (
    SpotSignatureSettings,
    fingerprint,
    group_similar_documents,
    jaccard_similarity,
)
from tests.builders import create_dataframe, rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    sort_nulls_first,
    edge_case_documents,
    prose,
    brute_force_component_ids,
)


def brute_force_signatures(
    text: str | None, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions, content_word_count = [], sum(
        word not in settings.anchors for word in words
    )
    for is_stopword, (*run,) in groupby(
        range(len(words)), lambda i: words[i] in settings.anchors
    ):
        if is_stopword or len(run) >= min(settings.long_run, content_word_count / 2):
            anchor_positions += run
    following_words = (
        [word for word in words[i + 1 : i + 99] if word not in settings.anchors]
        for i in anchor_positions
    )
    chains = (
        candidates[settings.distance - 1 :: settings.distance][: settings.chain]
        for candidates in following_words
    )
    return {(words[i], *chain) for i, chain in zip(anchor_positions, chains)}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureSettings(),
        SpotSignatureSettings(("the", "is"), chain=3, distance=2),
    ],
    ids=["default", "long chains"],
)
def test_signature_jaccard_similarity_matches_brute_force(spark, spots):
    pairs = [(prose(n), edited(prose(n), n, n)) for n in range(30)]
    pairs += [(None, ""), ("?!", None), ("The CAT, sat", "the cat sat")]
    pairs += [("no common words here", "no common words there")]
    pairs_df = create_dataframe(spark, "first string, second string", pairs)
    actual = rows(
        pairs_df.select(
            jaccard_similarity(
                fingerprint(col("first"), spots), fingerprint(col("second"), spots)
            )
        )
    )
    assert actual == [
        (jaccard(*(brute_force_signatures(text, spots) for text in pair)),)
        for pair in pairs
    ]


def test_ignores_boilerplate_and_prunes_pairs_by_length(spark):
    text = prose(1, 2_000) + " last words"
    pairs = [
        (text, f"Home | Shop | Login\n{text}\nImprint | Jobs"),
        (text, prose(1, 50)),
        (text, None),
    ]
    pairs_df = create_dataframe(spark, "first string, second string", pairs)
    assert rows(
        pairs_df.select(
            jaccard_similarity(fingerprint(col("first")), fingerprint(col("second")))
        )
    ) == [(1,), (0,), (0,)]


@pytest.mark.parametrize(("threshold", "cell_rows"), [(0.8, 512), (0.6, 4)])
def test_groups_match_brute_force(spark, threshold, cell_rows):
    extra_docs = [
        (100 + n, edited(prose(n % 4, 40 + 2 * n), n % 7, n)) for n in range(100)
    ]
    ids, signatures = zip(
        *(
            (doc_id, brute_force_signatures(text))
            for doc_id, text, *_ in [*EDGE_CASE_ROWS, *extra_docs]
        )
    )
    expected = brute_force_component_ids(
        ids, lambda i, j: jaccard(signatures[i], signatures[j]) >= threshold
    )
    groups_df = group_similar_documents(
        edge_case_documents(spark, extra_docs), threshold, cell_rows=cell_rows
    )
    assert 10 < len(set(expected)) < 100 and sorted_rows(groups_df) == sort_nulls_first(
        list(zip(ids, expected))
    )


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def signature_similarity(left: str, right: str) -> float:
    return jaccard(
        *map(
            set,
            SpotSignatureSettings()
            .fingerprints([left.encode(), right.encode()])
            .to_pylist(),
        )
    )


def test_run_without_stopwords_keeps_signatures_when_adjacent_to_prose():
    listing = make_numbered_words("item", 300)
    assert signature_similarity(listing, f"{listing} of") > 0.99
    assert signature_similarity(listing, f"{prose(1, 900)} {listing}") > 0.25


@pytest.mark.parametrize("count", [1, 5, 400])
def test_single_shared_stopword_does_not_make_texts_similar(count):
    assert signature_similarity(
        f"{make_numbered_words('left', count)} of",
        f"{make_numbered_words('right', count)} of",
    ) == 1 / (2 * count + 1)


def test_empty_input_returns_no_groups(spark):
    assert rows(group_similar_documents(documents(spark, []))) == []
