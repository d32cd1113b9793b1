import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedmart.llm import queries
from feedmart.llm.backoff_automaton import (
    END,
    BackoffAutomaton,
    WittenBellSmoothing,
    build_trie,
    chunk_text,
)
from feedmart.llm.language_model import score_documents
from tests.builders import rows
from tests.crosscheck import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, prose

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def brute_force_scores(data: list[tuple], is_training, order: int) -> list[tuple]:
    """Compute reference scores by interpolating directly from n-gram counts, without the automaton."""

    def extract_ngrams(text):
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        return [
            (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    history_counts = Counter()
    ngram_counts = Counter()
    for doc_id, text, *_ in data:
        for history, token in extract_ngrams(text) if is_training(doc_id) else ():
            for start in range(len(history) + 1):
                history_counts[history[start:]] += 1
                ngram_counts[history[start:], token] += 1
    vocabulary_size = sum(not history for history, _ in ngram_counts)

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 0.5) / (
                history_counts[()] + 0.5 * (vocabulary_size + 1)
            )
        backoff_count = 8 * max(history_counts[history], 1) ** 0.8
        return (
            ngram_counts[history, token]
            + backoff_count * probability(history[1:], token)
        ) / (history_counts[history] + backoff_count)

    return [
        (
            doc_id,
            len(doc_ngrams := extract_ngrams(text)),
            sum(ngram_counts[(), token] > 0 for _, token in doc_ngrams),
            history_counts[()],
            sum(math.log10(probability((), token)) for _, token in doc_ngrams),
            sum(math.log10(probability(*ngram)) for ngram in doc_ngrams),
        )
        for doc_id, text, *_ in data
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**20), (2, 2**20), (3, 2_000), (5, 50_000)]
)
def test_scores_match_brute_force_for_any_block_size(spark, order, block_bytes):
    extra_rows = [(100 + n, prose(n % 40, 5 + n)) for n in range(60)]
    scores = score_documents(
        edge_case_documents(spark, extra_rows),
        col("doc_id") % 3 != 0,
        order,
        block_bytes=block_bytes,
    )
    expected = brute_force_scores(
        [*EDGE_CASE_ROWS, *extra_rows],
        lambda doc_id: doc_id is not None and doc_id % 3 != 0,
        order,
    )
    assert_same_rows(rows(scores, *COLUMNS), expected)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_chunks_start_with_preceding_context_and_preserve_all_words(order):
    rng = random.Random(order)
    for _ in range(300):
        text = b"".join(
            rng.choices([b"a", b"bc", b"d" * 9, b" ", b"\n", b"\t" * 9], k=30)
        )
        seen_words = []
        chunks = list(chunk_text(text, rng.randint(1, 12), order))
        for overlap, _, content in chunks:
            assert (
                content.split()[:overlap]
                == seen_words[max(0, len(seen_words) - order + 1) :]
            )
            seen_words += content.split()[overlap:]
        assert seen_words == text.split() and [chunk.closes for chunk in chunks] == [
            False
        ] * (len(chunks) - 1) + [True]


def test_score_matches_hand_computed_value(spark):
    scores = score_documents(
        documents(spark, [(1, "a A"), (2, "b")]),
        col("doc_id") == 1,
        2,
        WittenBellSmoothing(1, 0),
    )
    # Smoothed unigram counts: a 2.5, end 1.5, unknown 0.5 (total 4.5). The start token, seen once, has backoff weight 1/2.
    ((base_score, score),) = rows(scores.filter("doc_id = 2"), "base_score", "score")
    assert (10**base_score, 10**score) == pytest.approx((1 / 9 * 1 / 3, 1 / 18 * 1 / 3))


def test_next_token_probabilities_sum_to_one_for_any_history():
    texts = [prose(seed, 40).encode() for seed in range(30)] + [b"unseen"]
    trie = build_trie(
        texts, np.arange(31) < 30, np.zeros(31, int), np.ones(31, bool), 3
    )
    unigram_counts = trie.training_count[: trie.levels[2]]
    automaton = BackoffAutomaton(
        trie,
        trie.training_count,
        unigram_counts.sum(),
        np.count_nonzero(unigram_counts),
        WittenBellSmoothing(),
    )
    for history in (
        trie.tokens[:2],
        trie.tokens[5:7],
        [END, END],
        [len(unigram_counts) - 1, 3],
    ):
        trigrams = np.array(
            [[*history, token] for token in range(END, len(unigram_counts))]
        )
        assert (
            10 ** automaton.traverse(trigrams.ravel())[2::3]
        ).sum() == pytest.approx(1)


def test_empty_input_and_empty_training_set(spark):
    assert rows(score_documents(documents(spark, []), lit(True))) == []
    assert rows(
        score_documents(documents(spark, [(1, "a b")]), lit(None)), *COLUMNS
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = queries.language_model_scores(spark, str(data_root / "sf0.01"))
    score_rows = rows(scores, "doc_id", "held_out", "base_score", "score")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, held_out, *_ in score_rows
    )
    assert (
        np.mean(
            [
                score > base_score
                for _, held_out, base_score, score in score_rows
                if held_out
            ]
        )
        > 0.9
    )
