import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmart.llm import queries, recurrent
from feedmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from feedmart.llm.toxicity_model import TrainingSettings
from tests.builders import create_dataframe, rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    edge_case_documents,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
SHORT_TRAINING = TrainingSettings(steps=40)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (100 + n, (prose if n % 4 else insulting)(n, 20 + n)) for n in range(400)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)]
    labels += [(1, 0), (6, None), (None, 1), (100, 0), (100, 1), (9_999, 1)]
    return fit_toxicity_model(
        edge_case_documents(spark, examples),
        create_dataframe(spark, LABEL_SCHEMA, labels),
        training=SHORT_TRAINING,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in recurrent.init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(6, 3))
    windows = rng.integers(6, size=(5, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        logits = recurrent.compute_logits(
            weights, recurrent.compute_gate_inputs(weights, vectors), windows
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, vector_grads = recurrent.compute_gradients(
        weights, vectors, windows, labels
    )
    for params, grads in [
        (vectors, vector_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )


def test_classifies_held_out_texts(model):
    scores = model.score(
        [
            (prose if n % 2 else insulting)(n, 10 + n % 300).encode()
            for n in range(1_000, 1_400)
        ]
    )
    assert np.mean((scores >= TOXICITY_THRESHOLD) == (np.arange(400) % 2 == 0)) >= 0.99


def test_detects_insults_at_any_position_and_in_unseen_word_forms(model):
    words = prose(5, 200).split()
    texts = [
        " ".join([*words[:position], "Grobnik, plonkard!", *words[position:]])
        for position in range(201)
    ]
    texts += [
        f"{prose(6, 200_000)} zwerfling grobnik",
        "ta mi zwerflingest lo plonkardish ru",
    ]
    assert model.score([text.encode() for text in texts]).min() >= TOXICITY_THRESHOLD


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [b"ta mi lo", insulting(1, 5).encode(), b"", prose(2, 500).encode()]
    assert model.score(texts) == pytest.approx(
        [model.score([text])[0] for text in texts], rel=1e-4
    )


@pytest.mark.parametrize("piece_bytes", [1, 1_500, 4_000])
def test_score_is_independent_of_chunk_size(model, piece_bytes):
    texts = [
        text.encode()
        for text in (
            "",
            prose(1, 20),
            prose(2, 3_000),
            insulting(3, 3_000),
            insulting(4, 900),
        )
    ]
    assert model.score(texts, piece_bytes) == pytest.approx(
        model.score(texts), rel=1e-4
    )


def test_peak_memory_for_long_text_is_below_input_size(model):
    text = f"{prose(1, 1_000)} ".encode() * 1_500
    tracemalloc.start()
    try:
        model.score([text], piece_bytes=2**17)
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = edge_case_documents(spark, [(99, insulting(1))])
    empty_df = documents(spark, [])
    scores = sorted(score for (score,) in rows(score_toxicity(docs_df, model), "score"))
    assert (
        len(scores) == len(EDGE_CASE_ROWS) + 1
        and 0 <= scores[0]
        and scores[-2] < TOXICITY_THRESHOLD <= scores[-1] <= 1
    )
    assert sorted_rows(drop_toxic(docs_df, model)) == sorted_rows(
        edge_case_documents(spark)
    )
    assert (
        rows(score_toxicity(empty_df, model)) == rows(drop_toxic(empty_df, model)) == []
    )


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []),
        create_dataframe(spark, LABEL_SCHEMA, []),
        training=TrainingSettings(steps=10),
    )
    assert untrained_model.score([b"", insulting(1).encode()]).max() < 0.5


def test_f1_score_on_held_out_labelled_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    }
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    predictions = rows(scores_df, "doc_id", "predicted")
    y_true, y_pred = np.array(
        [
            (labels[doc_id], prediction)
            for doc_id, prediction in predictions
            if doc_id in labels
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9
