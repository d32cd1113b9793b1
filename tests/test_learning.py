"""Evaluate models on a time-based train/test split against baselines computed without Spark."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, sign, when

from feedmart.learning import forecast, products, segments, topics, views
from feedmart.plans import learning
from feedmart.plans.inputs import Inputs
from feedmart.plans.inputs_sql import DETECTION_FACTS
from feedmart.plans.learning import FIRST_FORECAST_WEEK, SPLIT_TIME
from tests.builders import create_dataframe, rows
from tests.crosscheck import run_sql


@pytest.fixture(scope="module")
def data(spark, data_root) -> Inputs:
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def known(data) -> pd.DataFrame:
    sql = f"""
    WITH {DETECTION_FACTS}
    SELECT *, (SELECT first(detected_object_class ORDER BY confidence_score DESC, detected_object_class)
               FROM fct_image_detections d WHERE d.message_id = m.message_id
                AND detected_object_class IS NOT NULL AND confidence_score IS NOT NULL) AS label
    FROM messages m ORDER BY message_id"""
    return run_sql(sql, data.folder).to_pandas().set_index("message_id")


def by_message(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("message_id").sort_index()


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_views_model_beats_channel_mean_baseline_without_leakage(data, known, tmp_path):
    valid = known.dropna(subset=["channel_username", "message_timestamp"]).query(
        "message_views > 0"
    )
    train = valid[valid.message_timestamp < SPLIT_TIME]
    test = valid[valid.message_timestamp >= SPLIT_TIME]
    log_views = np.log(train.message_views)
    baseline = test.channel_username.map(
        log_views.groupby(train.channel_username).mean()
    ).fillna(log_views.mean())

    result = views.predict_later_views(
        data.messages(), SPLIT_TIME, str(tmp_path / "model")
    )

    predictions = by_message(result.rows)
    assert predictions.actual_views.to_dict() == test.message_views.to_dict()
    assert np.isfinite(np.log(predictions.predicted_views)).all()
    assert set(test.channel_username) - set(train.channel_username)
    y_true = np.log(test.message_views)
    errors = {
        "model_error": rms(np.log(predictions.predicted_views) - y_true),
        "baseline_error": rms(baseline - y_true),
    }
    assert (
        result.counts == pytest.approx(errors)
        and errors["model_error"] < 0.9 * errors["baseline_error"]
    )

    masked_views = when(
        col("message_timestamp") < SPLIT_TIME, col("message_views")
    ).otherwise(sign("message_views"))
    masked_df = data.messages().withColumn("message_views", masked_views)
    masked_result = views.predict_later_views(
        masked_df, SPLIT_TIME, str(tmp_path / "blind")
    )
    assert by_message(masked_result.rows).predicted_views.tolist() == pytest.approx(
        predictions.predicted_views.tolist()
    )


def test_product_classifier_beats_majority_class_baseline(data, known, tmp_path):
    valid = known[known.message_text.fillna("").str.strip(" ") != ""]
    train_labels = valid[valid.message_timestamp < SPLIT_TIME].label.dropna()
    test = valid[valid.message_timestamp >= SPLIT_TIME]

    model_dir = str(tmp_path / "model")
    result = products.predict_later_products(
        data.messages(), data.latest_detections(), SPLIT_TIME, model_dir
    )

    predictions = by_message(result.rows)
    assert predictions.actual_class.to_dict() == test.label.to_dict() and set(
        predictions.predicted_class
    ) <= set(train_labels)
    labelled = predictions.dropna()
    accuracy, baseline = (
        (labelled.actual_class == y_pred).mean()
        for y_pred in (labelled.predicted_class, train_labels.mode()[0])
    )
    assert result.counts == pytest.approx(
        {"model_accuracy": accuracy, "baseline_accuracy": baseline}
    )
    assert accuracy > baseline + 0.25


def test_segments_are_compact_clusters_of_standardised_features(spark, data, known):
    features = {
        "photo_share": known.has_image_attachment,
        "mean_log_views": np.log1p(known.message_views.clip(lower=0)),
        "mean_log_length": np.log1p(known.message_length.fillna(0)),
    }
    expected = pd.DataFrame(features).groupby(known.channel_username).mean()

    result = (
        learning.segment_channels(spark, data.folder)
        .toPandas()
        .set_index("channel_username")
        .sort_index()
    )

    pd.testing.assert_frame_equal(result.drop(columns="segment"), expected)
    points = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), result.segment].sum()
        <= 0.7 * np.square(points.to_numpy()).sum()
    )


@pytest.mark.parametrize("channels", [0, 1, 3])
def test_segmentation_handles_few_or_identical_channels(spark, channels):
    schema = "channel_username string, has_image_attachment boolean, message_views int, message_length int"
    messages = create_dataframe(
        spark, schema, [(f"c{n}", False, -3, None) for n in range(channels)]
    )
    assert rows(segments.segment_channels(messages), "segment") == [(0,)] * channels


def test_forecast_is_no_worse_than_weakest_baseline_without_leakage(data, known):
    valid = known.dropna(subset=["channel_username", "utc_day"])
    weekly_counts = pd.crosstab(
        valid.channel_username,
        valid.utc_day.map(lambda day: (day - FIRST_FORECAST_WEEK).days // 7),
    )
    active = weekly_counts[weekly_counts.loc[:, -12:-1].sum(axis=1) > 0]
    actual = active.loc[:, 0:3]

    result = forecast.forecast_activity(data.messages(), FIRST_FORECAST_WEEK)

    predictions = sorted(rows(result.rows))
    channel_weeks = actual.stack().items()
    assert [row[:3] for row in predictions] == [
        (name, date(2025, 12, 1) + timedelta(weeks=k), n)
        for (name, k), n in channel_weeks
    ]
    errors = {
        "model_error": rms([row[3] - row[2] for row in predictions]),
        "last_week_error": rms(actual.sub(active[-1], axis=0).to_numpy()),
        "history_mean_error": rms(
            actual.sub(active.loc[:, -12:-1].mean(axis=1), axis=0).to_numpy()
        ),
    }
    assert {name: result.counts[name] for name in errors} == pytest.approx(errors)
    assert errors["model_error"] <= max(
        errors["last_week_error"], errors["history_mean_error"]
    )
    history_df = data.messages().where(
        "message_timestamp < timestamp'2025-12-01 00:00:00Z'"
    )
    history_only_predictions = sorted(
        rows(forecast.forecast_activity(history_df, FIRST_FORECAST_WEEK).rows)
    )
    assert [row[3] for row in history_only_predictions] == pytest.approx(
        [row[3] for row in predictions]
    )


def test_topic_model_recovers_synthetic_topics(spark):
    # Each synthetic message is sampled from one of two vocabularies and padded with shared filler tokens.
    rng = random.Random(4)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        for stem in ("skin", "cough")
    ]
    records = [
        (n, "c", " ".join(["the", "500mg", *rng.sample(vocabularies[n % 2], 7)]))
        for n in range(600)
    ]
    records.append((600, "c", None))
    messages = create_dataframe(
        spark,
        "message_id bigint, channel_username string, message_text string",
        records,
    )

    result = by_message(topics.discover_topics(messages, topics=2))

    assert result.loc[600, ["topic", "topic_words"]].isna().all()
    for parity, vocabulary in enumerate(vocabularies):
        (top_words,) = set(result.topic_words.iloc[parity:600:2])
        assert set(top_words.split(",")) <= set(vocabulary)
    assert (
        topics.discover_topics(messages.limit(2), topics=2)
        .where("topic is null")
        .isEmpty()
    )
    assert [
        rows(topics.discover_topics(messages.limit(count)), "topic") for count in (0, 1)
    ] == [[], [(None,)]]


def test_topics_align_with_detected_product_classes(spark, data, known):
    result = by_message(learning.discover_message_topics(spark, data.folder))
    assert result.index.equals(known.index)
    contingency_table = pd.crosstab(result.topic, known.label)
    assert contingency_table.max(axis=1).sum() > 2.5 * contingency_table.sum().max()


def test_text_models_do_not_truncate_large_vocabulary(spark):
    # Each message has 25 synthetic words unique to it, for 50,000 in total.
    word_expr = "translate(string(1000000 + id * 25 + n), '0123456789', 'abcdefghij')"
    messages = spark.range(2_000).selectExpr(
        "id as message_id",
        "'c' as channel_username",
        f"array_join(transform(sequence(0, 24), n -> {word_expr}), ' ') as message_text",
        "string(id % 2) as actual_class",
    )
    assert (
        topics.discover_topics(messages, 2, iterations=1)
        .where("topic is null or topic_words = ''")
        .isEmpty()
    )
    tokens_df = products.with_words(messages)
    assert (
        products.fit_product_model(tokens_df)
        .transform(tokens_df)
        .where("predicted_class != actual_class")
        .isEmpty()
    )
