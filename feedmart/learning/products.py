"""Product classification from message text, using image detections as training labels."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, desc, isnotnull

from feedmart.functions.text import has_content, words
from feedmart.functions.times import to_timestamp_column
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators.marts import message_join_key
from feedmart.operators.ranking import first_per_key
from feedmart.session import materialize


def with_labels(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Add `actual_class`, the class of each message's highest-confidence detection, or null if it has none."""
    join_key = message_join_key(detections)
    valid_detections = detections.filter(
        "detected_object_class is not null and confidence_score is not null"
    )
    top_detections = first_per_key(
        valid_detections, join_key, [desc("confidence_score"), "detected_object_class"]
    )
    return messages.join(
        top_detections.selectExpr(*join_key, "detected_object_class as actual_class"),
        join_key,
        "left",
    )


def with_words(messages: DataFrame) -> DataFrame:
    """Add the model's input column `words`, holding the distinct words of each message."""
    return messages.withColumn("words", array_distinct(words("message_text")))


def fit_product_model(train_df: DataFrame, num_features: int = 2**15) -> PipelineModel:
    """Fit a Naive Bayes pipeline from `words` to `predicted_class`. Training is count-based, not iterative.

    Words are hashed into `num_features` features, so none are dropped and model size is independent of vocabulary size.
    """
    if train_df.isEmpty():
        raise ValueError("there is no labelled message to learn from")
    label_indexer = StringIndexer(inputCol="actual_class", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_class",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_later_products(
    messages: DataFrame, detections: DataFrame, split_time: datetime, model_dir: str
) -> Outcome:
    """Train on labelled messages before `split_time`, save and reload the model, then classify later messages.

    Reports accuracy on the labelled test messages for both the model and a majority-class baseline.
    """
    tokenized = with_words(
        messages.filter(isnotnull("message_timestamp") & has_content("message_text"))
    )
    is_training = (col("message_timestamp") < to_timestamp_column(split_time)).alias(
        "is_training"
    )
    dataset = with_labels(tokenized, detections).select(
        "message_id", "words", "actual_class", is_training
    )
    dataset = materialize(
        dataset.filter("not is_training or actual_class is not null"), "labelled-words"
    )
    fit_product_model(dataset.filter("is_training")).save(model_dir)

    model = PipelineModel.load(model_dir)
    predictions = model.transform(dataset.filter("not is_training")).select(
        "message_id", "actual_class", "predicted_class"
    )
    pred_by_metric = {
        "model_accuracy": col("predicted_class"),
        "baseline_accuracy": model.stages[-1].getLabels()[0],
    }
    accuracies = (
        avg((col("actual_class") == pred).cast("int")).alias(name)
        for name, pred in pred_by_metric.items()
    )
    return finish_job(
        "predict_later_products",
        predictions,
        **predictions.agg(*accuracies).first().asDict()
    )
