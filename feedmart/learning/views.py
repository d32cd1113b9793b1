"""View count prediction for messages.

Views differ by orders of magnitude between channels, so the model predicts log views: a per-channel intercept
(`level`) plus a linear function of the message's media, text and time features. The intercepts are stored in a table
and joined in, so the number of channels is not limited by the size of a coefficient vector.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    expr,
    isnull,
    log,
    log1p,
    sin,
    sqrt,
    zeroifnull,
)

from feedmart.functions import times
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators.joins import join_skewed
from feedmart.operators.reports import filter_with_channel
from feedmart.session import materialize, run_concurrently

CHANNEL_KEY = ["channel_username"]
# Weight of the prior, in messages, when shrinking each channel's intercept towards the mean across channels.
PRIOR_MESSAGES = 0.25


def with_features(messages: DataFrame) -> DataFrame:
    """Add `traits`, an array of numeric message features, none of which are derived from the view count."""
    weekday = times.day_of_week(times.utc_date("message_timestamp"))
    hour_angle = times.utc_hour("message_timestamp") * (2 * math.pi / 24)
    features = [
        col("has_image_attachment"),
        col("has_media_attachment"),
        isnull("message_text"),
        log1p(zeroifnull("message_length")),
        col("message_text").contains("://").eqNullSafe(True),
        sin(hour_angle),
        cos(hour_angle),
        *(weekday == day for day in range(1, 7)),
    ]
    return messages.withColumn(
        "traits", array(*(feature.cast("double") for feature in features))
    )


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("traits")))


@dataclass(frozen=True)
class ViewsModel:
    """Linear model of log views. `levels` holds the channel intercepts, with a null-channel row for unseen channels."""

    effects: LinearRegressionModel
    levels: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ViewsModel":
        """Fit the model on messages that have `traits`, a channel and a positive view count."""
        features_df = _vectors(train_df).withColumn("log_views", log("message_views"))
        channel_means = features_df.groupBy(CHANNEL_KEY).agg(
            avg("log_views").alias("channel_mean")
        )
        demeaned = join_skewed(features_df, channel_means, CHANNEL_KEY).selectExpr(
            "features", "log_views - channel_mean as label"
        )
        regression = LinearRegression(
            regParam=0.001, solver="normal", predictionCol="effect"
        ).fit(demeaned)
        per_channel = regression.transform(features_df).groupBy(CHANNEL_KEY)
        per_channel = materialize(
            per_channel.agg(
                expr("avg(log_views - effect) as level"), count("*").alias("messages")
            ),
            "levels",
        )
        mean_intercept = per_channel.agg(avg("level").alias("level"))
        channel_weight = col("messages") / (col("messages") + PRIOR_MESSAGES)
        shrunk_intercept = (
            channel_weight * col("level")
            + (1 - channel_weight) * mean_intercept.scalar()
        )
        return cls(
            regression,
            per_channel.select(
                "channel_username", shrunk_intercept.alias("level")
            ).unionByName(mean_intercept, True),
        )

    def save(self, model_dir: str) -> None:
        """Save the model to `model_dir`, which must not already exist."""
        run_concurrently(
            self.levels.sparkSession,
            lambda: self.effects.save(f"{model_dir}/effects"),
            lambda: self.levels.write.parquet(f"{model_dir}/levels"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ViewsModel":
        intercepts = spark.read.schema("channel_username string, level double").parquet(
            f"{model_dir}/levels"
        )
        return cls(LinearRegressionModel.load(f"{model_dir}/effects"), intercepts)

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add `predicted_views` to messages with `traits`."""
        default_intercept = (
            self.levels.filter("channel_username is null").select("level").scalar()
        )
        joined = join_skewed(
            self.effects.transform(_vectors(messages)), self.levels, CHANNEL_KEY, "left"
        )
        predicted_views = exp(coalesce("level", default_intercept) + col("effect"))
        return joined.select(
            *messages.columns, predicted_views.alias("predicted_views")
        )


def predict_later_views(
    messages: DataFrame, split_time: datetime, model_dir: str
) -> Outcome:
    """Train on messages before `split_time`, save and reload the model, then predict views for the rest.

    Reports the RMSE of log views for both the model and a channel-mean baseline.
    """
    features_df = with_features(
        filter_with_channel(messages).filter(
            "message_timestamp is not null and message_views > 0"
        )
    )
    is_training = (
        col("message_timestamp") < times.to_timestamp_column(split_time)
    ).alias("is_training")
    dataset = materialize(
        features_df.select(
            "message_id", *CHANNEL_KEY, "message_views", "traits", is_training
        ),
        "traits",
    )
    train_df = dataset.filter("is_training")
    if train_df.isEmpty():
        raise ValueError(f"no message before {split_time} has views to learn from")
    ViewsModel.fit(train_df).save(model_dir)
    predictions = ViewsModel.load(dataset.sparkSession, model_dir).predict(
        dataset.filter("not is_training")
    )

    log_views = log("message_views")
    channel_means = train_df.groupBy(CHANNEL_KEY).agg(avg(log_views).alias("baseline"))
    residuals = join_skewed(predictions, channel_means, CHANNEL_KEY, "left").select(
        (log("predicted_views") - log_views).alias("model_error"),
        (coalesce("baseline", train_df.agg(avg(log_views)).scalar()) - log_views).alias(
            "baseline_error"
        ),
    )
    errors = residuals.agg(
        *(sqrt(avg(col(name) ** 2)).alias(name) for name in residuals.columns)
    ).first()
    result = predictions.selectExpr(
        "message_id",
        "channel_username",
        "message_views as actual_views",
        "predicted_views",
    )
    return finish_job("predict_later_views", result, **errors.asDict())
