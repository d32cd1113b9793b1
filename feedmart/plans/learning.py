"""Machine learning queries over messages. Predictions cover a period after the training period."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedmart.learning import forecast, products, segments, topics, views
from feedmart.plans.inputs import Inputs
from feedmart.session import new_scratch_path

SPLIT_TIME = datetime(2025, 11, 1, tzinfo=timezone.utc)
FIRST_FORECAST_WEEK = date(2025, 12, 1)


def predict_message_views(
    spark: SparkSession, data_dir: str, split_time: datetime = SPLIT_TIME
) -> DataFrame:
    """Return predicted and actual views for messages posted at or after `split_time`."""
    messages = Inputs(spark, data_dir).messages()
    return views.predict_later_views(
        messages, split_time, new_scratch_path(spark, "views-model")
    ).rows


def predict_product_from_text(
    spark: SparkSession, data_dir: str, split_time: datetime = SPLIT_TIME
) -> DataFrame:
    """Return the class predicted from text and any class detected in images, for messages from `split_time` onward."""
    data = Inputs(spark, data_dir)
    model_path = new_scratch_path(spark, "product-model")
    return products.predict_later_products(
        data.messages(), data.latest_detections(), split_time, model_path
    ).rows


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into four segments by photo usage, reach and message length."""
    return segments.segment_channels(Inputs(spark, data_dir).messages())


def forecast_channel_activity(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return forecast and actual message counts per active channel for the four weeks starting at `first_week`."""
    return forecast.forecast_activity(
        Inputs(spark, data_dir).messages(), first_week
    ).rows


def discover_message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's dominant topic and that topic's top terms."""
    return topics.discover_topics(Inputs(spark, data_dir).messages())
