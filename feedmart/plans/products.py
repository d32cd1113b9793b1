"""Queries about products detected in images and mentioned in message text."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import estimates, keywords, products
from feedmart.plans.inputs import Inputs


def top_products_per_channel(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequently detected object classes per channel."""
    data = Inputs(spark, data_dir)
    return products.top_products_per_channel(
        data.latest_detections(), data.messages(), limit
    )


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly detection counts per object class."""
    data = Inputs(spark, data_dir)
    return products.product_monthly_trend(data.latest_detections(), data.messages())


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of object classes detected in the same image."""
    data = Inputs(spark, data_dir)
    return products.product_pairs(data.latest_detections(), data.messages())


def views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message views by detected object class."""
    data = Inputs(spark, data_dir)
    return products.views_by_product(data.latest_detections(), data.messages())


def top_messages_per_channel(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each channel's most viewed messages with their detected object classes."""
    data = Inputs(spark, data_dir)
    return products.top_messages_per_channel(
        data.latest_detections(), data.messages(), limit
    )


def keyword_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mention counts for each keyword in the search requests."""
    data = Inputs(spark, data_dir)
    return keywords.keyword_monthly_trend(
        keywords.extract_search_keywords(data["report_requests"]),
        data.calendar_messages(),
    )


def keyword_prices_by_channel(
    spark: SparkSession, data_dir: str, keyword: str = "zorvexin"
) -> DataFrame:
    """Return per-channel statistics for prices quoted in messages that mention `keyword`."""
    return keywords.keyword_prices_by_channel(
        Inputs(spark, data_dir).messages(keyword), keyword
    )


def frequent_words(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Return the words and product names that appear in at least a `min_support` fraction of messages."""
    return estimates.find_frequent_words(
        Inputs(spark, data_dir).messages(), min_support
    )
