"""The top products, channel activity and message search reports.

Input messages must have dimension keys, either from `marts.with_keys` or from stored marts via `marts.star_join`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lower,
)

from feedmart.functions import patterns


@dataclass(frozen=True)
class RowLimit:
    """The default and maximum row limits for a report."""

    default: int
    maximum: int

    def checked(self, limit: int) -> int:
        if not 1 <= limit <= self.maximum:
            raise ValueError(f"the limit must be from 1 to {self.maximum}, got {limit}")
        return limit


PRODUCT_LIMIT = RowLimit(default=10, maximum=100)
SEARCH_LIMIT = RowLimit(default=100, maximum=500)
MIN_QUERY_LENGTH = 2
SEARCH_COLUMNS = (
    "message_id",
    "channel_username",
    "message_text",
    "message_views",
    "message_timestamp as full_message_timestamp",
)


def filter_with_channel(messages: DataFrame) -> DataFrame:
    """Drop messages with a null channel, which are excluded from reports."""
    return messages.filter("channel_username is not null")


def filter_with_channel_and_date(messages: DataFrame) -> DataFrame:
    """Keep messages with a matching row in both the channel and date dimensions."""
    return filter_with_channel(messages).filter("date_fk is not null")


def filter_by_channel(df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose entire channel name matches the pattern, ignoring case."""
    return df.filter(patterns.matches(lower("channel_username"), pattern.lower()))


def filter_by_text(messages: DataFrame, query: str, literal: bool = False) -> DataFrame:
    """Keep messages whose text contains the query, ignoring case. Set `literal` to escape wildcards in the query."""
    pattern = patterns.escape(query) if literal else query
    patterns.validate_pattern(pattern)
    return messages.filter(
        patterns.matches(lower("message_text"), f"%{pattern.lower()}%")
    )


def class_counts(detections: DataFrame) -> DataFrame:
    """Count detection facts per class, which equals the number of images containing that class."""
    classified = detections.filter("detected_object_class is not null")
    return classified.groupBy("detected_object_class").agg(
        count("*").alias("detection_count")
    )


def detection_count_order() -> list[Column]:
    return [desc("detection_count"), asc("detected_object_class")]


def message_recency_order() -> list[Column]:
    return [desc_nulls_first("message_timestamp"), desc("message_id")]


def daily_activity(messages: DataFrame) -> DataFrame:
    """Aggregate messages, views, photos and mean text length per channel and day. Also supports streaming input."""
    return (
        filter_with_channel_and_date(messages)
        .groupBy("channel_username", "date_fk")
        .agg(
            count("*").alias("total_messages"),
            F.sum("message_views").alias("total_views"),
            count_if("has_image_attachment").alias("messages_with_images"),
            avg("message_length").alias("avg_message_length"),
        )
    )


def top_products(
    detections: DataFrame, limit: int = PRODUCT_LIMIT.default
) -> DataFrame:
    """Return the object classes that appear in the most images."""
    return (
        class_counts(detections)
        .orderBy(detection_count_order())
        .limit(PRODUCT_LIMIT.checked(limit))
    )


def channel_activity(messages: DataFrame, pattern: str) -> DataFrame:
    """Return daily activity for channels whose name matches the pattern, ordered by date."""
    return daily_activity(filter_by_channel(messages, pattern)).orderBy(
        "date_fk", "channel_username"
    )


def search_messages(
    messages: DataFrame,
    query: str,
    limit: int = SEARCH_LIMIT.default,
    literal: bool = False,
) -> DataFrame:
    """Return the most recent messages whose text contains the query."""
    if len(query) < MIN_QUERY_LENGTH:
        raise ValueError(
            f"a query needs at least {MIN_QUERY_LENGTH} characters, got {query!r}"
        )
    matches = filter_by_text(filter_with_channel(messages), query, literal)
    return (
        matches.orderBy(message_recency_order())
        .limit(SEARCH_LIMIT.checked(limit))
        .selectExpr(*SEARCH_COLUMNS)
    )
