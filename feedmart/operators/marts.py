"""The star schema: channel and date dimensions, message facts and detection facts.

Both foreign keys are derived from the message itself, so building the facts needs no dimension lookups.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    date_format,
    date_from_unix_date,
    dayofmonth,
    isnull,
    lit,
    month,
    quarter,
    rpad,
    split,
    struct,
    try_element_at,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from feedmart.functions import times
from feedmart.functions.keys import channel_key
from feedmart.functions.times import DateRange
from feedmart.operators.blocks import BlockPartitioning, join_in_blocks
from feedmart.operators.joins import join_skewed
from feedmart.operators.ranking import first_per_key
from feedmart.schemas import MESSAGE_KEY

# Default range of the date dimension, unless extended.
CALENDAR = DateRange(date(2021, 10, 1), date(2025, 12, 31))
FACTS = ("fct_messages", "fct_image_detections")
MARTS = ("dim_channels", "dim_dates", *FACTS)
FINDING_KEY = ("image_path", "detected_object_class")
# Full month and day names are padded to the length of the longest.
_PADDED_NAME_LENGTH = 9
_DAYS_PER_TASK = 100_000


def dim_channels(messages: DataFrame) -> DataFrame:
    """Build the channel dimension with one row per distinct channel name, using exact comparison."""
    names = messages.select("channel_username").dropna().distinct()
    return names.select(
        channel_key(col("channel_username")).alias("channel_sk"), "channel_username"
    )


def dim_dates(spark: SparkSession, calendar: DateRange = CALENDAR) -> DataFrame:
    """Build the daily date dimension. Sunday is weekday 0, weeks are ISO weeks, and full names are space-padded."""
    day = col("date_pk")
    num_partitions = 1 + (calendar.last - calendar.first) // _DAYS_PER_TASK
    epoch_days = spark.range(
        calendar.first, calendar.last + 1, numPartitions=num_partitions
    )
    days = epoch_days.select(
        date_from_unix_date(col("id").cast("int")).alias("date_pk")
    )
    return days.select(
        day,
        (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_id"),
        day.alias("full_date"),
        year(day).alias("year"),
        month(day).alias("month"),
        date_format(day, "MMM").alias("month_name_short"),
        rpad(date_format(day, "MMMM"), _PADDED_NAME_LENGTH, " ").alias(
            "month_name_full"
        ),
        dayofmonth(day).alias("day_of_month"),
        times.day_of_week(day).alias("day_of_week"),
        date_format(day, "EEE").alias("day_name_short"),
        rpad(date_format(day, "EEEE"), _PADDED_NAME_LENGTH, " ").alias("day_name_full"),
        weekofyear(day).alias("week_of_year"),
        quarter(day).alias("quarter"),
        times.quarter_name(day).alias("quarter_name"),
        times.day_of_week(day).isin(0, 6).alias("is_weekend"),
        times.year_month(day).alias("year_month"),
    )


def extend_calendar(messages: DataFrame, calendar: DateRange = CALENDAR) -> DateRange:
    """Extend the calendar to cover all message dates. Only out-of-range messages need to be staged for this."""
    out_of_range = messages.filter(~calendar.holds_instant(col("message_timestamp")))
    return calendar.covering_all(out_of_range, times.utc_date("message_timestamp"))


def with_keys(messages: DataFrame, calendar: DateRange | None = CALENDAR) -> DataFrame:
    """Add `channel_fk` and `date_fk` to staged messages. `date_fk` is null for dates outside `calendar`, if given."""
    day = times.utc_date("message_timestamp")
    return messages.withColumns(
        {
            "channel_fk": channel_key(col("channel_username")),
            "date_fk": when(calendar.holds(day), day) if calendar else day,
        }
    )


def image_counts(images: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    return images.groupBy(*key).agg(count("*").alias("num_images_attached"))


def fct_messages(
    messages: DataFrame,
    images: DataFrame,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
    partitioning: BlockPartitioning | None = None,
) -> DataFrame:
    """Build one fact row per keyed message. Images are pre-aggregated, so each join side has one row per message.

    If the messages' `partitioning` is given, the join also partitions the facts into those blocks.
    """
    counts = image_counts(images, key)
    joined = (
        join_in_blocks(messages, counts, key, partitioning)
        if partitioning
        else messages.join(counts, list(key), "left")
    )
    return joined.select(
        "message_id",
        "channel_fk",
        "date_fk",
        "sender_id",
        "message_text",
        "message_views",
        "attached_media_type",
        "attached_media_path",
        "message_length",
        "has_media_attachment",
        "has_image_attachment",
        col("message_timestamp").alias("full_message_timestamp"),
        zeroifnull("num_images_attached").alias("num_images_attached"),
        times.to_timestamp_column(run_time).alias("loaded_at"),
    )


def fact_key(key: Sequence[str]) -> list[str]:
    """Map message key column names to their fact table equivalents."""
    return ["channel_fk" if name == "channel_username" else name for name in key]


def to_fact_keys(keys: DataFrame) -> DataFrame:
    """Convert a DataFrame of message keys to fact table keys."""
    columns = (
        channel_key(col(name)) if name == "channel_username" else name
        for name in keys.columns
    )
    return keys.select(*columns).toDF(*fact_key(keys.columns))


def fact_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return new facts with `images_before` and a `change_type`: inserted, updated or deleted (absent from `after`).

    The `keep` columns are carried over from `before`.
    """
    change_type = (
        when(isnull("images_before"), "inserted")
        .when(isnull("loaded_at"), "deleted")
        .otherwise("updated")
    )
    previous_facts = before.selectExpr(
        *key, *keep, "num_images_attached as images_before"
    )
    return after.join(previous_facts, list(key), "full").withColumn(
        "change_type", change_type
    )


def detection_recency() -> Column:
    """Return a sort key that is greatest for the latest (or null) timestamp, then highest confidence and lowest id."""
    timestamp = col("detection_timestamp")
    return struct(
        timestamp.isNull(), timestamp, "confidence_score", bitwise_not("message_id")
    )


def latest_detections(raw_detections: DataFrame) -> DataFrame:
    """Return the latest detection per image and class, regardless of confidence."""
    return first_per_key(raw_detections, FINDING_KEY, [detection_recency().desc()])


def message_join_key(detections: DataFrame) -> list[str]:
    """Return the join key from detections to messages: `message_id`, plus `channel_fk` if present."""
    return [name for name in ("channel_fk", "message_id") if name in detections.columns]


def with_image_channel(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Add the image's `channel_fk` to each detection, for warehouses whose message key includes the channel.

    For an image missing from `images`, the channel falls back to its parent directory name.
    """
    channels = images.select(
        "image_path", channel_key(col("channel_username")).alias("channel_fk")
    )
    fallback_fk = channel_key(try_element_at(split("image_path", "/"), lit(-2)))
    return detections.join(channels, "image_path", "left").withColumn(
        "channel_fk", coalesce("channel_fk", fallback_fk)
    )


def attach_message_keys(
    detections: DataFrame, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert detections to facts by adding their message's keys, dropping those with no matching message fact."""
    keys = messages.select("message_id", "channel_fk", "date_fk")
    return join_skewed(detections, keys, message_join_key(detections)).select(
        *keys.columns,
        *FINDING_KEY,
        "confidence_score",
        "detection_timestamp",
        times.to_timestamp_column(run_time).alias("loaded_at"),
    )


def fct_image_detections(
    raw_detections: DataFrame, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Build detection facts. Deduplication precedes the join, so an orphaned latest row also excludes older ones."""
    return attach_message_keys(latest_detections(raw_detections), messages, run_time)


def star_join(message_facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Join stored facts to the channel dimension, producing the keyed message schema that all reports expect.

    When a report filters on channel name, Spark optimizes this to an inner join with only the matching channels.
    """
    channel_lookup = channels.withColumnRenamed("channel_sk", "channel_fk")
    joined = join_skewed(message_facts, channel_lookup, ["channel_fk"], "left")
    return joined.withColumnRenamed("full_message_timestamp", "message_timestamp")


def message_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the four marts to one row per message fact, with channel name, date columns and detection count."""
    join_key = ["message_id", "channel_fk"]
    counts = (
        tables["fct_image_detections"]
        .groupBy(*join_key)
        .agg(count("*").alias("detections"))
    )
    return (
        tables["fct_messages"]
        .join(counts, join_key, "left")
        .fillna(0, "detections")
        .join(
            tables["dim_dates"].withColumnRenamed("date_pk", "date_fk"),
            "date_fk",
            "left",
        )
        .join(
            tables["dim_channels"].withColumnRenamed("channel_sk", "channel_fk"),
            "channel_fk",
            "left",
        )
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate messages, views, images and detections by channel and month, for reconciling mart builds."""
    return (
        message_overview(tables)
        .groupBy("channel_username", "year_month")
        .agg(
            count("*").alias("messages"),
            F.sum("message_views").alias("total_views"),
            F.sum("num_images_attached").alias("images"),
            F.sum("detections").alias("detections"),
        )
    )
