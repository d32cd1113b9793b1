"""Channel activity metrics: trends, posting hours, image usage and freshness.

Messages are always aggregated before any window function, so a channel's window partition has at most one row per day
or per hour of the week, regardless of its message volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    lag,
    lead,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from feedmart.functions import times
from feedmart.operators.reports import filter_with_channel, filter_with_channel_and_date

# The channels' audience and the daily schedule are in East Africa Time, which has no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 3


def activity_rollup(messages: DataFrame) -> DataFrame:
    """Roll up activity by day, month, quarter and year, per channel and overall (reported as a null channel).

    Messages are pre-aggregated by channel, day and sender, so only those rows are expanded into the eight groupings.
    """
    daily_totals = (
        filter_with_channel_and_date(messages)
        .groupBy("channel_username", "date_fk", "sender_id")
        .agg(
            count("*").alias("messages"),
            F.sum("message_views").alias("views"),
            count_if("has_image_attachment").alias("photos"),
            F.sum("message_length").alias("characters"),
            count("message_length").alias("texts"),
        )
    )
    day = col("date_fk")
    periods = {
        "day": day.cast("string"),
        "month": times.year_month(day),
        "quarter": times.quarter_name(day),
        "year": date_format(day, "yyyy"),
    }
    return (
        daily_totals.withColumns(periods)
        .unpivot(daily_totals.columns, list(periods), "grain", "period")
        .withColumn("channel_username", explode(array("channel_username", lit(None))))
        .groupBy("grain", "period", "channel_username")
        .agg(
            F.sum("messages").alias("total_messages"),
            F.sum("views").alias("total_views"),
            F.sum("photos").alias("messages_with_images"),
            count_distinct("sender_id").alias("senders"),
            try_divide(F.sum("characters"), F.sum("texts")).alias("avg_message_length"),
        )
    )


def activity_daily_trend(messages: DataFrame) -> DataFrame:
    """Count each channel's messages for every day from its first to its last, with rolling 7-day and running totals."""
    date_window = Window.partitionBy("channel_username").orderBy("date_fk")
    active_days = (
        filter_with_channel_and_date(messages)
        .groupBy("channel_username", "date_fk")
        .agg(count("*").alias("messages"))
        .withColumn(
            "days",
            coalesce(datediff(lead("date_fk").over(date_window), "date_fk"), lit(1)),
        )
    )
    gap_filled = active_days.selectExpr(
        "*", "explode(sequence(0, days - 1)) as later"
    ).selectExpr(
        "channel_username",
        "date_add(date_fk, later) as date_fk",
        "if(later = 0, messages, 0) as messages",
    )
    total = F.sum("messages")
    return gap_filled.select(
        "*",
        total.over(date_window.rowsBetween(-6, 0)).alias("messages_7d"),
        zeroifnull(total.over(date_window.rowsBetween(-13, -7))).alias("previous_7d"),
        total.over(date_window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "running_messages"
        ),
    )


def posting_hours_profile(
    messages: DataFrame, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute each channel's message count and mean views by local weekday and hour."""
    local_time = timestamp_seconds(
        unix_seconds("message_timestamp") + utc_offset_hours * times.SECONDS_PER_HOUR
    )
    hourly = (
        filter_with_channel(messages)
        .filter("message_timestamp is not null")
        .groupBy(
            "channel_username",
            times.day_of_week(times.utc_date(local_time)).alias("day_of_week"),
            times.utc_hour(local_time).alias("hour_of_day"),
        )
        .agg(count("*").alias("messages"), avg("message_views").alias("avg_views"))
    )
    share = col("messages") / F.sum("messages").over(
        Window.partitionBy("channel_username")
    )
    return hourly.select(
        "channel_username",
        "day_of_week",
        "hour_of_day",
        "messages",
        share.alias("share"),
        "avg_views",
    )


def channel_visual_content(
    messages: DataFrame, images: DataFrame, raw_detections: DataFrame
) -> DataFrame:
    """Summarize each channel's photo usage, scored image count, and mean views with and without photos."""
    scored = (
        raw_detections.select("image_path").distinct().withColumn("scored", lit(True))
    )
    image_counts = (
        images.join(scored, "image_path", "left")
        .groupBy("message_id")
        .agg(count("*").alias("images"), count("scored").alias("scored_images"))
    )
    has_photo = col("has_image_attachment")
    views = col("message_views")
    return (
        filter_with_channel(messages)
        .join(image_counts, "message_id", "left")
        .groupBy("channel_username")
        .agg(
            count("*").alias("messages"),
            count_if(has_photo).alias("photo_messages"),
            (count_if(has_photo) / count("*")).alias("photo_share"),
            zeroifnull(F.sum("images")).alias("images"),
            zeroifnull(F.sum("scored_images")).alias("scored_images"),
            avg(when(has_photo, views)).alias("avg_views_photo"),
            avg(when(~has_photo, views)).alias("avg_views_other"),
        )
    )


def channel_freshness(
    channels: DataFrame, raw_messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Report each tracked channel's latest message time and longest posting gap, without reading payloads."""
    channel_names = channels.select("channel_name").distinct()
    active_days = (
        raw_messages.selectExpr("channel_username as channel_name", "message_timestamp")
        .dropna()
        .groupBy("channel_name", times.utc_date("message_timestamp").alias("day"))
        .agg(
            count("*").alias("messages"),
            F.max("message_timestamp").alias("last_message_at"),
        )
        .withColumn(
            "gap",
            datediff(
                "day",
                lag("day").over(Window.partitionBy("channel_name").orderBy("day")),
            ),
        )
    )
    activity = active_days.groupBy("channel_name").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("active_days"),
        F.max("last_message_at").alias("last_message_at"),
        datediff(
            times.utc_date(times.to_timestamp_column(run_time)), F.max("day")
        ).alias("days_silent"),
        F.max("gap").alias("longest_gap_days"),
    )
    return channel_names.join(activity, "channel_name", "left").fillna(
        0, ["messages", "active_days"]
    )
