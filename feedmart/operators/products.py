"""Product analytics over detected object classes: channel rankings, monthly trends, co-occurrence and views.

Window functions here run on aggregated counts, so each partition has at most one row per class or per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_set,
    count_distinct,
    desc,
    isnotnull,
    lag,
    row_number,
    sort_array,
    trunc,
    when,
)

from feedmart.functions.times import year_month
from feedmart.operators.joins import join_skewed
from feedmart.operators.marts import FINDING_KEY, message_join_key
from feedmart.operators.ranking import median_per_key, top_per_key
from feedmart.operators.reports import filter_with_channel, detection_count_order
from feedmart.session import materialize

CLASS_COLUMN = "detected_object_class"


def join_detections_to_messages(
    detections: DataFrame, messages: DataFrame
) -> DataFrame:
    """Join the latest detections to their keyed messages, excluding detections with a null class."""
    join_key = message_join_key(detections)
    return join_skewed(
        detections.filter(isnotnull(CLASS_COLUMN)).select(*join_key, *FINDING_KEY),
        messages,
        join_key,
    )


def _distinct_classes() -> Column:
    """Collect a group's distinct classes into a sorted array, bounded by the detector's label set, not row count."""
    return sort_array(collect_set(CLASS_COLUMN))


def top_products_per_channel(
    detections: DataFrame, messages: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each channel's most frequently detected classes, with their share of the channel's detections."""
    counts = (
        join_detections_to_messages(detections, filter_with_channel(messages))
        .groupBy("channel_username", CLASS_COLUMN)
        .agg(F.count("*").alias("detection_count"))
    )
    channel_window = Window.partitionBy("channel_username")
    return counts.select(
        "channel_username",
        CLASS_COLUMN,
        row_number()
        .over(channel_window.orderBy(*detection_count_order()))
        .alias("product_rank"),
        "detection_count",
        (col("detection_count") / F.sum("detection_count").over(channel_window)).alias(
            "share"
        ),
    ).filter(col("product_rank") <= limit)


def product_monthly_trend(detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each class's monthly detection count, share of the monthly total and month-over-month change."""
    counts = (
        join_detections_to_messages(detections, messages.filter("date_fk is not null"))
        .groupBy(CLASS_COLUMN, trunc("date_fk", "month").alias("month"))
        .agg(F.count("*").alias("detection_count"))
    )
    count = col("detection_count")
    window = Window.partitionBy(CLASS_COLUMN).orderBy("month")
    prev_month_count = when(
        lag("month").over(window) == add_months("month", -1), lag(count).over(window)
    )
    return counts.select(
        CLASS_COLUMN,
        year_month("month").alias("year_month"),
        count,
        (count / F.sum(count).over(Window.partitionBy("month"))).alias("share"),
        (count - prev_month_count.otherwise(0)).alias("count_change"),
    )


def product_pairs(detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of classes detected in the same image.

    Images are pre-aggregated by class set, so pairs are generated once per distinct set rather than per image.
    """
    image_classes = (
        join_detections_to_messages(detections, messages)
        .groupBy("image_path")
        .agg(_distinct_classes().alias("classes"))
    )
    class_sets = materialize(
        image_classes.groupBy("classes").agg(F.count("*").alias("images")), "class-sets"
    )
    exploded = class_sets.selectExpr("*", "posexplode(classes) as (place, class_a)")
    class_counts = exploded.groupBy("class_a").agg(F.sum("images").alias("images_a"))
    pair_counts = (
        exploded.selectExpr(
            "class_a",
            "images",
            "explode(slice(classes, place + 2, size(classes))) as class_b",
        )
        .groupBy("class_a", "class_b")
        .agg(F.sum("images").alias("images"))
    )
    total_images = class_sets.agg(F.sum("images")).scalar()
    lift = (
        col("images").cast("double")
        * total_images
        / (col("images_a").cast("double") * col("images_b"))
    )
    return (
        pair_counts.join(class_counts, "class_a")
        .join(class_counts.toDF("class_b", "images_b"), "class_b")
        .select(
            "class_a", "class_b", "images", "images_a", "images_b", lift.alias("lift")
        )
    )


def views_by_product(detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the message count, channel count, total views and exact median views per class."""
    class_messages = (
        join_detections_to_messages(detections, messages)
        .select(CLASS_COLUMN, "message_id", "channel_username", "message_views")
        .distinct()
    )
    counts = materialize(
        class_messages.groupBy(CLASS_COLUMN, "channel_username", "message_views").agg(
            F.count("*").alias("messages")
        ),
        "view-counts",
    )
    totals = counts.groupBy(CLASS_COLUMN).agg(
        F.sum("messages").alias("messages"),
        count_distinct("channel_username").alias("channels"),
        F.sum(col("messages") * col("message_views")).alias("total_views"),
    )
    return totals.join(
        median_per_key(
            counts, [CLASS_COLUMN], "message_views", "messages", "median_views"
        ),
        CLASS_COLUMN,
    )


def top_messages_per_channel(
    detections: DataFrame, messages: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each channel's most viewed messages, with their detected classes as a comma-separated string."""
    order_by = [desc("message_views"), desc("message_id")]
    top_messages = top_per_key(
        filter_with_channel(messages),
        ["channel_username"],
        order_by,
        limit,
        "view_rank",
    )
    join_key = message_join_key(detections)
    message_classes = detections.groupBy(*join_key).agg(
        array_join(_distinct_classes(), ",").alias("classes")
    )
    joined = top_messages.join(message_classes, join_key, "left").fillna("", "classes")
    return joined.select(
        "channel_username",
        "view_rank",
        "message_id",
        "message_views",
        "message_text",
        "classes",
    )
