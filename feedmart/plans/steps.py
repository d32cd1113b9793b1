"""Queries that run individual pipeline steps on a snapshot, for debugging unexpected results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.build import build_message_facts
from feedmart.operators import detection, feed, loading, marts, reports, staging
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.session import ensure_parallelism
from feedmart.sources.star import StoredMarts


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped posts from tracked channels, which are the ones written to the lake."""
    inputs = Inputs(spark, data_dir)
    posts = feed.select_channels(inputs["feed_posts"], inputs["tracked_channels"])
    return posts.select(
        "channel", "channel_id", "id", "posted_at", "scraped_at"
    ).distinct()


def rejected_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message files rejected during loading, with the rejection reason and file contents."""
    return loading.filter_rejected_files(
        loading.parse_message_files(Inputs(spark, data_dir)["message_files"])
    )


def parse_image_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid image path into a raw image row, whether or not its message has been loaded."""
    parsed = loading.parse_image_listing(Inputs(spark, data_dir).lake().image_listing())
    return parsed.filter("problem is null").select(*loading.RAW_IMAGE_COLUMNS)


def extract_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed payload fields of every raw message, including the empty messages that staging drops."""
    return staging.extract_message_fields(
        ensure_parallelism(Inputs(spark, data_dir)["raw_messages"], "message_id")
    )


def stage_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the registered images."""
    return Inputs(spark, data_dir).images()


def image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered images per message id, including ids with no matching message."""
    return marts.image_counts(Inputs(spark, data_dir).images())


def latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest detection per image and class, including those with no message, which the facts exclude."""
    return Inputs(spark, data_dir).latest_detections()


def label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external detector's boxes above the confidence threshold, with class names (null if unknown)."""
    inputs = Inputs(spark, data_dir)
    boxes = detection.filter_by_confidence(inputs["detector_boxes"]).distinct()
    return detection.label_detections(boxes, inputs["object_classes"]).select(
        *boxes.columns, "detected_object_class"
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per object class, before the top products report applies its limit."""
    return reports.class_counts(Inputs(spark, data_dir).detection_facts())


def star_join(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the message facts that match both dimensions. Activity reports count only these rows."""
    warehouse = Inputs(spark, data_dir).warehouse("raw_messages", "raw_images")
    build_message_facts(warehouse, run_time)
    joined = reports.filter_with_channel_and_date(StoredMarts(warehouse).messages())
    return joined.select(
        "message_id",
        "channel_username",
        "date_fk",
        "message_views",
        "num_images_attached",
    )
