"""Queries that load the lake into copies of the raw tables, or audit a load as a dry run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.functions.times import DateRange
from feedmart.jobs import load
from feedmart.operators import loading
from feedmart.operators.marts import image_counts
from feedmart.operators.staging import extract_message_fields
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.schemas import CHANNEL_MESSAGE_KEY
from feedmart.session import ensure_parallelism

LAST_FULL_QUARTER = DateRange(date(2025, 10, 1), date(2025, 12, 31))


def load_raw_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new messages from the lake, quarantine invalid files and return the raw message table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse("raw_messages")
    load.load_messages(data["message_files"], warehouse, run_time)
    return warehouse["raw_messages"].read()


def load_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new lake images that have a valid path and a stored parent message, and return the raw image table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse("raw_messages", "raw_images")
    load.load_images(data["image_files"], warehouse)
    return warehouse["raw_images"].read()


def load_with_channel_key(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load messages and images using a composite key and return each message with its image count.

    Including the channel in the key prevents data loss when message IDs collide across channels.
    """
    data = Inputs(spark, data_dir)
    key = list(CHANNEL_MESSAGE_KEY)
    warehouse = data.warehouse("raw_messages", "raw_images")
    load.load_messages(data["message_files"], warehouse, run_time, key)
    load.load_images(data["image_files"], warehouse, key)
    joined_df = (
        warehouse["raw_messages"]
        .read()
        .join(image_counts(warehouse["raw_images"].read(), key), key, "left")
    )
    return joined_df.selectExpr(
        *key, "message_timestamp", "zeroifnull(num_images_attached) as images"
    )


def backfill_message_dates(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = LAST_FULL_QUARTER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the date folders in `dates` and return the inserted messages with their source file paths."""
    data = Inputs(spark, data_dir)
    inserted_df = load.backfill_messages(
        data.lake(), data.warehouse("raw_messages"), dates, run_time
    ).rows
    return inserted_df.select(
        "message_id", "channel_username", "message_timestamp", "file_path"
    )


def upsert_edited_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new and edited messages from the lake and return every message's text, views and merge action."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse("raw_messages")
    actions = load.upsert_messages(
        data["message_files"], warehouse, run_time
    ).rows.select("message_id", "action")
    merged_df = extract_message_fields(
        ensure_parallelism(warehouse["raw_messages"].read(), "message_id")
    )
    return merged_df.join(actions, "message_id", "left").selectExpr(
        "message_id",
        "coalesce(action, 'unchanged') as action",
        "channel_username",
        "message_text",
        "message_views",
    )


def message_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load status of each file in the message lake: inserted, or the reason it would be skipped."""
    data = Inputs(spark, data_dir)
    audit = loading.message_load_audit(data["message_files"], data["raw_messages"])
    return data.warehouse()["message_load_audit"].replace(audit).rows


def image_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image lake's file count and total size by load status."""
    data = Inputs(spark, data_dir)
    classified_df = loading.classify_image_files(
        data.lake().image_listing(), data["raw_messages"], data["raw_images"]
    )
    return (
        data.warehouse()["image_load_audit"]
        .replace(loading.image_load_audit(classified_df))
        .rows
    )
