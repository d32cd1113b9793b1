"""Queries that stage the raw tables, then build and publish the marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.functions.times import DateRange
from feedmart.jobs import build, deliver, enrich, load, merge
from feedmart.operators import marts, staging
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.schemas import CHANNEL_MESSAGE_KEY, RAW_TABLES
from feedmart.session import new_scratch_path
from feedmart.sources.star import StoredMarts
from feedmart.sources.warehouse import Warehouse


def stage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed payload fields of every message that has text or media."""
    return staging.stage_messages(Inputs(spark, data_dir)["raw_messages"])


def stage_messages_reader_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage messages using only the `message` and `media_path` keys, to compare with a warehouse that does the same."""
    return staging.stage_messages(
        Inputs(spark, data_dir)["raw_messages"], ["message"], ["media_path"]
    )


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the channel dimension."""
    return _materialize_mart(
        "dim_channels", marts.dim_channels(Inputs(spark, data_dir).messages())
    )


def dim_dates(
    spark: SparkSession, data_dir: str, calendar: DateRange = marts.CALENDAR
) -> DataFrame:
    """Materialize the date dimension, extending its range to cover every staged message."""
    extended_calendar = marts.extend_calendar(
        Inputs(spark, data_dir).messages(), calendar
    )
    return _materialize_mart("dim_dates", marts.dim_dates(spark, extended_calendar))


def fct_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Materialize the message facts, with channel key, date key and image count."""
    return _materialize_mart(
        "fct_messages", Inputs(spark, data_dir).message_facts(run_time)
    )


def fct_image_detections(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Materialize the detection facts: the latest detection per image and class, with its message's keys."""
    return _materialize_mart(
        "fct_image_detections", Inputs(spark, data_dir).detection_facts(run_time)
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the staging views and all four marts, and return control totals per channel and month."""
    return marts.control_totals(
        StoredMarts(Inputs(spark, data_dir).built_warehouse(run_time)).read_all()
    )


def build_star_with_channel_key(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return control totals for marts keyed by channel and message id, so cross-channel id collisions drop no rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*RAW_TABLES)
    load.load_messages(
        inputs["message_files"], warehouse, run_time, CHANNEL_MESSAGE_KEY
    )
    load.load_images(inputs["image_files"], warehouse, CHANNEL_MESSAGE_KEY)
    build.build_star_schema(
        warehouse, run_time, build.StarSettings(CHANNEL_MESSAGE_KEY)
    )
    return marts.control_totals(StoredMarts(warehouse).read_all())


def update_facts_incrementally(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the lake's new messages and late-arriving images into the message facts, and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse("raw_messages", "raw_images")
    build.build_message_facts(warehouse, run_time)
    load.load_messages(inputs["message_files"], warehouse, run_time)
    load.load_images(inputs["image_files"], warehouse)
    changes = merge.merge_message_facts(warehouse, run_time).rows
    return changes.select(
        "message_id",
        "change_type",
        "channel_fk",
        "date_fk",
        "images_before",
        "num_images_attached",
    )


def merge_edits_into_facts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally upsert the lake's new and edited messages, and return all message facts with text and views."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse("raw_messages", "raw_images")
    build.build_message_facts(warehouse, run_time)
    load.upsert_messages(inputs["message_files"], warehouse, run_time)
    merge.merge_message_facts(warehouse, run_time)
    facts = StoredMarts(warehouse).read("fct_messages")
    return facts.select(
        "message_id",
        "channel_fk",
        "date_fk",
        "message_text",
        "message_views",
        "num_images_attached",
    )


def merge_detections_into_facts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Store an external detector's boxes, merge them incrementally, and return the detection facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.built_warehouse(run_time)
    enrich.store_boxes(
        inputs["detector_boxes"], inputs["object_classes"], warehouse, run_time
    )
    merge.update_star_schema(warehouse, run_time)
    return StoredMarts(warehouse).detections()


def conform_mart_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as their declared record types, and count the records by missing required fields."""
    warehouse = Inputs(spark, data_dir).built_warehouse()
    return deliver.export_records(StoredMarts(warehouse).read_all(), warehouse).rows


def publish_marts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the marts to a directory or database, then read them back and join them into one row per message."""
    warehouse = Inputs(spark, data_dir).built_warehouse()
    serving_store = deliver.publish_marts(
        warehouse, location or new_scratch_path(spark, "serving")
    )
    return marts.message_overview(
        {name: serving_store.read(name) for name in marts.MARTS}
    ).select(
        "message_id",
        "channel_username",
        "date_id",
        "message_text",
        "full_message_timestamp",
        "num_images_attached",
        "detections",
    )


def _materialize_mart(name: str, df: DataFrame) -> DataFrame:
    stored_marts = StoredMarts(Warehouse.scratch(df.sparkSession))
    stored_marts.write(name, df)
    return stored_marts.read(name)
