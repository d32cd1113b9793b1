"""Queries that repair or reorganise copies of a snapshot's lake and warehouse."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmart.detectors.tiles import make_colour_tile_loader
from feedmart.functions import paths
from feedmart.jobs import maintain
from feedmart.jobs.catch_up import catch_up
from feedmart.jobs.outcome import count_by_value
from feedmart.operators import feed
from feedmart.operators.joins import join_skewed
from feedmart.operators.marts import FACTS, image_counts
from feedmart.operators.staging import extract_message_fields
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.schemas import RAW_TABLES
from feedmart.session import new_scratch_path
from feedmart.sources.lake import FolderLake
from feedmart.sources.warehouse import Warehouse


def catch_up_missed_runs(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Replay missed feed runs and return each inserted message with its run time, image count and detection count."""
    data = Inputs(spark, data_dir)
    posts = data["feed_posts"]
    channels = data["tracked_channels"]
    warehouse = data.warehouse(*RAW_TABLES)
    base_version = warehouse["raw_messages"].version().number
    catch_up(
        posts,
        channels,
        FolderLake.scratch(spark),
        warehouse,
        make_colour_tile_loader(data["object_classes"]),
        limit,
    )

    landed_posts = feed.select_channels(feed.limit_per_run(posts, limit), channels)
    first_runs = landed_posts.groupBy(col("id").alias("message_id")).agg(
        F.min("scraped_at").alias("run_at")
    )
    detection_stats = warehouse["raw_detections"].read().groupBy("message_id")
    detection_stats = detection_stats.agg(
        count("*").alias("detections"),
        F.max("detection_timestamp").alias("last_detected_at"),
    )
    return (
        extract_message_fields(warehouse["raw_messages"].read(after=base_version))
        .join(first_runs, "message_id")
        .join(image_counts(warehouse["raw_images"].read()), "message_id", "left")
        .join(detection_stats, "message_id", "left")
        .selectExpr(
            "message_id",
            "channel_username",
            "message_timestamp",
            "run_at",
            "message_text",
            "zeroifnull(num_images_attached) as images",
            "zeroifnull(detections) as detections",
            "last_detected_at",
        )
    )


def purge_untracked_channels(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Purge untracked channels from the lake and warehouse, and count rows by table and channel before and after."""
    data = Inputs(spark, data_dir)
    lake = data.warehouse(*maintain.FILE_TABLES)
    warehouse = data.built_warehouse(run_time)
    channel_lookup = data["raw_messages"].select("message_id", "channel_username")

    def snapshot_row_channels(phase: str) -> DataFrame:
        by_folder = _union_tables(
            lake, maintain.FILE_TABLES, paths.channel_folder(col("file_path"))
        )
        by_column = _union_tables(
            warehouse, ("raw_messages", "raw_images"), "channel_username"
        )
        child_rows = _union_tables(warehouse, ("raw_detections", *FACTS), "message_id")
        by_message = join_skewed(child_rows, channel_lookup, ["message_id"], "left")
        all_rows = by_column.union(by_folder).union(by_message.drop("message_id"))
        return all_rows.toDF("table_name", "channel").withColumn("moment", lit(phase))

    before_df = snapshot_row_channels("rows_before")
    maintain.purge_untracked_channels(
        lake, warehouse, data["tracked_channels"], run_time
    )
    combined_df = before_df.union(snapshot_row_channels("rows_after"))
    return combined_df.groupBy("table_name", "channel").agg(
        *count_by_value("moment", ("rows_before", "rows_after"))
    )


def _union_tables(
    warehouse: Warehouse, table_names: Sequence[str], column: Column | str
) -> DataFrame:
    """Union the given tables, selecting the table name and `column` from each."""
    tables = (
        warehouse[name].read().select(lit(name).alias("table_name"), column)
        for name in table_names
    )
    return reduce(DataFrame.union, tables)


def relocate_image_lake(
    spark: SparkSession,
    data_dir: str,
    new_folder: str = "media/channel photos",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Move images to `new_folder`, run detection there and return each image with its old path and detection counts."""
    data = Inputs(spark, data_dir)
    lake = FolderLake(spark, new_scratch_path(spark, "lake"), images_at=new_folder)
    warehouse = data.warehouse("raw_images", "raw_detections")
    model_loader = make_colour_tile_loader(data["object_classes"])
    detections = warehouse["raw_detections"]
    path = col("image_path")
    maintain.relocate_images(
        data["image_files"], paths.IMAGE_FOLDER, lake, warehouse, model_loader, run_time
    )

    new_path = paths.replace_path_prefix(path, paths.IMAGE_FOLDER, new_folder)
    rewrite_version = detections.version().last_removal
    lake_paths = lake.image_listing().select(
        paths.image_path(col("file_path"), new_folder).alias("held")
    )
    return (
        warehouse["raw_images"]
        .read()
        .join(
            data["raw_images"].select(
                new_path.alias("image_path"), path.alias("old_path")
            ),
            "image_path",
        )
        .join(
            detections.read().groupBy(path).agg(count("*").alias("detections")),
            "image_path",
            "left",
        )
        .join(
            detections.read(after=rewrite_version)
            .groupBy(path)
            .agg(count("*").alias("added")),
            "image_path",
            "left",
        )
        .join(lake_paths, paths.strip_leading_slashes(path) == col("held"), "left")
        .selectExpr(
            "image_path",
            "message_id",
            "old_path",
            "held is not null as file_found",
            "zeroifnull(detections) as detections",
            "zeroifnull(added) as detections_added",
        )
    )
