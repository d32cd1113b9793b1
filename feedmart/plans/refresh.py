"""Queries that run the pipeline end to end."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit

from feedmart.detectors.tiles import make_colour_tile_loader
from feedmart.jobs import refresh
from feedmart.operators.marts import MARTS, message_overview
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.schemas import RAW_TABLES
from feedmart.sources.lake import FolderLake
from feedmart.sources.star import StoredMarts
from feedmart.sources.warehouse import Warehouse


def refresh_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the lake, detect objects, rebuild the marts, and return message facts with image and detection counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(*RAW_TABLES)
    refresh.refresh_warehouse(
        inputs.lake(),
        warehouse,
        make_colour_tile_loader(inputs["object_classes"]),
        run_time,
    )
    overview = message_overview(StoredMarts(warehouse).read_all())
    measures = ("message_length", "message_views", "num_images_attached", "detections")
    return overview.select("message_id", "channel_username", "date_fk", *measures)


def daily_run_from_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on an empty lake and warehouse, and aggregate the resulting facts by channel and day."""
    inputs = Inputs(spark, data_dir)
    lake = FolderLake.scratch(spark)
    warehouse = inputs.warehouse()
    model_loader = make_colour_tile_loader(inputs["object_classes"])
    refresh.run_daily_pipeline(
        inputs["feed_posts"],
        inputs["tracked_channels"],
        lake,
        warehouse,
        model_loader,
        run_time,
    )
    return (
        message_overview(StoredMarts(warehouse).read_all())
        .groupBy("channel_username", "date_fk")
        .agg(
            count("*").alias("total_messages"),
            count_if("has_image_attachment").alias("messages_with_images"),
            avg("message_length").alias("avg_message_length"),
            F.sum("num_images_attached").alias("images"),
            F.sum("detections").alias("detections"),
        )
    )


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "load_images",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by interrupting a refresh after `stop_after` and rerunning it. Return row counts per table."""
    inputs = Inputs(spark, data_dir)
    root = inputs.warehouse(*RAW_TABLES).root
    model_loader = make_colour_tile_loader(inputs["object_classes"])
    for stage_result in refresh.iter_refresh_stages(
        inputs.lake(), Warehouse(spark, root), model_loader, run_time
    ):
        if stage_result.job == stop_after:
            break
    warehouse = Warehouse(spark, root)
    refresh.refresh_warehouse(inputs.lake(), warehouse, model_loader, run_time)

    def count_rows(name: str) -> DataFrame:
        initial_count = (
            inputs[name].agg(count("*")).scalar() if name in RAW_TABLES else lit(None)
        )
        return (
            warehouse[name]
            .read()
            .agg(lit(name), count("*"))
            .withColumn("given", initial_count)
        )

    counts = reduce(DataFrame.union, map(count_rows, (*RAW_TABLES, *MARTS))).toDF(
        "table_name", "row_count", "given"
    )
    return counts.selectExpr(
        "table_name", "row_count", "row_count - given as rows_added"
    )
