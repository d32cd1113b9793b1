"""Queries that run object detection and store and evaluate the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmart.detectors.tiles import make_colour_tile_loader
from feedmart.functions.paths import is_picture
from feedmart.jobs import enrich
from feedmart.operators import detection, detector_tuning
from feedmart.plans.inputs import RUN_TIME, Inputs


def pending_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered images that have no detections yet, ordered by message ID and path."""
    inputs = Inputs(spark, data_dir)
    return detection.pending_images(inputs.images(), inputs["raw_detections"]).orderBy(
        "message_id", "image_path"
    )


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour tile model's bounding boxes for all images in the lake, including unregistered ones."""
    inputs = Inputs(spark, data_dir)
    images = (
        inputs["image_files"]
        .filter(is_picture(col("file_path")))
        .select("file_path", "file_bytes")
    )
    return detection.detect_objects(
        images, make_colour_tile_loader(inputs["object_classes"])
    )


def enrich_pending_images(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run detection on pending images, append the results and return the raw detection table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse("raw_images", "raw_detections")
    enrich.enrich_images(
        inputs.lake(),
        warehouse,
        make_colour_tile_loader(inputs["object_classes"]),
        run_time,
    )
    return warehouse["raw_detections"].read()


def detection_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run detection on pending images and return the audit table.

    The table records whether each image was missing, corrupt, or processed with or without detections.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse("raw_images", "raw_detections")
    enrich.enrich_images(
        inputs.lake(),
        warehouse,
        make_colour_tile_loader(inputs["object_classes"]),
        run_time,
    )
    return warehouse[enrich.AUDIT_TABLE].read()


def store_detector_boxes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Filter, label and append an external detector's bounding boxes, then return the raw detection table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse("raw_detections")
    enrich.store_boxes(
        inputs["detector_boxes"], inputs["object_classes"], warehouse, run_time
    )
    return warehouse["raw_detections"].read()


def compare_detector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-class agreement between the external detector and the stored detections."""
    inputs = Inputs(spark, data_dir)
    return detector_tuning.compare_detector_runs(
        inputs["detector_boxes"], inputs["object_classes"], inputs["raw_detections"]
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bounding boxes and images retained per class at each confidence threshold."""
    inputs = Inputs(spark, data_dir)
    return detector_tuning.confidence_threshold_sweep(
        inputs["detector_boxes"], inputs["object_classes"]
    )
