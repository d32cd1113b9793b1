"""Streaming object detection on incoming images."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmart.detectors.inference import Detector
from feedmart.functions.paths import IMAGE_FOLDER, image_path, is_picture
from feedmart.operators.detection import (
    MIN_CONFIDENCE,
    aggregate_boxes_by_class,
    score_images,
)
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import append_batches

SCORED_IMAGES_TABLE = "scored_pictures"


def score_image_stream(
    image_files: DataFrame,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    min_confidence: float = MIN_CONFIDENCE,
    image_prefix: str = IMAGE_FOLDER,
) -> DataFrame:
    """Score each incoming image once and return all detections so far, with one row per image and class.

    The output table records every image with its status and bounding boxes, including unreadable images.
    """
    path = col("file_path")
    images = image_files.filter(is_picture(path)).select(
        image_path(path, image_prefix).alias("image_path"), "file_bytes"
    )
    scored = append_batches(
        images,
        warehouse,
        SCORED_IMAGES_TABLE,
        lambda batch: score_images(batch, load_model, min_confidence),
    )
    return aggregate_boxes_by_class(scored)


def get_unreadable_images(warehouse: Warehouse) -> DataFrame:
    """Return the paths of the images that the model failed to read."""
    return (
        warehouse[SCORED_IMAGES_TABLE]
        .read()
        .filter("status = 'failed'")
        .select("image_path")
    )
