"""Run object detection on images and convert the bounding boxes into detection records."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, isnan
from pyspark.sql.types import StructType

from feedmart.detectors.inference import RESULT_FIELDS, Detector, score_batches
from feedmart.functions.times import to_timestamp_column
from feedmart.operators.joins import join_skewed
from feedmart.operators.ranking import first_per_key
from feedmart.schemas import DETECTION_KEY
from feedmart.session import ensure_parallelism

# The default threshold keeps nearly every box, so that reports can choose a stricter one later.
MIN_CONFIDENCE = 0.01


def pending_images(images: DataFrame, raw_detections: DataFrame) -> DataFrame:
    """Return the distinct `message_id` and `image_path` of registered images that have no detections."""
    scored = raw_detections.select("image_path").distinct()
    return (
        images.join(scored, "image_path", "left_anti")
        .select("message_id", "image_path")
        .distinct()
    )


def score_images(
    images: DataFrame,
    load_model: Callable[[], Detector],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Replace `file_bytes` with a `status` (missing, failed, empty or detected) and the `boxes` above the threshold.

    Each task calls `load_model` once. A model error fails the job; a failed image does not affect the others.
    """
    schema = StructType(
        [*images.drop("file_bytes").schema, *StructType.fromDDL(RESULT_FIELDS)]
    )
    return images.mapInArrow(partial(score_batches, load_model, min_confidence), schema)


def detect_objects(
    images: DataFrame,
    load_model: Callable[[], Detector],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one labelled row per detected box, with the image's `file_path` and any passthrough columns."""
    scored = score_images(
        ensure_parallelism(images, "file_path"), load_model, min_confidence
    )
    return scored.select(*scored.drop("status", "boxes").columns, inline("boxes"))


def aggregate_boxes_by_class(scored: DataFrame) -> DataFrame:
    """Return one row per scored image and class, with the number of `boxes` and the first box's confidence.

    No shuffle is needed because each image's row already holds all its boxes in detector output order.
    """
    passthrough_columns = scored.drop("status", "boxes").columns
    return (
        scored.selectExpr(
            "*",
            "explode(array_distinct(boxes.detected_object_class)) as detected_object_class",
        )
        .withColumn(
            "boxes",
            expr(
                "filter(boxes, box -> box.detected_object_class = detected_object_class)"
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "detected_object_class",
            "bigint(size(boxes)) as boxes",
            "boxes[0].confidence_score as confidence_score",
        )
    )


def detection_audit(scored: DataFrame) -> DataFrame:
    """Return each scored image's status, box count and distinct class count."""
    return scored.selectExpr(
        "image_path",
        "message_id",
        "status",
        "bigint(size(boxes)) as boxes",
        "bigint(size(array_distinct(boxes.detected_object_class))) as classes",
    )


def is_confident(threshold: Column | float) -> Column:
    """Check that `confidence_score` is strictly above the threshold. Excludes NaN, which Spark orders highest."""
    return (col("confidence_score") > threshold) & ~isnan("confidence_score")


def filter_by_confidence(
    boxes: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    return boxes.filter(is_confident(min_confidence))


def label_detections(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add `detected_object_class`, the name of each box's `class_id`; null for an unknown class."""
    class_names = classes.selectExpr("class_id", "class_name as detected_object_class")
    return join_skewed(boxes, class_names, ["class_id"], "left")


def get_first_box_per_class(labelled: DataFrame) -> DataFrame:
    """Return the first box emitted for each image and known class, which is not necessarily the most confident."""
    return first_per_key(
        labelled.filter("detected_object_class is not null"),
        DETECTION_KEY,
        ["box_index"],
    )


def to_raw_detections(detections: DataFrame, run_time: datetime) -> DataFrame:
    """Project detections to the raw table schema, using the run time as `detection_timestamp`."""
    return detections.select(
        *DETECTION_KEY,
        "confidence_score",
        to_timestamp_column(run_time).alias("detection_timestamp"),
    )
