"""Evaluate a detector's boxes against stored detections and across confidence thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from feedmart.operators.detection import (
    MIN_CONFIDENCE,
    filter_by_confidence,
    is_confident,
    label_detections,
)
from feedmart.operators.products import CLASS_COLUMN

THRESHOLD_PERCENTS = (1, 10, 25, 50, 75, 90)


def compare_detector_runs(
    boxes: DataFrame,
    classes: DataFrame,
    raw_detections: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Count the images in which each class was detected by both runs or by only one, among images present in both.

    Each side is aggregated to a set of class names per image, whose size is bounded by the detector's class count.
    """
    path = col("image_path")
    label = col(CLASS_COLUMN)
    boxes_by_image = label_detections(boxes, classes).groupBy(path)
    new = boxes_by_image.agg(
        collect_set(when(is_confident(min_confidence), label)).alias("new")
    )
    stored = raw_detections.groupBy(path).agg(collect_set(label).alias("stored"))
    detections = new.join(stored, "image_path").withColumn(
        CLASS_COLUMN, explode(array_union("new", "stored"))
    )
    in_new = array_contains("new", label)
    in_stored = array_contains("stored", label)
    return detections.groupBy(label).agg(
        count_if(in_new & in_stored).alias("in_both"),
        count_if(~in_new).alias("only_stored"),
        count_if(~in_stored).alias("only_new"),
        (count_if(in_new & in_stored) / count("*")).alias("agreement"),
    )


def confidence_threshold_sweep(
    boxes: DataFrame,
    classes: DataFrame,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the boxes and images retained for every class and threshold, and compute their mean confidence."""
    threshold = explode(lit(sorted(set(threshold_percents)))).alias("threshold_percent")
    metrics = (
        filter_by_confidence(boxes, min(threshold_percents) / 100)
        .distinct()
        .select("*", threshold)
        .filter(is_confident(col("threshold_percent") / 100))
        .groupBy("class_id", "threshold_percent")
        .agg(
            count("*").alias("boxes"),
            count_distinct("image_path").alias("images"),
            avg("confidence_score").alias("mean_confidence"),
        )
    )
    grid = classes.select("class_id", threshold, "class_name")
    return grid.join(metrics, ["class_id", "threshold_percent"], "left").fillna(
        0, ["boxes", "images"]
    )
