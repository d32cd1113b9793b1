"""Add object detections to the warehouse from model inference or externally generated bounding boxes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from feedmart.detectors.inference import Detector
from feedmart.jobs.load import append_new_rows
from feedmart.jobs.outcome import Outcome, finish_job, count_by_value
from feedmart.operators import detection
from feedmart.operators.detection import MIN_CONFIDENCE
from feedmart.operators.joins import filter_new_rows
from feedmart.operators.staging import stage_images
from feedmart.schemas import DETECTION_KEY
from feedmart.session import run_concurrently, scratch_copy
from feedmart.sources.lake import Lake
from feedmart.sources.warehouse import Warehouse

AUDIT_TABLE = "detection_audit"
UNKNOWN_BOXES_TABLE = "unknown_class_boxes"
_BOX_KEY = ("message_id", "image_path", "box_index", "class_id")
_STATUSES = ("detected", "empty", "failed", "missing")


def enrich_images(
    lake: Lake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    run_time: datetime,
    min_confidence: float = MIN_CONFIDENCE,
    skip_empty: bool = False,
) -> Outcome:
    """Score registered images that have no detections yet, and append the first box per image and class.

    Each image's status is upserted into the audit table, and the result's `rows` holds this run's audit records.
    Images with no detections stay pending so a better model can rescore them; `skip_empty` skips those audited as empty.
    """
    detections = warehouse["raw_detections"]
    audit = warehouse[AUDIT_TABLE]
    observation = Observation()
    pending = detection.pending_images(
        stage_images(warehouse["raw_images"].read()), detections.read()
    )
    if skip_empty and audit.exists():
        pending = filter_new_rows(
            pending, audit.read().filter("status = 'empty'"), ["image_path"]
        )
    with scratch_copy(pending, "pending-images") as images_to_score:
        scored = detection.score_images(
            lake.attach_image_bytes(images_to_score), load_model, min_confidence
        )
        # Inference is the most expensive step, so materialize its output to avoid recomputation after executor loss.
        with scratch_copy(
            scored.observe(observation, *count_by_value("status", _STATUSES)),
            "scored-images",
        ) as results:
            # Write the audit first: an image is never reprocessed once its detections are stored.
            audited = audit.upsert(detection.detection_audit(results), ["image_path"])
            appended = detections.append(
                detection.to_raw_detections(
                    detection.aggregate_boxes_by_class(results), run_time
                )
            )
    return finish_job(
        "enrich_images", audited.rows, inserted=appended.row_count, **observation.get
    )


def store_boxes(
    boxes: DataFrame,
    classes: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    min_confidence: float = MIN_CONFIDENCE,
) -> Outcome:
    """Filter external boxes by confidence and append the first per image and class, skipping existing detections.

    Boxes that pass the filter but have an unknown class are quarantined. The result's `rows` holds the new detections.
    """
    labelled = detection.label_detections(
        detection.filter_by_confidence(boxes, min_confidence), classes
    )
    detections = detection.to_raw_detections(
        detection.get_first_box_per_class(labelled), run_time
    )
    unknown_class_boxes = (
        labelled.filter("detected_object_class is null")
        .select(boxes.columns)
        .distinct()
    )
    appended, quarantined = run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(warehouse["raw_detections"], detections, DETECTION_KEY),
        lambda: append_new_rows(
            warehouse[UNKNOWN_BOXES_TABLE], unknown_class_boxes, _BOX_KEY
        ),
    )
    return finish_job(
        "store_boxes",
        appended.rows,
        inserted=appended.row_count,
        unknown_class=quarantined.row_count,
    )
