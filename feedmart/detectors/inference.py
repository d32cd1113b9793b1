"""The detector interface and per-task inference over Arrow batches of images."""

import logging
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol

import pyarrow as pa

from feedmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

RESULT_FIELDS = (
    "status string, "
    "boxes array<struct<box_index int, class_id bigint, detected_object_class string, confidence_score double>>"
)
_BOX_TYPE = pa.struct(
    {
        "box_index": pa.int32(),
        "class_id": pa.int64(),
        "detected_object_class": pa.string(),
        "confidence_score": pa.float64(),
    }
)


class Box(NamedTuple):
    """An object detected in an image. Coordinates are omitted because the warehouse does not use them."""

    box_index: int
    class_id: int
    class_name: str
    confidence: float


class Detector(Protocol):
    """An object detection model. Jobs take a loader function so that the model is instantiated on the executors."""

    def detect(self, images: Sequence[bytes]) -> Sequence[Sequence[Box] | None]:
        """Return each image's boxes in model output order, or None for an image that cannot be decoded."""


def score_batches(
    load_model: Callable[[], Detector],
    min_confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run detection, replacing `file_bytes` with `RESULT_FIELDS`. Duplicate images within a batch are scored once."""
    model = load_model()
    for batch in batches:
        images = batch["file_bytes"].dictionary_encode()
        statuses, boxes = [], []
        for detections in _detect_with_error_isolation(
            model, images.dictionary.to_pylist()
        ):
            filtered_boxes = [
                box for box in detections or () if box.confidence > min_confidence
            ]
            statuses.append(
                "failed"
                if detections is None
                else "detected" if filtered_boxes else "empty"
            )
            boxes.append(filtered_boxes)
        result_indices = images.indices.fill_null(len(statuses))
        yield (
            batch.drop_columns(["file_bytes"])
            .append_column(
                "status", pa.array([*statuses, "missing"]).take(result_indices)
            )
            .append_column(
                "boxes",
                pa.array([*boxes, []], pa.list_(_BOX_TYPE)).take(result_indices),
            )
        )


def _detect_with_error_isolation(
    model: Detector, images: list[bytes]
) -> list[Sequence[Box] | None]:
    """Run detection, recursively bisecting a failing batch to isolate the images that cause the error.

    An image is marked as failed only if the model can still score a blank one. Resource and import errors propagate.
    """
    if not images:
        return []
    try:
        return list(model.detect(images))
    except (MemoryError, ImportError):
        raise
    except Exception as error:
        if isinstance(error, OSError) and error.errno is not None:
            raise
        if len(images) == 1:
            model.detect([_make_blank_png()])
            logging.getLogger(__name__).warning(
                "the detector failed on a picture", exc_info=True
            )
            return [None]
    midpoint = len(images) // 2
    return _detect_with_error_isolation(
        model, images[:midpoint]
    ) + _detect_with_error_isolation(model, images[midpoint:])


def _make_blank_png(side: int = 32) -> bytes:
    """Return a square, black RGB PNG."""
    header = struct.pack(">II5B", side, side, 8, 2, 0, 0, 0)
    pixel_data = zlib.compress(bytes(side * (3 * side + 1)))
    chunks = (b"IHDR" + header, b"IDAT" + pixel_data, b"IEND")
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)
