"""Inference with a pretrained single-stage object detector exported to ONNX."""

import io
from collections.abc import Iterator, Sequence

import numpy as np

from feedmart.detectors.inference import Box
from feedmart.detectors.png import decode_png_batches
from feedmart.session import pickle_module_by_value
from feedmart.sources.files import FileTree

pickle_module_by_value(__name__)

# The grey value used to letterbox non-square images when these models are trained.
_PADDING_GREY = 114
# Magic bytes for JPEG, GIF, WebP and TIFF files.
_NON_PNG_SIGNATURES = (b"\xff\xd8\xff", b"GIF8", b"RIFF", b"II*\0", b"MM\0*")


class OnnxDetector:
    """Detector for an ONNX model with RGB input [1, 3, side, side] in 0-1 and output [1, 4 + classes, candidates].

    Each candidate is a box (centre, width and height) followed by class scores. Candidates above `min_score` are
    returned in descending confidence order. Per-class non-maximum suppression drops those whose intersection over
    union (IoU) with an already selected box is at least `max_overlap`.

    Pass `functools.partial(OnnxDetector, uri, names)` to a job as its model loader. Setting `min_score` to the job's
    confidence threshold saves time without changing the detections.
    """

    def __init__(
        self,
        model_uri: str,
        class_names: Sequence[str],
        side: int = 640,
        min_score: float = 0.0,
        max_overlap: float = 0.7,
    ):
        import onnxruntime

        folder, _, file_name = model_uri.rpartition("/")
        model_bytes = FileTree(folder).read(file_name)
        if model_bytes is None:
            raise FileNotFoundError(model_uri)
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_bytes, options)
        self._class_names, self._side = class_names, side
        self._min_score = min_score
        self._max_overlap = max_overlap
        # Fail fast so that an incompatible model aborts the run instead of failing on every image.
        num_classes = len(self._candidates(np.zeros((1, 1, 3), np.uint8))) - 4
        if num_classes != len(class_names):
            raise ValueError(
                f"the network has {num_classes} classes, but {len(class_names)} names were given"
            )

    def detect(self, images: Sequence[bytes]) -> list[list[Box] | None]:
        detections: list[list[Box] | None] = [None] * len(images)
        for image_index, pixels in _decode_images(images):
            boxes, scores = np.split(self._candidates(pixels), [4])
            class_ids, confidences = scores.argmax(axis=0), scores.max(axis=0)
            detections[image_index] = [
                Box(
                    box_index,
                    int(class_ids[i]),
                    self._class_names[class_ids[i]],
                    float(confidences[i]),
                )
                for box_index, i in enumerate(
                    self._without_overlaps(boxes, class_ids, confidences)
                )
            ]
        return detections

    def _without_overlaps(
        self, boxes: np.ndarray, class_ids: np.ndarray, confidences: np.ndarray
    ) -> Iterator[int]:
        mins = boxes[:2] - boxes[2:] / 2
        maxs = boxes[:2] + boxes[2:] / 2
        areas = boxes[2:].prod(axis=0)
        remaining = np.argsort(-confidences, kind="stable")[
            : np.count_nonzero(confidences > self._min_score)
        ]
        while len(remaining):
            best, remaining = remaining[:1], remaining[1:]
            overlap_wh = np.minimum(maxs[:, best], maxs[:, remaining]) - np.maximum(
                mins[:, best], mins[:, remaining]
            )
            intersection = overlap_wh.clip(0).prod(axis=0)
            below_iou_threshold = intersection < self._max_overlap * (
                areas[best] + areas[remaining] - intersection
            )
            remaining = remaining[
                below_iou_threshold | (class_ids[remaining] != class_ids[best])
            ]
            yield best[0]

    def _candidates(self, pixels: np.ndarray) -> np.ndarray:
        """Run the model on one image and return one column per candidate: its box, then its class scores."""
        input_tensor = _letterbox(pixels, self._side).transpose(2, 0, 1)[
            None
        ] / np.float32(255)
        return self._session.run(
            None, {self._session.get_inputs()[0].name: input_tensor}
        )[0][0]


def _decode_images(images: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, pixels) for each decodable image. Formats other than plain PNG require Pillow on the executors."""
    try:
        from PIL import Image
    except ImportError:
        if any(image.startswith(_NON_PNG_SIGNATURES) for image in images):
            raise
        for image_indices, batch in decode_png_batches(images):
            yield from zip(image_indices, batch)
        return
    for image_index, content in enumerate(images):
        try:
            pixels = np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
        except OSError:
            continue
        yield image_index, pixels


def _letterbox(pixels: np.ndarray, side: int) -> np.ndarray:
    """Resize the image to fit a square using bilinear interpolation, then centre it with padding."""
    scale, resized = side / max(pixels.shape[:2]), pixels.astype(np.float32)
    for _ in ("rows", "columns"):
        old_size = len(resized)
        new_size = max(1, round(len(resized) * scale))
        coords = np.clip(
            (np.arange(new_size, dtype=np.float32) + 0.5) * old_size / new_size - 0.5,
            0,
            old_size - 1,
        )
        lower = coords.astype(int)
        delta = resized[np.minimum(lower + 1, old_size - 1)] - resized[lower]
        resized = (resized[lower] + delta * (coords % 1)[:, None, None]).swapaxes(0, 1)
    padding = [
        ((side - length) // 2, (side - length + 1) // 2) for length in resized.shape[:2]
    ]
    return np.pad(resized, [*padding, (0, 0)], constant_values=_PADDING_GREY)
