"""A lightweight, deterministic colour-based detector for trial runs and tests."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from feedmart.detectors.inference import Box
from feedmart.detectors.png import decode_png_batches
from feedmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

TILE_SIZE = 8
# The colour distance at which confidence falls to zero.
ZERO_CONFIDENCE_DISTANCE = 64


class ColourTileDetector:
    """Detector that emits one box per full tile, labelled with the class nearest to the tile's mean colour."""

    def __init__(self, classes: Sequence[tuple[int, str, int, int, int]]):
        """`classes` contains (id, name, red, green, blue) tuples. Distance ties are broken by the lowest id."""
        self._classes = sorted(classes)

    def detect(self, images: Sequence[bytes]) -> list[list[Box] | None]:
        detections: list[list[Box] | None] = [None] * len(images)
        for image_indices, pixels in decode_png_batches(images):
            nearest, distance = self._nearest_classes(_compute_tile_means(pixels))
            confidence = 1 - distance / ZERO_CONFIDENCE_DISTANCE
            for image_index, class_indices, scores in zip(
                image_indices, nearest.tolist(), confidence.tolist()
            ):
                detections[image_index] = [
                    Box(tile_index, *self._classes[class_index][:2], score)
                    for tile_index, (class_index, score) in enumerate(
                        zip(class_indices, scores)
                    )
                ]
        return detections

    def _nearest_classes(self, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = np.zeros(means.shape[1:], int)
        min_distance = np.full(means.shape[1:], np.inf)
        for class_index, (_, _, *colour) in enumerate(self._classes):
            distance = sum(
                abs(mean - channel_value) for mean, channel_value in zip(means, colour)
            )
            nearest[distance < min_distance] = class_index
            np.minimum(min_distance, distance, out=min_distance)
        return nearest, min_distance


def _compute_tile_means(pixels: np.ndarray) -> np.ndarray:
    """Return means[channel, image, tile], with tiles in row-major order. Partial tiles are ignored."""
    batch_size = len(pixels)
    n_rows = pixels.shape[1] // TILE_SIZE
    n_cols = pixels.shape[2] // TILE_SIZE
    tiles = pixels[:, : n_rows * TILE_SIZE, : n_cols * TILE_SIZE].reshape(
        batch_size, n_rows, TILE_SIZE, n_cols, TILE_SIZE, 3
    )
    sums = tiles.sum(axis=(2, 4), dtype=np.int32).reshape(
        batch_size, n_rows * n_cols, 3
    )
    return np.ascontiguousarray(np.moveaxis(sums, -1, 0)) / TILE_SIZE**2


def make_colour_tile_loader(
    object_classes: DataFrame, max_classes: int = 100_000
) -> Callable[[], ColourTileDetector]:
    """Build a `ColourTileDetector` loader from a table of classes and their colours.

    The classes are serialized with every task, so a table with more than `max_classes` rows is rejected.
    """
    rows = (
        object_classes.select("class_id", "class_name", "red", "green", "blue")
        .limit(max_classes + 1)
        .collect()
    )
    if len(rows) > max_classes:
        raise ValueError(f"a colour tile model takes at most {max_classes} classes")
    return partial(ColourTileDetector, [tuple(row) for row in rows])
