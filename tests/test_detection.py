from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from feedmart import schemas
from feedmart.detectors.inference import Box, score_batches
from feedmart.detectors.png import decode_png_batches
from feedmart.detectors.tiles import ColourTileDetector
from feedmart.jobs.enrich import (
    AUDIT_TABLE,
    UNKNOWN_BOXES_TABLE,
    enrich_images,
    store_boxes,
)
from feedmart.plans import detection
from tests import brute_force
from tests.builders import (
    CLASSES,
    GREEN,
    RED,
    RUN_TIME,
    WHITE,
    read_files,
    create_dataframe,
    load_model,
    make_tile_image,
    png,
    png_file,
    put_files,
    rows,
    sorted_rows,
)
from tests.crosscheck import assert_same_rows

PIXELS = arrays(np.uint8, st.tuples(st.integers(1, 7), st.integers(1, 4), st.just(3)))


@given(st.lists(PIXELS, max_size=6))
@hypothesis_settings(deadline=None, database=None)
def test_png_encode_decode_round_trip(originals):
    files = [png(pixels, first_filter=index) for index, pixels in enumerate(originals)]
    decoded = {
        n: pixels.tolist()
        for positions, batch in decode_png_batches(files)
        for n, pixels in zip(positions, batch)
    }
    assert decoded == {n: pixels.tolist() for n, pixels in enumerate(originals)}


def test_decodes_only_valid_non_interlaced_rgb_files():
    # Each invalid file is intentionally corrupt or in an unsupported format.
    valid_file = make_tile_image(RED)
    invalid_files = [
        *(valid_file[:length] for length in range(len(valid_file))),
        valid_file[:-20] + bytes([valid_file[-20] ^ 1]) + valid_file[-19:],
        b"<html>",
        png_file(1, 1, bytes([5, 0, 0, 0])),
        png_file(1, 2, bytes(4)),
        png_file(1, 1, bytes(8)),
        png_file(0, 0, b""),
        png_file(2**32 - 1, 2**32 - 1, bytes(4)),
        png_file(1, 1, bytes(4), header=(8, 2, 0, 0, 1)),
        png_file(3, 1, bytes(4), header=(8, 0, 0, 0, 0)),
    ]
    assert [
        list(positions)
        for positions, _ in decode_png_batches([valid_file, *invalid_files])
    ] == [[0]]


def test_tiles_use_row_major_order_and_ties_use_lowest_class_id():
    pixels = np.full((23, 17, 3), 255, np.uint8)
    pixels[8:16, :8] = (100, 0, 0)
    pixels[8:16, 8:16] = (108, 0, 0)
    pixels[8, 8, 0] = 109
    model = ColourTileDetector([(7, "high", 108, 0, 0), (3, "low", 92, 0, 0)])
    undersized_image = png(pixels[:7])
    white_boxes = [Box(tile, 7, "high", 1 - 657 / 64) for tile in (0, 1)]
    assert model.detect([png(pixels), undersized_image, b""]) == [
        [*white_boxes, Box(2, 3, "low", 0.875), Box(3, 7, "high", 1 - 1 / 4096)],
        [],
        None,
    ]


def test_inference_error_is_isolated_to_failing_image():
    class FailOnEmptyDetector:
        def detect(self, images):
            return [[Box(0, 0, "cup", 1 / len(content))] for content in images]

    batch = pa.record_batch(
        {"id": range(5), "file_bytes": [b"a", b"", None, b"a", b"ab"]}
    )
    (scored,) = score_batches(FailOnEmptyDetector, 0.5, iter([batch]))
    assert scored["status"].to_pylist() == [
        "detected",
        "failed",
        "missing",
        "detected",
        "empty",
    ]


@pytest.mark.parametrize(
    ("error", "only_on"),
    [
        (MemoryError(), b"a"),
        (ImportError(), b"a"),
        (OSError(28, "no space"), b"a"),
        (RuntimeError("no device"), None),
    ],
)
def test_model_level_errors_propagate(error, only_on):
    class FailingDetector:
        def detect(self, images):
            if only_on is None or only_on in images:
                raise error
            return [[] for _ in images]

    with pytest.raises(type(error)):
        list(
            score_batches(
                FailingDetector,
                0.5,
                iter([pa.record_batch({"file_bytes": [b"a", b"b"]})]),
            )
        )


@pytest.fixture
def pending(spark, lake, warehouse):
    """Register five images: one already scored, one with objects, one without, one truncated and one missing."""
    files = {
        "done": make_tile_image(RED),
        "full": make_tile_image((184, 0, 0), RED, GREEN),
        "empty": make_tile_image(WHITE),
        "cut": b"\x89PNG",
    }
    put_files(lake.image_folder, files)
    images = [(f"data/raw/images/{name}", 1, None, None) for name in [*files, "gone"]]
    warehouse["raw_images"].append(create_dataframe(spark, schemas.RAW_IMAGES, images))
    warehouse["raw_detections"].append(
        create_dataframe(
            spark, schemas.RAW_DETECTIONS, [(9, images[0][0], None, None, None)]
        )
    )


@pytest.mark.usefixtures("pending")
def test_enrichment_keeps_first_box_per_class_and_audits_every_image(lake, warehouse):
    first_run, second_run = (
        enrich_images(lake, warehouse, load_model, RUN_TIME) for _ in range(2)
    )
    skip_empty_run = enrich_images(
        lake, warehouse, load_model, RUN_TIME, skip_empty=True
    )

    assert first_run.counts == {
        "inserted": 2,
        "detected": 1,
        "empty": 1,
        "failed": 1,
        "missing": 1,
    }
    assert second_run.counts == {
        "inserted": 0,
        "detected": 0,
        "empty": 1,
        "failed": 1,
        "missing": 1,
    }
    assert skip_empty_run.counts == {
        "inserted": 0,
        "detected": 0,
        "empty": 0,
        "failed": 1,
        "missing": 1,
    }
    assert sorted_rows(warehouse["raw_detections"].read()) == [
        (1, "data/raw/images/full", "bottle", 0.75, RUN_TIME),
        (1, "data/raw/images/full", "tube", 1.0, RUN_TIME),
        (9, "data/raw/images/done", None, None, None),
    ]
    assert sorted_rows(warehouse[AUDIT_TABLE].read(), "status", "boxes", "classes") == [
        ("detected", 3, 2),
        ("empty", 0, 0),
        ("failed", 0, 0),
        ("missing", 0, 0),
    ]


@pytest.mark.usefixtures("pending")
def test_model_load_failure_aborts_run_without_writing(lake, warehouse):
    files_before = read_files(warehouse.root)
    with pytest.raises(Exception, match="no-such-weights"):
        enrich_images(lake, warehouse, partial(open, "no-such-weights"), RUN_TIME)
    assert read_files(warehouse.root) == files_before


def test_storing_external_boxes_is_idempotent_and_reports_unknown_classes(
    spark, warehouse
):
    box_rows = [
        (1, "a", 0, 0, 0.01),
        (1, "a", 1, 0, 0.4),
        (1, "a", 2, 0, 0.9),
        (1, "a", 3, 55, 0.9),
    ]
    boxes_df = create_dataframe(spark, schemas.DETECTOR_BOXES, box_rows * 2)
    classes_df = create_dataframe(spark, schemas.OBJECT_CLASSES, CLASSES)
    assert store_boxes(boxes_df, classes_df, warehouse, RUN_TIME).counts == {
        "inserted": 1,
        "unknown_class": 1,
    }
    files_before = read_files(warehouse.root)
    store_boxes(boxes_df, classes_df, warehouse, RUN_TIME)
    assert read_files(warehouse.root) == files_before
    assert rows(warehouse["raw_detections"].read()) == [
        (1, "a", "bottle", 0.4, RUN_TIME)
    ]
    assert rows(warehouse[UNKNOWN_BOXES_TABLE].read()) == [box_rows[3]]


def test_detected_boxes_match_brute_force(spark, snapshot):
    classes = brute_force.read(snapshot, "object_classes")
    expected = [
        (file["file_path"], *box)
        for file in brute_force.read(snapshot, "image_files")
        if file["file_path"].endswith((".jpg", ".png"))
        for box in brute_force.boxes(file["file_bytes"], classes) or []
    ]
    assert_same_rows(rows(detection.detect_objects(spark, snapshot)), expected)


def test_enrichment_and_audit_match_brute_force(spark, snapshot):
    expected_audit, expected_detections = brute_force.enrich(snapshot)
    assert_same_rows(rows(detection.detection_audit(spark, snapshot)), expected_audit)
    assert_same_rows(
        rows(detection.enrich_pending_images(spark, snapshot)), expected_detections
    )
