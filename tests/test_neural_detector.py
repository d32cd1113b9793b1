import sys
from functools import partial

import numpy as np
import pytest

from feedmart import schemas
from feedmart.detectors.neural import OnnxDetector
from feedmart.operators.detection import detect_objects
from tests.builders import create_dataframe, image_file, png, sorted_rows

pytest.importorskip("onnxruntime")

NAMES = ["red", "green", "blue"]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(content))
                + content
            )
    return encoded


def node(op_type: str, inputs: list[str], output: str) -> bytes:
    return encode_protobuf(*((1, name) for name in inputs), (2, output), (4, op_type))


def integers(name: str, values: list[int]) -> bytes:
    return encode_protobuf(
        (1, len(values)), (2, 7), (8, name), (9, np.array(values, "<i8").tobytes())
    )


def encode_float_value_info(name: str) -> bytes:
    return encode_protobuf(
        (1, name), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
    )


@pytest.fixture
def model_uri(tmp_path) -> str:
    """Write a synthetic ONNX model that outputs one candidate per pixel, with its RGB values as the class scores."""
    graph = encode_protobuf(
        (1, node("Reshape", ["images", "shape"], "scores")),
        (1, node("Pad", ["scores", "room_for_boxes"], "output")),
        (2, "pixels"),
        (5, integers("shape", [1, 3, -1])),
        (5, integers("room_for_boxes", [0, 4, 0, 0, 0, 0])),
        (11, encode_float_value_info("images")),
        (12, encode_float_value_info("output")),
    )
    path = tmp_path / "pixels.onnx"
    path.write_bytes(encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13)))))
    return path.as_uri()


def test_onnx_model_runs_on_executors_and_detects_each_class_once(spark, model_uri):
    square = np.zeros((8, 8, 3), np.uint8)
    square[:4, :, 2], square[4:, :, 1] = 255, 51
    wide = np.full((2, 8, 3), (0, 204, 0), np.uint8)
    files = [
        image_file("square", png(square)),
        image_file("wide", png(wide)),
        image_file("no picture", b"text"),
    ]
    images_df = create_dataframe(spark, schemas.IMAGE_FILES, files).drop("modified_at")

    detections = sorted_rows(
        detect_objects(images_df, partial(OnnxDetector, model_uri, NAMES, side=16))
    )

    # The wide image's grey letterbox padding scores equally for all three classes, so the first class wins the tie.
    assert [row[:4] for row in detections] == [
        ("square", 0, 2, "blue"),
        ("square", 1, 1, "green"),
        ("wide", 0, 1, "green"),
        ("wide", 1, 0, "red"),
    ]
    assert [row[4] for row in detections] == pytest.approx([1.0, 0.2, 0.8, 114 / 255])


def test_model_load_fails_on_missing_weights_or_class_count_mismatch(model_uri):
    with pytest.raises(FileNotFoundError):
        OnnxDetector(model_uri + ".gone", NAMES)
    with pytest.raises(ValueError, match="3 classes"):
        OnnxDetector(model_uri, NAMES[:2], side=16)


def test_nms_suppresses_only_overlapping_boxes_of_same_class(model_uri, monkeypatch):
    detector = OnnxDetector(model_uri, NAMES, side=16)
    candidates = [
        [5, 5, 4, 4, 0.5, 0, 0],
        [5, 5.1, 4, 4, 0.75, 0, 0],
        [12, 5, 4, 4, 0.25, 0, 0],
        [5, 5, 4, 4, 0, 1, 0],
    ]
    monkeypatch.setattr(detector, "_candidates", lambda _: np.array(candidates).T)
    assert detector.detect([png(np.zeros((1, 1, 3), np.uint8))]) == [
        [(0, 1, "green", 1), (1, 0, "red", 0.75), (2, 0, "red", 0.25)]
    ]


def test_missing_image_decoder_raises_import_error(model_uri, monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    with pytest.raises(ImportError):
        OnnxDetector(model_uri, NAMES, side=16).detect([b"\xff\xd8\xff\xe0"])
