"""Builders for small test inputs. All channels, posts and images created with them are synthetic."""

import json
import struct
import zlib
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.detectors.tiles import ColourTileDetector

RED = (200, 0, 0)
GREEN = (0, 200, 0)
BLUE = (0, 0, 200)
WHITE = (255, 255, 255)
CLASSES = [(0, "bottle", *RED), (1, "tube", *GREEN), (2, "jar", *BLUE)]
load_model = partial(ColourTileDetector, CLASSES)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


RUN_TIME = at("2026-02-01")


def create_dataframe(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def raw_message(
    message_id: int,
    channel: str | None = "alpha",
    time: str | None = "2024-03-01",
    **payload
) -> tuple:
    return message_id, channel, time and at(time), json.dumps(payload)


def message_file(
    path: str, content: str | None = None, landed: str = "2026-01-10", **payload
) -> tuple:
    return (
        path,
        json.dumps(payload, indent=2) if content is None else content,
        at(landed),
    )


def image_file(path: str, content: bytes = b"") -> tuple:
    return path, content, at("2026-01-10")


def post(
    post_id: int,
    handle: str | None = "alpha",
    text: str | None = "hello",
    scraped: str = "2026-01-10",
    channel_id: int = 1,
    posted: str = "2024-03-01 08:00",
    photo_id: int | None = None,
    photo: bytes | None = None,
) -> tuple:
    return (
        post_id,
        channel_id,
        handle,
        at(posted),
        text,
        None,
        photo_id,
        photo is not None,
        photo,
        at(scraped),
    )


def put_files(folder: str, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_files(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def predict_byte(filter_type: int, left: int, above: int, upper_left: int) -> int:
    """Return the byte value predicted by a PNG scanline filter."""
    paeth = min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def png_file(
    width: int, height: int, data: bytes, header: tuple[int, ...] = (8, 2, 0, 0, 0)
) -> bytes:
    compressed = zlib.compress(data)
    chunks = [
        (b"IHDR", struct.pack(">II5B", width, height, *header)),
        (b"tEXt", b"Comment\0test"),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


def png(pixels: np.ndarray, first_filter: int = 0) -> bytes:
    """Encode pixels[y, x, colour] as a PNG, cycling through the five scanline filters."""
    padded = np.pad(pixels.reshape(len(pixels), -1), [(1, 0), (3, 0)]).tolist()
    data = bytearray()
    for y, (previous, line) in enumerate(zip(padded, padded[1:])):
        filter_type = (y + first_filter) % 5
        data.append(filter_type)
        for x in range(3, len(line)):
            data.append(
                (
                    line[x]
                    - predict_byte(
                        filter_type, line[x - 3], previous[x], previous[x - 3]
                    )
                )
                % 256
            )
    return png_file(pixels.shape[1], len(pixels), bytes(data))


def make_tile_image(*colours: tuple[int, int, int]) -> bytes:
    """Build a PNG with one row of solid-colour 8x8 tiles."""
    return png(np.array([colours], np.uint8).repeat(8, axis=0).repeat(8, axis=1))
