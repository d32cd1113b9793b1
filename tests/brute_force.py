"""Brute-force reference implementations of the colour tile model and a full refresh, without Spark."""

import json
import struct
import zlib
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedmart.plans import inputs_sql, landing_sql, loading_sql
from feedmart.schemas import RAW_TABLES, SNAPSHOT_TABLES
from tests.builders import RUN_TIME, png_chunk, predict_byte
from tests.crosscheck import run_sql

IMAGE_PATH_PREFIX = "data/raw/images/"


def read(snapshot_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()


def decode(content: bytes) -> list[list[int]] | None:
    """Decode a PNG into scanlines of interleaved RGB values, or return None if its signature or IEND is missing."""
    if not (
        content.startswith(b"\x89PNG") and content.endswith(png_chunk(b"IEND", b""))
    ):
        return None
    offset, compressed = 8, b""
    while offset < len(content):
        length, type_code = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + length] if type_code == b"IDAT" else b""
        )
        offset += length + 12
    width, height = struct.unpack_from(">II", content, 16)
    data = iter(zlib.decompress(compressed))
    scanlines = [[0] * (3 * width + 3)]
    for _ in range(height):
        type_code, above, line = next(data), scanlines[-1], [0, 0, 0]
        for x in range(3, len(above)):
            line.append(
                (
                    next(data)
                    + predict_byte(type_code, line[x - 3], above[x], above[x - 3])
                )
                % 256
            )
        scanlines.append(line)
    return [line[3:] for line in scanlines[1:]]


def boxes(
    content: bytes, classes: list[dict]
) -> list[tuple[int, int, str, float]] | None:
    scanlines = decode(content)
    if scanlines is None:
        return None
    tile_origins = [
        (y, x)
        for y in range(0, len(scanlines) - 7, 8)
        for x in range(0, len(scanlines[0]) - 23, 24)
    ]
    detections = []
    for index, (y, x) in enumerate(tile_origins):
        red, green, blue = (
            sum(sum(line[x + c : x + 24 : 3]) for line in scanlines[y : y + 8]) / 64
            for c in range(3)
        )
        distance, class_id, class_name = min(
            (
                abs(red - c["red"]) + abs(green - c["green"]) + abs(blue - c["blue"]),
                c["class_id"],
                c["class_name"],
            )
            for c in classes
        )
        if 1 - distance / 64 > 0.01:
            detections.append((index, class_id, class_name, 1 - distance / 64))
    return detections


def enrich(snapshot_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Run detection over a snapshot and return the audit rows and the updated raw detections."""
    files = {
        IMAGE_PATH_PREFIX + row["file_path"]: row["file_bytes"]
        for row in read(snapshot_dir, "image_files")
    }
    classes = read(snapshot_dir, "object_classes")
    audit = []
    detections = [tuple(row.values()) for row in read(snapshot_dir, "raw_detections")]
    processed_paths = {detection[1] for detection in detections}
    for image in read(snapshot_dir, "raw_images"):
        path, message_id = image["image_path"], image["message_id"]
        if path in processed_paths:
            continue
        content = files.get(path.lstrip("/"))
        image_boxes = None if content is None else boxes(content, classes)
        first_confidence_by_class = {
            name: confidence for _, _, name, confidence in reversed(image_boxes or [])
        }
        status = (
            "missing"
            if content is None
            else (
                "failed"
                if image_boxes is None
                else "detected" if image_boxes else "empty"
            )
        )
        audit.append(
            (
                path,
                message_id,
                status,
                len(image_boxes or []),
                len(first_confidence_by_class),
            )
        )
        detections += [
            (message_id, path, name, confidence, RUN_TIME)
            for name, confidence in first_confidence_by_class.items()
        ]
    return audit, detections


def _copy_snapshot_with_overrides(
    snapshot_dir: str, target: Path, **tables: list[tuple]
) -> str:
    """Copy a snapshot to `target`, replacing the rows of the given tables."""
    target.mkdir()
    for name in SNAPSHOT_TABLES:
        table = pq.read_table(f"{snapshot_dir}/{name}.parquet")
        if name in tables:
            table = pa.Table.from_pylist(
                [dict(zip(table.column_names, row)) for row in tables[name]],
                table.schema,
            )
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def query(sql: str, snapshot_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, snapshot_dir).to_pylist()]


def refreshed(snapshot_dir: str, scratch_dir: Path) -> str:
    """Write the snapshot expected after the message load, image load and a detection run, and return its path."""
    images_sql = f"WITH {inputs_sql.loaded_messages()}, {inputs_sql.loaded_images('loaded_messages')} FROM loaded_images"
    raw_tables = {
        "raw_messages": query(loading_sql.LOAD_RAW_MESSAGES, snapshot_dir),
        "raw_images": query(images_sql, snapshot_dir),
    }
    loaded_dir = _copy_snapshot_with_overrides(
        snapshot_dir, scratch_dir / "loaded", **raw_tables
    )
    return _copy_snapshot_with_overrides(
        loaded_dir, scratch_dir / "refreshed", raw_detections=enrich(loaded_dir)[1]
    )


def landed(snapshot_dir: str, scratch_dir: Path) -> str:
    """Write a snapshot with empty raw tables and only the lake files landed from the feed, and return its path."""
    documents = [
        (
            f"{row['date_dir']}/{row['channel']}/{row['id']}.json",
            json.dumps(row),
            RUN_TIME,
        )
        for row in run_sql(landing_sql.LAND_CHANNEL_FEED, snapshot_dir).to_pylist()
    ]
    saved_photos_sql = f"""WITH {landing_sql.POSTS}
                SELECT image_path, photo FROM tracked WHERE saved ORDER BY scraped_at, channel_id"""
    photos = [
        (path.removeprefix(IMAGE_PATH_PREFIX), photo, RUN_TIME)
        for path, photo in dict(query(saved_photos_sql, snapshot_dir)).items()
    ]
    empty_tables = dict.fromkeys(RAW_TABLES, [])
    return _copy_snapshot_with_overrides(
        snapshot_dir,
        scratch_dir / "landed",
        message_files=documents,
        image_files=photos,
        **empty_tables,
    )


def replay_feed_runs(snapshot_dir: str) -> list[tuple]:
    """Replay the feed's runs in order and return the messages they add to the raw tables."""
    tracked_channels = {
        row["channel_name"] for row in read(snapshot_dir, "tracked_channels")
    }
    known_ids = {row["message_id"] for row in read(snapshot_dir, "raw_messages")}
    classes = read(snapshot_dir, "object_classes")
    images = {
        row["image_path"]: row["message_id"] for row in read(snapshot_dir, "raw_images")
    }
    detections = list(
        map(
            itemgetter("message_id", "image_path", "detection_timestamp"),
            read(snapshot_dir, "raw_detections"),
        )
    )
    feed = sorted(
        read(snapshot_dir, "feed_posts"), key=itemgetter("scraped_at", "channel_id")
    )
    documents, photos, new_messages = {}, {}, {}
    detect_classes = cache(
        lambda content: {box[2] for box in boxes(content, classes) or []}
    )

    for run_time, posts in groupby(feed, itemgetter("scraped_at")):
        for row in posts:
            day = str(row["posted_at"].date())
            channel = row["channel_handle"] or str(row["channel_id"])
            if channel in tracked_channels:
                documents[day, channel, row["id"]] = (
                    row["posted_at"].replace(microsecond=0),
                    row["text"],
                )
                if row["photo_saved"] and None not in (row["photo_id"], row["photo"]):
                    photos[
                        f"{IMAGE_PATH_PREFIX}{day}/{channel}/message_{row['id']}_{row['photo_id']}.jpg"
                    ] = row
        for (_, channel, message_id), (posted_at, text) in sorted(documents.items()):
            if message_id and message_id not in known_ids:
                known_ids.add(message_id)
                new_messages[message_id] = (channel, posted_at, run_time, text)
        images = {
            path: row["id"]
            for path, row in photos.items()
            if row["id"] >= 0 and row["id"] in known_ids
        } | images
        for path in images.keys() - {path for _, path, _ in detections}:
            if path.lstrip("/") in photos:
                detections += [(images[path], path, run_time)] * len(
                    detect_classes(photos[path.lstrip("/")]["photo"])
                )

    def get_image_stats(message_id: int) -> tuple:
        timestamps = [
            timestamp
            for parent_id, _, timestamp in detections
            if parent_id == message_id
        ]
        return (
            list(images.values()).count(message_id),
            len(timestamps),
            max(filter(None, timestamps), default=None),
        )

    return [
        (message_id, *fields, *get_image_stats(message_id))
        for message_id, fields in new_messages.items()
    ]
