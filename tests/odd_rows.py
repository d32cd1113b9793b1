"""Synthetic edge-case rows for every table. The malformed payloads and corrupt images are intentional."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    at,
    image_file,
    message_file,
    make_tile_image,
    post,
    raw_message,
)

NAN = float("nan")
TEAL = (1, 250, 250)

EDGE_CASE_ROWS = {
    "feed_posts": [
        *[post(1, "odd", "same", "2026-01-10")] * 3,
        post(1, "odd", "", "2026-01-11"),
        post(1, "odd", None, "2026-01-12"),
        post(1, "odd renamed", "same", "2026-01-13"),
        post(1, "odd", "same handle and run", "2026-01-12", channel_id=2),
        post(0, "odd", "id zero"),
        post(-7, "", "negative id", channel_id=3, posted="1969-12-31 23:59:59.5"),
        post(2, "odd", " ", "2026-01-10", photo_id=5, photo=make_tile_image(TEAL)),
        post(2, "odd", " ", "2026-01-11", photo_id=5),
        post(3, "_odd 100%+é", 'a "quote"\\\n💊', photo_id=6, photo=b""),
    ],
    "tracked_channels": [("odd",), ("odd",), ("3",), ("_odd 100%+é",), ("",)],
    "message_files": [
        message_file(
            "2025-10-1/odd/21.json",
            id=21,
            date="2025-10-01T00:30:00+03:00",
            message="early",
        ),
        message_file(
            "2025-10-01/odd/21.json",
            landed="2026-01-20",
            id="21",
            message="lower folder, landed later",
        ),
        message_file(
            "2025-11-31/other/21.json",
            id=0,
            message_id=21,
            date="2025-02-30",
            text="no such day",
        ),
        message_file("2025-11-01/odd/1.json", id=1, message="edited", views=99),
        message_file(
            "2025-11-01/other/2.json", id=2, message="another channel's message 2"
        ),
        message_file("2025-11-01/odd/4.json", id=4, message="stored without a channel"),
        message_file("2025-11-01/odd/.json", id=-22, media_type=""),
        message_file("2025-11-01/odd/big.json", id=2**63),
        message_file("2025-11-01/odd/max.json", id=2**63 - 1, text="largest id"),
        message_file("2025-11-01/odd/twice.json", '{"id": 23}{"id": 24}'),
        message_file("2025-11-01/odd/list.json", '[{"id": 25}]'),
        message_file("2025-11-01/odd/empty.json", ""),
        message_file("2025-11-01//26.json", id=26),
        message_file("/2025-11-01/odd/27.json", id=27),
        message_file("2025-11-01/odd/_28.json", id=28),
        message_file("2026-01-10/odd/_scrape_metadata.json", messages_downloaded="3"),
        message_file(
            "2026-01-11/odd/_scrape_metadata.json",
            landed="2026-01-11",
            messages_downloaded=1.5,
        ),
        message_file(
            "2026-01-10/only summary/_scrape_metadata.json", messages_downloaded=0
        ),
    ],
    "image_files": [
        image_file("2024-3-1/odd/photo_001_x.png", make_tile_image(TEAL, TEAL)),
        image_file("2024-03-01/odd/message_1_70.jpg", make_tile_image(TEAL)),
        image_file("2024-03-01/other/message_21_71.jpg", make_tile_image(TEAL)[:-1]),
        image_file("2024-03-01/odd/message_+1_72.jpg"),
        image_file("2024-03-01/odd/message_99999999999999999999_73.jpg"),
        image_file("2024-02-30/odd/message_1_74.jpg"),
        image_file("top.png", make_tile_image(TEAL)),
    ],
    "raw_messages": [
        raw_message(
            1,
            "odd",
            message="ZORVEXIN\n1,250.50  BIRR or 3birr",
            views="+7",
            media_type="photo",
        ),
        raw_message(
            2, "odd", None, message="", text="hidden", media_type="", sender_id=""
        ),
        raw_message(3, "", "2021-09-30 23:59:59.999999", text="\n", views=2**31),
        raw_message(
            4,
            None,
            "2025-12-31 23:59:59",
            message="zorvexin 5 birr free",
            views=-(2**31),
        ),
        raw_message(
            5,
            "ORVANE-MEDS",
            "2025-10-04 16:45",
            message=None,
            text="50% OFF zorvexin",
            views=2**31 - 1,
        ),
        raw_message(
            6,
            "ORVANE-MEDS",
            "2025-10-04 21:00",
            message="zorvexin " * 3_000 + "9 birr",
            views=2**31 - 1,
        ),
        raw_message(
            7, "blank only", "2019-01-01", message="   ", forward={"message": "nested"}
        ),
        (8, "odd", at("2024-03-01"), '{"message": "cut'),
        (
            9,
            "odd",
            at("2024-03-01"),
            json.dumps({"message": "followed by junk"}) + " junk",
        ),
        (10, "odd", at("2024-03-01"), "{}"),
    ],
    "raw_images": [
        (
            "//data/raw/images/2024-03-01/odd/message_1_70.jpg",
            1,
            "odd",
            date(2024, 3, 1),
        ),
        (
            "data/raw/images/2024-03-01/odd/message_1_70.jpg",
            1,
            "other",
            date(2024, 3, 1),
        ),
        ("elsewhere/message_21_070.png", 21, "third", None),
        ("70.jpg", 4, None, None),
    ],
    "raw_detections": [
        (1, "a.jpg", "bottle", NAN, None),
        (2, "a.jpg", "bottle", 0.5, None),
        (1, "a.jpg", None, None, at("2025-01-01")),
        (1, "a.jpg", "", -0.5, at("2025-01-01")),
        (4, "b.jpg", "bottle", 0.9, at("2025-01-01")),
        (7, "b.jpg", "bottle", 0.1, at("2025-01-02")),
        (4, "b.jpg", "tube", 1.0, at("2025-01-01")),
    ],
    "detector_boxes": [
        *[(1, "a.jpg", 2, 900, 0.25)] * 2,
        (1, "a.jpg", 0, 900, NAN),
        (1, "a.jpg", 1, 901, 0.01),
        (1, "a.jpg", 3, 901, 0.9),
        (1, "b.jpg", 0, 999, 0.9),
    ],
    "object_classes": [(901, "teal thing", *TEAL), (900, "teal thing", *TEAL)],
    "report_requests": [
        (1, "search_messages", "%%", 3),
        (2, "search_messages", "\\\\", None),
        (3, "search_messages", "in_1,2", 500),
        (4, "channel_activity", "%", -1),
        (5, "channel_activity", "o\\dd", None),
        (6, "top_products", "\\", 1),
    ],
}


def write_edge_case_snapshot(source: Path, target: Path) -> str:
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in edge_case_rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target / f"{name}.parquet"
        )
    return str(target)
