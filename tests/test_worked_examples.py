"""Check queries against hand-computed results on synthetic data with ties, nulls, duplicates and case variants."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedmart import schemas
from feedmart.operators.channels import activity_daily_trend
from feedmart.operators.reconcile import payload_key_profile
from feedmart.operators.staging import stage_messages
from feedmart.plans import (
    channels,
    detection,
    landing,
    loading,
    products,
    quality,
    reports,
)
from tests.builders import (
    at,
    create_dataframe,
    image_file,
    message_file,
    post,
    raw_message,
    rows,
    sorted_rows,
)
from tests.crosscheck import assert_same_rows

MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)
APRIL_2 = date(2024, 4, 2)
IMAGE_DIR = "data/raw/images/"
OWN_PHOTO, REPOST = (
    f"{IMAGE_DIR}2024-03-31/{channel}/message_1_5.jpg" for channel in "aA"
)
PHOTO_ATTACHMENT = {"media_type": "photo", "media_path": f"/{OWN_PHOTO}"}
SCORED_AT = at("2025-01-01")
TEXTS = {
    1: "Zorvexin 1,250.50 BIRR free",
    2: "zorvexin ZORVEXIN 100 birr",
    4: "50% off zorvexin",
    5: "zorvexin 7 birr",
}

TABLES = {
    "raw_messages": [
        raw_message(
            1,
            "a",
            "2024-03-31 22:00",
            message=TEXTS[1],
            views=10,
            sender_id=7,
            **PHOTO_ATTACHMENT,
        ),
        raw_message(
            2, "a", "2024-04-02 08:00", message=TEXTS[2], views=10, sender_id=7
        ),
        raw_message(
            3,
            "a",
            "2024-04-02 08:30",
            views=-2,
            media_type="photo",
            file_path="lost.jpg",
        ),
        raw_message(
            4, "A", "2024-04-02 08:00", text=TEXTS[4], views="1.2K", sender_id=8
        ),
        raw_message(5, "a", None, message=TEXTS[5], views=4),
        raw_message(6, None, "2024-04-02 08:00", message="free", views=100),
        raw_message(7, "b", "2026-02-03", message="  "),
    ],
    "raw_images": [
        (OWN_PHOTO, 1, "a", MARCH_31),
        (REPOST, 1, "A", MARCH_31),
        ("x_6.png", 4, "b", APRIL_2),
        ("y_6.png", 9, None, None),
    ],
    "raw_detections": [
        (1, OWN_PHOTO, "cup", 0.9, SCORED_AT),
        (1, OWN_PHOTO, "jar", 0.5, SCORED_AT),
        (1, OWN_PHOTO, None, 0.5, SCORED_AT),
        (1, REPOST, "cup", 0.2, SCORED_AT),
        (2, "p", "jar", None, SCORED_AT),
        (4, "q", "Cup", 0.5, SCORED_AT),
        (6, "r", "cup", 0.5, SCORED_AT),
        (5, "s", "cup", 0.5, SCORED_AT),
        (7, "s", "cup", 0.1, None),
    ],
    "detector_boxes": [
        *[(1, OWN_PHOTO, 0, 0, 0.5)] * 2,
        (1, OWN_PHOTO, 1, 0, 0.9),
        (1, OWN_PHOTO, 2, 1, 0.01),
        (1, REPOST, 0, 1, math.nan),
        (2, "p", 0, 1, 0.25),
        (3, "new", 0, 0, 0.1),
        (4, "q", 0, 55, 0.9),
    ],
    "object_classes": [(0, "cup", 0, 0, 0), (1, "tube", 9, 9, 9)],
    "message_files": [
        message_file("d/b/1.json", id=1),
        message_file("d/b/20.json", id=20),
        message_file("d/a/z.json", id=0, message_id="20", date="never"),
        message_file("d/a/cut.json", '{"id": 2}],"x":[1'),
        message_file("d/a/none.json", id=""),
        message_file("d/a/half.json", id=1.5),
        message_file("1/a/_scrape_metadata.json", messages_downloaded=9),
        message_file("2/a/_scrape_metadata.json", messages_downloaded="4"),
        message_file(
            "3/a/_scrape_metadata.json", landed="2026-01-11", messages_downloaded="many"
        ),
        message_file("1/c/_scrape_metadata.json", messages_downloaded=1),
    ],
    "image_files": [
        image_file(OWN_PHOTO.removeprefix(IMAGE_DIR), b"abc"),
        image_file("2024-4-2/a/message_2_8.png"),
        image_file("2024-02-30/a/message_2_8.jpg", b"a"),
        image_file("2024-04-02/a/message_2.jpg", b"ab"),
        image_file("notes.JPG", b"abcd"),
    ],
    "feed_posts": [
        post(1, "", scraped="2026-01-10"),
        *[post(1, "a", scraped="2026-01-11")] * 2,
        post(2, "a", scraped="2026-01-12"),
        post(3, "b", channel_id=2),
    ],
    "tracked_channels": [("a",), ("a",), ("b",), ("silent",)],
    "report_requests": [
        (1, "search_messages", "ZORVEXIN", 2),
        (2, "search_messages", "0% o", None),
        (3, "search_messages", "💊", None),
        (4, "search_messages", "zorvexin", 501),
        (5, "channel_activity", "A", -1),
        (6, "channel_activity", "a\\", None),
        (7, "top_products", None, 2),
        (8, "top_products", "x", 0),
        (9, "Top_products", None, None),
        (10, "search_messages", "z_rvexin\\%", None),
    ],
}

MARCH_METRICS = {"a": (1, 10, 1, 1, 27.0), None: (1, 10, 1, 1, 27.0)}
APRIL_METRICS = {
    "a": (2, 8, 1, 1, 26.0),
    "A": (1, 0, 0, 1, 16.0),
    None: (3, 8, 1, 2, 21.0),
}
EXPECTED_ROLLUP = {
    **dict.fromkeys(
        [("day", "2024-03-31"), ("month", "2024-03"), ("quarter", "2024-Q1")],
        MARCH_METRICS,
    ),
    **dict.fromkeys(
        [("day", "2024-04-02"), ("month", "2024-04"), ("quarter", "2024-Q2")],
        APRIL_METRICS,
    ),
    ("year", "2024"): {
        "a": (3, 18, 2, 1, 26.5),
        "A": APRIL_METRICS["A"],
        None: (4, 18, 2, 2, 23.0),
    },
}
# BM25 IDF weights. Four messages have tokens, averaging four each.
# All contain "zorvexin", one contains "free" and none contains "delivery".
COMMON_WORD = math.log(1 + 0.5 / 4.5)
RARE_WORD = math.log(1 + 3.5 / 1.5)

EXPECTED = {
    channels.activity_rollup: [
        (*period, name, *metrics)
        for period, by_channel in EXPECTED_ROLLUP.items()
        for name, metrics in by_channel.items()
    ],
    channels.activity_daily_trend: [
        ("A", APRIL_2, 1, 1, 0, 1),
        ("a", MARCH_31, 1, 1, 0, 1),
        ("a", APRIL_1, 0, 1, 0, 1),
        ("a", APRIL_2, 2, 3, 0, 3),
    ],
    channels.posting_hours_profile: [
        ("A", 2, 11, 1, 1.0, 0.0),
        ("a", 1, 1, 1, 1 / 3, 10.0),
        ("a", 2, 11, 2, 2 / 3, 4.0),
    ],
    channels.channel_visual_content: [
        ("a", 4, 2, 0.5, 2, 2, 4.0, 7.0),
        ("A", 1, 0, 0.0, 1, 0, None, 0.0),
    ],
    channels.channel_freshness: [
        ("a", 3, 2, at("2024-04-02 08:30"), 670, 2),
        ("b", 1, 1, at("2026-02-03"), -2, None),
        ("silent", 0, 0, None, None, None),
    ],
    landing.channel_renames: [
        (1, "1", at("2026-01-10"), at("2026-01-10"), 1, False),
        (1, "a", at("2026-01-11"), at("2026-01-12"), 2, True),
    ],
    channels.channel_groups_by_shared_photos: [
        ("A", "A", 2),
        ("a", "A", 2),
        ("b", "b", 1),
    ],
    channels.channel_influence_rank: [
        ("A", 1, 1.85 / 3.85),
        ("a", 0, 1 / 3.85),
        ("b", 0, 1 / 3.85),
    ],
    products.top_products_per_channel: [
        ("a", "cup", 1, 2, 0.5),
        ("a", "jar", 2, 2, 0.5),
        ("A", "Cup", 1, 1, 1.0),
    ],
    products.product_monthly_trend: [
        ("cup", "2024-03", 2, 2 / 3, 2),
        ("jar", "2024-03", 1, 1 / 3, 1),
        ("cup", "2024-04", 1, 1 / 3, -1),
        ("jar", "2024-04", 1, 1 / 3, 0),
        ("Cup", "2024-04", 1, 1 / 3, 1),
    ],
    products.product_pairs: [("cup", "jar", 1, 3, 2, 5 / 6)],
    products.views_by_product: [
        ("cup", 2, 1, 110, 55.0),
        ("jar", 2, 1, 20, 10.0),
        ("Cup", 1, 1, 0, 0.0),
    ],
    products.top_messages_per_channel: [
        ("a", 1, 2, 10, TEXTS[2], "jar"),
        ("a", 2, 1, 10, TEXTS[1], "cup,jar"),
        ("a", 3, 5, 4, TEXTS[5], ""),
        ("a", 4, 3, -2, None, ""),
        ("A", 1, 4, 0, TEXTS[4], "Cup"),
    ],
    products.keyword_monthly_trend: [
        ("zorvexin", "2024-03", 1, 1, 10),
        ("zorvexin", "2024-04", 2, 2, 10),
        ("0% o", "2024-04", 1, 1, 0),
    ],
    products.keyword_prices_by_channel: [
        ("a", 3, 3, 7.0, 100.0, 1250.5, 100.0),
        ("A", 1, 0, None, None, None, None),
    ],
    products.frequent_words: [
        *{"zorvexin": 4, "birr": 3, "free": 2, "50": 2}.items(),
        *((word, 1) for word in ("1", "250", "100", "off", "7")),
    ],
    detection.compare_detector_runs: [
        ("cup", 1, 1, 0, 0.5),
        ("jar", 0, 2, 0, 0.0),
        ("Cup", 0, 1, 0, 0.0),
        ("tube", 0, 0, 1, 0.0),
    ],
    detection.confidence_threshold_sweep: [
        (0, 1, "cup", 3, 2, 0.5),
        *((0, percent, "cup", 2, 1, 0.7) for percent in (10, 25)),
        *((0, percent, "cup", 1, 1, 0.9) for percent in (50, 75)),
        (0, 90, "cup", 0, 0, None),
        *((1, percent, "tube", 1, 1, 0.25) for percent in (1, 10)),
        *((1, percent, "tube", 0, 0, None) for percent in (25, 50, 75, 90)),
    ],
    quality.message_id_collisions: [
        (1, 3, "a", 1, 1),
        (4, 2, "A", 0, 1),
        (20, 2, None, 0, 0),
    ],
    quality.reconcile_image_paths: [
        ("lost.jpg", True, False, False),
        *((path, False, True, False) for path in (REPOST, "x_6.png", "y_6.png")),
        *(
            (IMAGE_DIR + path, False, False, True)
            for path, *_ in TABLES["image_files"][1:4]
        ),
    ],
    quality.reconcile_landing_summaries: [
        ("a", 4, 4, "match"),
        ("b", 2, None, "no_summary"),
        ("c", 0, 1, "short"),
    ],
    loading.message_load_audit: [
        ("d/b/1.json", "already_stored", 1, False),
        ("d/b/20.json", "duplicate", 20, False),
        ("d/a/z.json", "inserted", 20, True),
        ("d/a/cut.json", "bad_json", None, False),
        ("d/a/none.json", "no_id", None, False),
        ("d/a/half.json", "bad_id", None, False),
        *((path, "ignored", None, False) for path, *_ in TABLES["message_files"][6:]),
    ],
    loading.image_load_audit: [
        ("ignored", 1, 4),
        ("bad_date", 1, 1),
        ("bad_name", 1, 2),
        ("orphan", 0, 0),
        ("duplicate", 1, 3),
        ("inserted", 1, 0),
    ],
    reports.validate_report_requests: [
        (1, "ok", 2),
        (2, "ok", 100),
        (3, "bad_argument", None),
        (4, "bad_limit", None),
        (5, "ok", None),
        (6, "bad_argument", None),
        (7, "ok", 2),
        (8, "bad_limit", None),
        (9, "unknown_report", None),
        (10, "ok", 100),
    ],
    reports.batch_search_messages: [
        (1, 1, 5, "a", TEXTS[5], 4, None),
        (1, 2, 4, "A", TEXTS[4], 0, at("2024-04-02 08:00")),
        (2, 1, 4, "A", TEXTS[4], 0, at("2024-04-02 08:00")),
    ],
    reports.batch_channel_activity: [
        (5, "A", APRIL_2, 1, 0, 0, 16.0),
        (5, "a", MARCH_31, 1, 10, 1, 27.0),
        (5, "a", APRIL_2, 2, 8, 1, 26.0),
    ],
    reports.batch_top_products: [(7, 1, "cup", 3), (7, 2, "jar", 2)],
    reports.build_search_index: [
        ("zorvexin", 4, 5, 1, 5),
        ("birr", 3, 3, 1, 5),
        ("50", 2, 2, 1, 4),
        *(
            (word, 1, 1, msg_id, msg_id)
            for word, msg_id in {
                "free": 1,
                "1": 1,
                "250": 1,
                "100": 2,
                "off": 4,
                "7": 5,
            }.items()
        ),
    ],
    reports.ranked_message_search: [
        (1, 1, "a", (COMMON_WORD + RARE_WORD) * 2.2 / 2.65),
        (2, 2, "a", COMMON_WORD * 4.4 / 3.2),
        (3, 5, "a", COMMON_WORD * 2.2 / 1.975),
        (4, 4, "A", COMMON_WORD * 2.2 / 1.975),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    for name, data in TABLES.items():
        pq.write_table(
            create_dataframe(spark, schemas.SNAPSHOT_TABLES[name], data).toArrow(),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, folder, query):
    assert_same_rows(rows(query(spark, folder)), EXPECTED[query])


def test_every_request_returns_rows_or_error_status(spark, folder):
    responses = reports.serve_reports_from_marts(spark, folder)
    actual = sorted_rows(
        responses, "request_id", "row_no", "status", "channel_username"
    )
    assert actual == [
        (1, 1, "bad_record", "a"),
        (1, 2, "ok", "A"),
        (2, 1, "ok", "A"),
        (3, 0, "bad_argument", None),
        (4, 0, "bad_limit", None),
        *((5, row_no, "ok", channel) for row_no, channel in enumerate("aAa", 1)),
        (6, 0, "bad_argument", None),
        *((7, row_no, "ok", None) for row_no in (1, 2)),
        (8, 0, "bad_limit", None),
        (9, 0, "unknown_report", None),
        (10, 0, "not_found", None),
    ]


def test_daily_counts_roll_through_current_and_previous_7d_windows(spark):
    messages = create_dataframe(
        spark,
        "channel_username string, date_fk date",
        [("a", date(2024, 3, day)) for day in (1, 1, 15)],
    )
    trend = sorted_rows(
        activity_daily_trend(messages), "date_fk", "messages_7d", "previous_7d"
    )
    assert [row[1:] for row in trend] == [(2, 0)] * 7 + [(0, 2)] * 7 + [(1, 0)]


def test_json_injection_payloads_are_not_staged_or_profiled(spark):
    # Both payloads are intentionally malformed.
    payloads = [
        '{"id":1,"message":"a"}],"closed":true} junk',
        '{"id":2,"message":"b"}],"x":[1',
    ]
    raw = create_dataframe(
        spark,
        schemas.RAW_MESSAGES,
        [(i, "a", None, payload) for i, payload in enumerate(payloads)],
    )
    assert rows(stage_messages(raw)) == rows(payload_key_profile(raw)) == []
