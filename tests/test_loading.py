from datetime import date

import pytest

from feedmart import schemas
from feedmart.functions.times import DateRange
from feedmart.jobs.load import (
    REJECTS,
    backfill_messages,
    load_images,
    load_messages,
    upsert_messages,
)
from feedmart.schemas import CHANNEL_MESSAGE_KEY, MESSAGE_KEY
from tests.builders import (
    RUN_TIME,
    at,
    create_dataframe,
    image_file,
    message_file,
    put_files,
    raw_message,
    rows,
    sorted_rows,
)

# The files from 5.json onwards are intentionally invalid.
FILES = [
    message_file("2024-03-02/alpha/1.json", id=1, date="2024-03-02"),
    message_file("2024-03-01/beta/1.json", id="1", date="2024-03-01T01:30:00+03:00"),
    message_file("misc/alpha/2.json", id=0, message_id=2, date="yesterday"),
    message_file("2024-03-01/alpha/notes.txt", id=3),
    message_file("2024-03-01/alpha/5.json", '{"id": 5'),
    message_file("2024-03-01/alpha/6.json", id="", message_id=None),
    message_file("2024-03-01/alpha/7.json", id=7.5, message_id=7),
]


def test_load_creates_table_reports_counts_and_is_idempotent(spark, warehouse):
    files = create_dataframe(spark, schemas.MESSAGE_FILES, FILES)
    first_run, second_run = (
        load_messages(files, warehouse, RUN_TIME) for _ in range(2)
    )

    assert first_run.counts == {
        "inserted": 2,
        "skipped": 1,
        "rejected": 3,
        "timestamps_replaced": 1,
    }
    assert second_run.counts == {
        "inserted": 0,
        "skipped": 3,
        "rejected": 3,
        "timestamps_replaced": 0,
    }
    assert sorted_rows(warehouse["raw_messages"].read()) == [
        (1, "beta", at("2024-02-29 22:30"), FILES[1][1]),
        (2, "alpha", RUN_TIME, FILES[2][1]),
    ]
    assert sorted_rows(
        warehouse[REJECTS].read(), "file_path", "file_text", "reason"
    ) == [
        (*file[:2], reason)
        for file, reason in zip(FILES[4:], ["bad_json", "no_id", "bad_id"])
    ]


def test_strict_load_writes_nothing_if_any_file_is_invalid(spark, warehouse):
    with pytest.raises(ValueError, match="3 files cannot be loaded"):
        load_messages(
            create_dataframe(spark, schemas.MESSAGE_FILES, FILES),
            warehouse,
            RUN_TIME,
            strict=True,
        )
    assert not warehouse["raw_messages"].exists()


@pytest.mark.parametrize(
    ("key", "messages", "image_channels"),
    [
        (MESSAGE_KEY, [(1, "beta"), (2, "alpha")], ["alpha", "beta"]),
        (CHANNEL_MESSAGE_KEY, [(1, "alpha"), (1, "beta"), (2, "alpha")], ["alpha"]),
    ],
)
def test_key_controls_message_deduplication_and_image_join(
    spark, warehouse, key, messages, image_channels
):
    images = [
        image_file("2024-03-01/alpha/message_1_9.jpg"),
        image_file("2024-03-01/beta/message_2_9.jpg"),
    ]
    load_messages(
        create_dataframe(spark, schemas.MESSAGE_FILES, FILES), warehouse, RUN_TIME, key
    )
    load_images(create_dataframe(spark, schemas.IMAGE_FILES, images), warehouse, key)
    assert (
        sorted_rows(warehouse["raw_messages"].read(), "message_id", "channel_username")
        == messages
    )
    assert sorted_rows(warehouse["raw_images"].read(), "channel_username") == [
        (name,) for name in image_channels
    ]


def test_image_load_counts_every_file_by_status(spark, lake, warehouse):
    warehouse["raw_messages"].append(
        create_dataframe(spark, schemas.RAW_MESSAGES, [raw_message(7)])
    )
    paths = [
        "2024-1-5/c/photo_007_x.png",
        "2024-1-5/c/m_7_1.JPG",
        "misc/c/m_7_1.jpg",
        "2024-1-5/c/m_7.jpg",
    ]
    put_files(lake.image_folder, dict.fromkeys([*paths, "2024-1-5/c/m_8_1.jpg"], b""))
    first_run, second_run = (
        load_images(lake.image_listing(), warehouse) for _ in range(2)
    )

    skip_counts = {"ignored": 1, "bad_date": 1, "bad_name": 1, "orphan": 1}
    assert first_run.counts == {
        **skip_counts,
        "duplicate": 0,
        "inserted": 1,
        "skipped": 4,
    }
    assert second_run.counts == {
        **skip_counts,
        "duplicate": 1,
        "inserted": 0,
        "skipped": 5,
    }
    assert rows(warehouse["raw_images"].read()) == [
        (f"data/raw/images/{paths[0]}", 7, "c", date(2024, 1, 5))
    ]


def test_backfill_reads_only_date_range_and_rejects_invalid_utf8(lake, warehouse):
    # The last file intentionally contains an invalid UTF-8 byte.
    files = {"2024-02-29/a/1.json": '{"id": 1}', "2024-3-1/b/1.json": '{"id": 1}'}
    put_files(
        lake.message_folder,
        files | {"2024-03-01/a/2.json": b'{"id": 2, "text": "\xff"}'},
    )
    result = backfill_messages(
        lake, warehouse, DateRange(date(2024, 3, 1), date(2024, 3, 1)), RUN_TIME
    )
    assert rows(result.rows, "message_id", "file_path") == [(1, "2024-3-1/b/1.json")]
    assert rows(warehouse[REJECTS].read(), "reason", "file_text") == [
        ("bad_json", '{"id": 2, "text": "�"}')
    ]


def test_upsert_updates_payload_preserves_timestamp_and_is_idempotent(spark, warehouse):
    table = warehouse["raw_messages"]
    existing_rows = [
        raw_message(1, message="old"),
        raw_message(2, message="same", views=3),
        raw_message(3, None, message="x"),
    ]
    table.append(create_dataframe(spark, schemas.RAW_MESSAGES, existing_rows))
    files = [
        message_file(
            "d/alpha/1.json",
            landed="2026-01-11",
            id=1,
            date="2020-01-01",
            message="new",
        ),
        message_file("e/alpha/1.json", landed="2026-01-10", id=1, message="older edit"),
        message_file(
            "d/beta/1.json", landed="2026-01-12", id=1, message="another channel"
        ),
        message_file("d/alpha/2.json", id=2, text="same", views="3"),
        message_file("d/alpha/3.json", id=3, message="stored without a channel"),
        message_file("d/alpha/4.json", id=4),
    ]
    first_run, second_run = (
        upsert_messages(
            create_dataframe(spark, schemas.MESSAGE_FILES, files), warehouse, RUN_TIME
        )
        for _ in range(2)
    )

    assert first_run.counts == {"inserted": 1, "updated": 1, "rejected": 0}
    assert second_run.counts == {"inserted": 0, "updated": 0, "rejected": 0}
    updated_row = (*existing_rows[0][:3], files[0][1])
    inserted_row = (4, "alpha", RUN_TIME, files[5][1])
    assert sorted_rows(table.read()) == [updated_row, *existing_rows[1:], inserted_row]
