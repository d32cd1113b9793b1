"""Streaming recovery tests: feed each stream a full table in shuffled batches, fail it mid-batch, then restart it."""

import os
import random
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmart import schemas
from feedmart.detectors.tiles import make_colour_tile_loader
from feedmart.jobs.load import REJECTS, load_messages
from feedmart.plans import landing_sql, loading_sql, reports_sql, steps_sql
from feedmart.plans.inputs import Inputs
from feedmart.sources.warehouse import Table, Warehouse
from feedmart.streaming import detections, loads, posts, reports
from feedmart.streaming.runner import (
    stream_image_files,
    stream_message_files,
    read_parquet_stream,
)
from tests import brute_force
from tests.builders import (
    RED,
    RUN_TIME,
    at,
    create_dataframe,
    load_model,
    make_tile_image,
    put_files,
    raw_message,
    rows,
    sorted_rows,
)
from tests.crosscheck import assert_matches_sql, assert_same_rows


@pytest.fixture
def data(spark, snapshot) -> Inputs:
    return Inputs(spark, snapshot)


@pytest.fixture
def replay(data, tmp_path, monkeypatch):
    """Run a stream over three batches, failing the second right after it commits to `fail_after_table`."""

    def run(
        start, tables: list[str], fail_after_table: str, ordered_by: str | None = None
    ):
        batches = {
            name: split_into_batches(pq.read_table(data.path(name)), ordered_by)
            for name in tables
        }

        def feed_batch(batch_id: int) -> list:
            for name in tables:
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    batches[name][batch_id], tmp_path / name / f"{batch_id}.parquet"
                )
            return [
                read_parquet_stream(
                    data.spark,
                    str(tmp_path / name),
                    schemas.SNAPSHOT_TABLES[name],
                    files_per_batch=1,
                )
                for name in tables
            ]

        def commit_then_fail(table, version, commit=Table.commit):
            commit(table, version)
            if table.path.endswith(fail_after_table):
                raise InterruptedError

        start(*feed_batch(0))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "commit", commit_then_fail)
            start(*feed_batch(1))
        return start(*feed_batch(2))

    return run


def split_into_batches(table, ordered_by: str | None) -> list:
    if ordered_by:
        values = table[ordered_by].to_pylist()
        distinct_values = sorted(set(values))
        batch_ids = [
            3 * distinct_values.index(value) // len(distinct_values) for value in values
        ]
    else:
        batch_ids = random.Random(len(table)).choices(range(3), k=len(table))
    return [
        table.filter([batch_id == target_id for batch_id in batch_ids])
        for target_id in range(3)
    ]


def test_messages_load_in_arrival_order(data, replay):
    warehouse = data.warehouse("raw_messages")

    def start(files):
        loads.load_message_stream(files, warehouse, RUN_TIME)

    replay(start, ["message_files"], "raw_messages", ordered_by="modified_at")
    assert_matches_sql(
        warehouse["raw_messages"].read(),
        loading_sql.MESSAGES_LOADED_IN_ARRIVAL_ORDER,
        data.folder,
    )
    assert_matches_sql(
        warehouse[REJECTS].read(), steps_sql.REJECTED_MESSAGE_FILES, data.folder
    )


def test_images_stay_pending_until_their_messages_arrive(data, replay):
    warehouse = data.warehouse("raw_messages", "raw_images")

    def start(messages, images):
        loads.load_file_streams(messages, images, warehouse, RUN_TIME)

    replay(start, ["message_files", "image_files"], "raw_images")
    added = warehouse["raw_images"].read(after=1)
    assert_matches_sql(added, loading_sql.IMAGES_ADDED_AFTER_MESSAGES, data.folder)


def test_current_posts(data, warehouse, replay):
    result = replay(
        lambda stream: posts.update_current_posts(stream, warehouse),
        ["feed_posts"],
        posts.CURRENT_POSTS_TABLE,
    )
    assert_matches_sql(result, landing_sql.CURRENT_POSTS, data.folder)


def test_channel_activity(data, warehouse, replay):
    def start(messages):
        return reports.update_channel_activity(messages, warehouse)

    result = replay(start, ["raw_messages"], reports.CHANNEL_ACTIVITY_TABLE)
    assert_matches_sql(result, reports_sql.ALL_CHANNEL_ACTIVITY, data.folder)


@pytest.mark.parametrize(
    "dies_after", [reports.PRODUCT_COUNTS_TABLE, reports.CURRENT_DETECTIONS_TABLE]
)
def test_product_counts(data, warehouse, replay, dies_after):
    def start(detection_stream):
        return reports.update_product_counts(
            detection_stream, data.messages(), warehouse
        )

    assert_matches_sql(
        replay(start, ["raw_detections"], dies_after),
        reports_sql.PRODUCT_RANKING,
        data.folder,
    )


def test_keyword_alerts(data, warehouse, replay):
    def start(messages):
        return reports.raise_keyword_alerts(
            messages, data["report_requests"], warehouse
        )

    assert_matches_sql(
        replay(start, ["raw_messages"], reports.KEYWORD_ALERTS_TABLE),
        reports_sql.KEYWORD_ALERTS,
        data.folder,
    )


def test_images_are_scored_exactly_once(data, warehouse, replay):
    def start(files):
        return detections.score_image_stream(
            files, warehouse, make_colour_tile_loader(data["object_classes"])
        )

    result = replay(start, ["image_files"], detections.SCORED_IMAGES_TABLE)

    classes = brute_force.read(data.folder, "object_classes")
    expected = []
    unreadable = []
    for file in brute_force.read(data.folder, "image_files"):
        path = brute_force.IMAGE_PATH_PREFIX + file["file_path"]
        boxes = (
            brute_force.boxes(file["file_bytes"], classes)
            if path.endswith((".jpg", ".png"))
            else []
        )
        unreadable += [(path,)] if boxes is None else []
        for name, count in Counter(box[2] for box in boxes or []).items():
            expected.append(
                (path, name, count, next(box[3] for box in boxes if box[2] == name))
            )
    assert_same_rows(rows(result), expected)
    assert_same_rows(rows(detections.get_unreadable_images(warehouse)), unreadable)


def test_newer_orphaned_detection_retracts_product_count(spark, warehouse, tmp_path):
    def ingest(*records):
        create_dataframe(spark, schemas.RAW_DETECTIONS, list(records)).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        stream = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schemas.RAW_DETECTIONS
        )
        return rows(
            reports.update_product_counts(
                stream,
                create_dataframe(spark, "message_id bigint", [(1,), (2,)]),
                warehouse,
            )
        )

    assert ingest() == []
    assert ingest((1, "a", "cup", 0.5, at("2025-01-02"))) == [("cup", 1, 1)]
    assert ingest((9, "a", "cup", 0.1, at("2025-01-03"))) == []
    assert ingest((2, "a", "cup", 0.9, at("2025-01-01"))) == []


def test_streams_load_and_score_files_from_data_lake(lake, warehouse):
    def load_new_files() -> list[tuple]:
        loads.load_file_streams(
            stream_message_files(lake), stream_image_files(lake), warehouse, RUN_TIME
        )
        return rows(warehouse["raw_images"].read(), "image_path", "channel_username")

    def score_images() -> list[tuple]:
        return sorted_rows(
            detections.score_image_stream(
                stream_image_files(lake), warehouse, load_model
            )
        )

    name = "2019-01-01/a b+100%é/message_1_7.jpg"
    assert score_images() == []
    put_files(lake.image_folder, {name: make_tile_image(RED)})
    assert load_new_files() == []
    put_files(
        lake.message_folder,
        {"2019-01-01/c/1.json": '{"id": 1}', "2019-01-01/c/old/2.json": '{"id": 2}'},
    )
    assert load_new_files() == [(f"data/raw/images/{name}", "a b+100%é")]
    assert rows(warehouse["raw_messages"].read(), "message_id") == [(1,)]
    assert rows(warehouse[loads.PENDING_IMAGES_TABLE].read()) == []
    assert score_images() == [(f"data/raw/images/{name}", "bottle", 1, 1.0)]


def backdate_files(folder, days: int = 400) -> None:
    for path in Path(folder).rglob("*"):
        os.utime(path, (time.time() - days * 86_400,) * 2)


def test_year_old_files_are_ingested_after_restart(spark, warehouse, tmp_path):
    def ingest(message_id: int, age_days: int) -> list[tuple]:
        batch_dir = tmp_path / "inbox" / str(message_id)
        create_dataframe(
            spark, schemas.RAW_MESSAGES, [raw_message(message_id, message="hi")]
        ).write.parquet(str(batch_dir))
        backdate_files(batch_dir, age_days)
        stream = read_parquet_stream(spark, str(batch_dir.parent), schemas.RAW_MESSAGES)
        return rows(
            reports.update_channel_activity(stream, warehouse), "total_messages"
        )

    assert [ingest(1, 0), ingest(2, 400)] == [[(1,)], [(2,)]]


def test_stream_matches_batch_load_for_old_hidden_empty_and_corrected_files(
    spark, lake, warehouse
):
    def read_tables(source: Warehouse) -> list:
        return [sorted_rows(source[name].read()) for name in ("raw_messages", REJECTS)]

    batch = Warehouse(spark, f"{warehouse.root} in batches")
    late = {
        "2019-01-01/_c/3.json": '{"id": 3}',
        "2019-01-01/c/.4.json": '{"id": 4}',
        "2019-01-01/c/5.json": "",
    }
    for files, age in [
        ({"d/c/1.json": '{"id": 1}', "d/c/2.json": "{"}, 0),
        (late | {"d/c/2.json": '{"id": 2}'}, 400),
    ]:
        put_files(lake.message_folder, files)
        backdate_files(lake.message_folder, age)
        loads.load_message_stream(stream_message_files(lake), warehouse, RUN_TIME)
        load_messages(lake.message_files(), batch, RUN_TIME)
    assert read_tables(warehouse) == read_tables(batch) and [
        len(table) for table in read_tables(batch)
    ] == [4, 2]
