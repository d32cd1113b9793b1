import json
from functools import partial

import pytest

from feedmart import schemas
from feedmart.cli import main
from feedmart.jobs import load
from feedmart.jobs.refresh import run_daily_pipeline, refresh_warehouse
from feedmart.operators.marts import MARTS
from feedmart.plans import refresh, star_sql
from feedmart.plans.inputs_sql import STAR
from feedmart.sources.lake import FolderLake, TableLake
from feedmart.sources.warehouse import Table, Warehouse
from tests import brute_force
from tests.builders import (
    CLASSES,
    RED,
    RUN_TIME,
    create_dataframe,
    image_file,
    load_model,
    message_file,
    make_tile_image,
    post,
    sorted_rows,
)
from tests.crosscheck import assert_matches_sql

TABLES = (*schemas.RAW_TABLES, *MARTS)
FACTS_SQL = f"""
WITH {STAR}
SELECT message_id, channel_username, utc_day AS date_fk, m.message_length, m.message_views, num_images_attached,
       (SELECT count(*) FROM fct_image_detections d WHERE d.message_id = m.message_id) AS detections,
       m.has_image_attachment
FROM messages m JOIN fct_messages USING (message_id)
"""


@pytest.fixture(scope="module")
def refreshed(snapshot, tmp_path_factory) -> str:
    return brute_force.refreshed(snapshot, tmp_path_factory.mktemp("expected"))


def test_refresh_matches_brute_force(spark, snapshot, refreshed):
    expected_sql = f"SELECT * EXCLUDE (has_image_attachment) FROM ({FACTS_SQL})"
    assert_matches_sql(
        refresh.refresh_warehouse(spark, snapshot), expected_sql, refreshed
    )


def test_resumed_refresh_row_counts_match_brute_force(spark, snapshot, refreshed):
    expected = [
        (name, len(brute_force.query(getattr(star_sql, name.upper()), refreshed)), None)
        for name in MARTS
    ]
    for name in schemas.RAW_TABLES:
        count_after, count_before = (
            len(brute_force.read(data_dir, name)) for data_dir in (refreshed, snapshot)
        )
        expected.append((name, count_after, count_after - count_before))
    assert sorted_rows(refresh.resume_stopped_refresh(spark, snapshot)) == sorted(
        expected
    )


def test_daily_run_matches_brute_force(spark, snapshot, tmp_path):
    expected_sql = f"""
    SELECT channel_username, date_fk, count(*) AS total_messages,
           count(*) FILTER (has_image_attachment) AS messages_with_images, avg(message_length) AS avg_message_length,
           sum(num_images_attached)::BIGINT AS images, sum(detections)::BIGINT AS detections
    FROM ({FACTS_SQL}) GROUP BY ALL
    """
    expected_dir = brute_force.refreshed(
        brute_force.landed(snapshot, tmp_path), tmp_path
    )
    assert_matches_sql(
        refresh.daily_run_from_feed(spark, snapshot), expected_sql, expected_dir
    )


@pytest.fixture
def small_lake(spark) -> TableLake:
    messages = [
        message_file("2026-01-05/c/1.json", id=1, date="2026-01-05", media_type="photo")
    ]
    images = [image_file("2026-01-05/c/message_1_7.jpg", make_tile_image(RED))]
    return TableLake(
        create_dataframe(spark, schemas.MESSAGE_FILES, messages),
        create_dataframe(spark, schemas.IMAGE_FILES, images),
    )


def test_stage_failure_skips_downstream_stages(small_lake, warehouse):
    with pytest.raises(Exception, match="no-such-weights"):
        refresh_warehouse(
            small_lake, warehouse, partial(open, "no-such-weights"), RUN_TIME
        )
    assert [name for name in TABLES if warehouse[name].exists()] == [
        "raw_messages",
        "raw_images",
    ]


def test_refresh_recovers_from_interruptions_between_write_and_commit(
    small_lake, warehouse, monkeypatch
):
    def read_tables(source: Warehouse) -> list:
        return [sorted_rows(source[name].read()) for name in TABLES]

    baseline_warehouse = Warehouse(warehouse.spark, f"{warehouse.root} unbroken")
    refresh_warehouse(small_lake, baseline_warehouse, load_model, RUN_TIME)
    original_commit = Table.commit
    tables_to_fail = {"raw_messages", "raw_images", "raw_detections", "fct_messages"}

    def fail_first_commit(table, version):
        name = table.path.rpartition("/")[2]
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise InterruptedError
        original_commit(table, version)

    monkeypatch.setattr(Table, "commit", fail_first_commit)
    while tables_to_fail:
        with pytest.raises(InterruptedError):
            refresh_warehouse(small_lake, warehouse, load_model, RUN_TIME)
    refresh_warehouse(small_lake, warehouse, load_model, RUN_TIME)
    assert read_tables(warehouse) == read_tables(baseline_warehouse)


def test_daily_run_is_idempotent_and_does_not_copy_loaded_payloads(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_pipeline() -> tuple:
        run_daily_pipeline(
            feed_df,
            create_dataframe(spark, schemas.TRACKED_CHANNELS, [("alpha",)]),
            lake,
            warehouse,
            load_model,
            RUN_TIME,
        )
        tables = {
            name: sorted_rows(warehouse[name].read())
            for name in (*TABLES, load.REJECTS, "detection_audit")
        }
        return tables, sorted_rows(lake.message_files())

    def spy_scratch_copy(df, label, original=load.scratch_copy):
        copied_files.extend(
            sorted_rows(df, "file_name") if "raw_json" in df.columns else ()
        )
        return original(df, label)

    lake = FolderLake(spark, str(tmp_path / "lake"), "in/posts", "in/our photos")
    copied_files = []
    feed_df = create_dataframe(
        spark,
        schemas.FEED_POSTS,
        [post(0), post(1, photo_id=7, photo=make_tile_image(RED))],
    )
    first_run = run_pipeline()
    monkeypatch.setattr(load, "scratch_copy", spy_scratch_copy)
    assert (
        run_pipeline() == first_run
        and copied_files == [("0.json",)]
        and len(first_run[0][load.REJECTS]) == 1
    )
    assert [row[1] for row in first_run[0]["raw_detections"]] == [
        "in/our photos/2024-03-01/alpha/message_1_7.jpg"
    ]


def test_cli_runs_end_to_end_from_feed_to_reports_and_checks(
    spark, lake, warehouse, tmp_path, capsys
):
    def run_cli(*args: str, exit_code: int = 0) -> list[dict]:
        assert (
            main(["--lake", lake.root, "--warehouse", warehouse.root, *args], spark)
            == exit_code
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    def write_input(name: str, schema: str, data: list[tuple]) -> list[str]:
        create_dataframe(spark, schema, data).write.parquet(str(tmp_path / name))
        return [f"--{name}", str(tmp_path / name)]

    input_args = [
        *write_input(
            "feed",
            schemas.FEED_POSTS,
            [post(1, text="50% off", photo_id=7, photo=make_tile_image(RED)), post(2)],
        ),
        *write_input("channels", schemas.TRACKED_CHANNELS, [("alpha",)]),
        *write_input("colour-model", schemas.OBJECT_CLASSES, CLASSES),
    ]
    first_run = run_cli("daily", *input_args)
    second_run = run_cli("daily", *input_args)

    assert [stage.get("inserted") for stage in first_run] == [None, 2, 1, 1, None]
    assert [stage.get("inserted") for stage in second_run] == [
        None,
        0,
        0,
        0,
        None,
    ] and second_run[-1] == first_run[-1]
    assert run_cli("compact", "fct_messages") == [{"job": "compact", "rows": 2}]
    zero_counts = {"inserted": 0, "updated": 0, "deleted": 0, "findings_revised": 0}
    assert run_cli("build", "--incremental") == [
        {"job": "update_star_schema", **zero_counts}
    ]
    assert run_cli("top-products") == [
        {"detected_object_class": "bottle", "detection_count": 1}
    ]
    assert [day["total_messages"] for day in run_cli("channel-activity", "ALPHA")] == [
        2
    ]
    assert (
        run_cli("channel-activity", "ALPHA", "--dates", "2024-03-02", "2024-03-31")
        == []
    )
    assert [row["message_id"] for row in run_cli("search", "0% o", "--literal")] == [1]
    assert run_cli("index")[0]["messages"] == 2
    assert [row["message_id"] for row in run_cli("best-matches", "HELLO there")] == [2]
    with pytest.raises(SystemExit, match="2"):
        run_cli("search", "x")
    assert run_cli("follow") == []
    assert run_cli("check") == [
        {"job": "check_warehouse", "checks": 29, "failed": 0, "passed": True}
    ]
    assert run_cli("release", str(tmp_path / "release"))[0]["fct_messages"] == 2
    requests_path = write_input(
        "requests", schemas.REPORT_REQUESTS, [(1, "top_products", None, None)]
    )[1]
    assert [
        row["detected_object_class"] for row in run_cli("answer", requests_path)
    ] == ["bottle"]
    assert run_cli("relocate", "photos", *input_args[-2:])[0]["copied"] == 1
    warehouse["raw_images"].append(warehouse["raw_images"].read())
    assert run_cli("check", exit_code=1)[0]["check_name"] == "unique"
