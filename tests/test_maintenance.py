from collections import Counter

import pytest

from feedmart import schemas
from feedmart.jobs import deliver, maintain
from feedmart.jobs.build import build_star_schema
from feedmart.jobs.catch_up import catch_up
from feedmart.jobs.load import REJECTS
from feedmart.jobs.refresh import run_daily_pipeline
from feedmart.operators.marts import MARTS
from feedmart.plans import maintenance
from feedmart.sources.lake import FolderLake
from feedmart.sources.warehouse import Table, Warehouse
from tests import brute_force
from tests.builders import (
    GREEN,
    RED,
    RUN_TIME,
    WHITE,
    at,
    read_files,
    create_dataframe,
    image_file,
    load_model,
    message_file,
    make_tile_image,
    post,
    rows,
    sorted_rows,
)
from tests.small_star import populate_warehouse

FIRST, SECOND = "2026-01-10", "2026-01-11"
RUNS = {
    FIRST: [
        post(0, scraped=FIRST),
        post(
            1, "beta", "as first seen", FIRST, 2, photo_id=7, photo=make_tile_image(RED)
        ),
        post(2, scraped=FIRST, photo_id=8, photo=make_tile_image(WHITE)),
        post(3, text=None, scraped=FIRST, photo_id=9),
        post(5, "untracked", scraped=FIRST, channel_id=3),
    ],
    SECOND: [
        post(1, "beta", "edited", SECOND, 2, photo_id=7, photo=make_tile_image(GREEN)),
        post(
            1,
            text="another channel's",
            scraped=SECOND,
            photo_id=6,
            photo=make_tile_image(GREEN),
        ),
        post(2, scraped=SECOND, photo_id=8, photo=make_tile_image(RED, GREEN)),
        post(3, scraped=SECOND, photo_id=9, photo=b"cut"),
        post(5, scraped=SECOND),
    ],
}


def fail_before_commit(table_name: str, patch) -> None:
    def commit_or_raise(table, version, original_commit=Table.commit):
        if table.path.endswith(table_name):
            raise InterruptedError
        original_commit(table, version)

    patch.setattr(Table, "commit", commit_or_raise)


def test_catch_up_matches_daily_runs(spark, lake, warehouse, tmp_path):
    def collect_state(source_lake: FolderLake, source_warehouse: Warehouse) -> list:
        table_names = (*schemas.RAW_TABLES, *MARTS, REJECTS)
        table_rows = [
            sorted_rows(source_warehouse[name].read().drop("modified_at"))
            for name in table_names
        ]
        return [read_files(source_lake.root), *table_rows]

    channels = create_dataframe(
        spark, schemas.TRACKED_CHANNELS, [("alpha",), ("beta",)]
    )
    daily_storage = FolderLake(spark, str(tmp_path / "daily lake")), Warehouse(
        spark, str(tmp_path / "daily")
    )
    for day, posts in RUNS.items():
        run_daily_pipeline(
            create_dataframe(spark, schemas.FEED_POSTS, posts),
            channels,
            *daily_storage,
            load_model,
            at(day),
        )

    feed = create_dataframe(
        spark, schemas.FEED_POSTS, [*RUNS[SECOND], *RUNS[FIRST]] * 2
    )
    first_run, second_run = (
        catch_up(feed, channels, lake, warehouse, load_model) for _ in range(2)
    )

    assert collect_state(lake, warehouse) == collect_state(*daily_storage)
    assert sorted_rows(first_run.rows) == [(at(FIRST), 3, 2, 1), (at(SECOND), 1, 2, 3)]
    assert second_run.counts == {"messages": 0, "images": 0, "detections": 0}


def test_catch_up_on_full_feed_matches_brute_force(spark, snapshot):
    assert sorted_rows(maintenance.catch_up_missed_runs(spark, snapshot)) == sorted(
        brute_force.replay_feed_runs(snapshot)
    )


def test_interrupted_purge_completes_on_retry_and_deletes_dependent_rows(
    spark, warehouse, monkeypatch
):
    files = [
        message_file(path)
        for path in ("d/alpha_med/1.json", "d/beta/old/6.json", "d/loose.json")
    ]
    populate_warehouse(warehouse)["message_files"].append(
        create_dataframe(spark, schemas.MESSAGE_FILES, files)
    )
    channels = create_dataframe(
        spark, schemas.TRACKED_CHANNELS, [("alpha_med",), ("alpha_med",), ("BETA",)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit("raw_images", patch)
        maintain.purge_untracked_channels(warehouse, warehouse, channels, RUN_TIME)
    maintain.purge_untracked_channels(warehouse, warehouse, channels, RUN_TIME)

    assert sorted_rows(warehouse["message_files"].read(), "file_path") == [
        ("d/alpha_med/1.json",),
        ("d/loose.json",),
    ]
    assert sorted_rows(warehouse["raw_messages"].read(), "message_id") == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]
    assert sorted_rows(warehouse["raw_images"].read(), "image_path") == [("a",), ("d",)]
    assert sorted_rows(warehouse["raw_detections"].read(), "image_path") == [("a",)] * 3
    assert rows(warehouse["dim_channels"].read(), "channel_username") == [
        ("alpha_med",)
    ]


def test_relocated_image_detections_match_brute_force(spark, snapshot):
    counts_after = Counter(row[1] for row in brute_force.enrich(snapshot)[1])
    counts_before = Counter(
        row["image_path"] for row in brute_force.read(snapshot, "raw_detections")
    )
    lake_paths = {
        brute_force.IMAGE_PATH_PREFIX + row["file_path"]
        for row in brute_force.read(snapshot, "image_files")
    }
    expected = []
    for path, message_id, *_ in (
        row.values() for row in brute_force.read(snapshot, "raw_images")
    ):
        should_relocate = path.lstrip("/").startswith(brute_force.IMAGE_PATH_PREFIX)
        new_path = path.replace(
            brute_force.IMAGE_PATH_PREFIX, "media/channel photos/", should_relocate
        )
        expected.append(
            (
                new_path,
                message_id,
                path,
                path.lstrip("/") in lake_paths,
                counts_after[path],
                counts_after[path] - counts_before[path],
            )
        )
    assert sorted_rows(maintenance.relocate_image_lake(spark, snapshot)) == sorted(
        expected
    )


def test_relocation_rejects_collisions_and_rewrites_paths_once_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    def relocate(old_prefix: str, new_prefix: str):
        image_files = create_dataframe(
            spark,
            schemas.IMAGE_FILES,
            [image_file("1.jpg", make_tile_image(RED)), image_file("../out.jpg")],
        )
        lake = FolderLake(spark, str(tmp_path / "lake"), images_at=new_prefix)
        return maintain.relocate_images(
            image_files, old_prefix, lake, warehouse, load_model, RUN_TIME
        )

    images = [
        (path, 1, None, None)
        for path in ("//old/1.jpg", "//old/1.jpg", "old/2.jpg", "older/2.jpg")
    ]
    warehouse["raw_images"].append(create_dataframe(spark, schemas.RAW_IMAGES, images))
    with pytest.raises(ValueError, match="older/2.jpg"):
        relocate("old", "older")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit("raw_detections", patch)
        relocate("old/", "old/new")

    counts = relocate("old", "old/new").counts
    assert counts == {
        "copied": 1,
        "inserted": 1,
        "detected": 1,
        "empty": 0,
        "failed": 0,
        "missing": 2,
    }
    expected_paths = [
        "//old/new/1.jpg",
        "//old/new/1.jpg",
        "old/new/2.jpg",
        "older/2.jpg",
    ]
    assert [
        path for path, *_ in sorted_rows(warehouse["raw_images"].read())
    ] == expected_paths


def test_release_quarantines_invalid_facts_and_is_unchanged_by_failed_release(
    spark, warehouse
):
    release = Warehouse(spark, f"{warehouse.root} released")
    populate_warehouse(warehouse)["raw_detections"].append(
        create_dataframe(spark, schemas.RAW_DETECTIONS, [(6, "e", None, 7.0, None)])
    )
    build_star_schema(warehouse, RUN_TIME)
    counts = deliver.release_marts(warehouse, release).counts
    warehouse["dim_channels"].append(warehouse["dim_channels"].read())
    with pytest.raises(deliver.DataQualityError, match="unique of dim_channels"):
        deliver.release_marts(warehouse, release)

    assert (
        counts == {name: release[name].read().count() for name in counts}
        and counts["fct_messages"] == 3
    )
    assert sorted_rows(
        release["quarantined_fct_messages"].read(), "message_id", "reasons"
    ) == [
        (3, "photo_without_image"),
        (6, "negative_views"),
        (7, "no_date"),
        (8, "no_channel"),
    ]
    assert rows(release["quarantined_fct_image_detections"].read(), "reasons") == [
        ("no_class,parent_failed",)
    ]
