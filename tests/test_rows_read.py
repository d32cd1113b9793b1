"""Test how often table-rewriting jobs scan their tables, and that data skipping does not affect results."""

from collections import Counter

import pytest

from feedmart import schemas
from feedmart.jobs.build import build_message_facts
from feedmart.jobs.maintain import purge_untracked_channels
from feedmart.jobs.merge import merge_message_facts
from feedmart.operators import joins
from feedmart.operators.joins import Keys
from feedmart.sources import warehouse as storage
from feedmart.sources.hadoop import HadoopPath
from tests.builders import (
    RUN_TIME,
    create_dataframe,
    message_file,
    raw_message,
    sorted_rows,
)


@pytest.fixture(params=["few keys", "many keys"])
def any_number_of_keys(request, monkeypatch):
    if request.param == "many keys":
        monkeypatch.setattr(joins, "_FEW_KEYS", 0)


@pytest.fixture
def searched(monkeypatch) -> Counter:
    """Count how many times each data file is scanned for a key lookup."""
    scan_counts = Counter()

    def spy_having_keys(df, keys):
        scan_counts.update(df.inputFiles())
        return joins.having_keys(df, keys)

    monkeypatch.setattr(storage, "having_keys", spy_having_keys)
    return scan_counts


def add_file(warehouse, table_name: str, *data: tuple) -> str:
    df = create_dataframe(
        warehouse.spark, schemas.SNAPSHOT_TABLES[table_name], list(data)
    ).coalesce(1)
    (file_path,) = warehouse[table_name].append(df).rows.inputFiles()
    return file_path


def purge_all_but_alpha(warehouse) -> None:
    channels_df = create_dataframe(
        warehouse.spark, schemas.TRACKED_CHANNELS, [("alpha",), ("alpha",), (None,)]
    )
    purge_untracked_channels(warehouse, warehouse, channels_df, RUN_TIME)


def test_purge_scans_only_candidate_files_and_matches_null_and_duplicate_keys(
    warehouse, searched, any_number_of_keys
):
    # Synthetic data. Candidate files contain no untracked channels but share keys with rows from untracked channels.
    untracked = message_file("d/beta/1.json")
    tracked = message_file("d/alpha/2.json")
    add_file(warehouse, "message_files", untracked, untracked, message_file(None))
    add_file(warehouse, "message_files", untracked, tracked)
    add_file(warehouse, "message_files", tracked)
    add_file(
        warehouse,
        "raw_messages",
        raw_message(1, "beta"),
        raw_message(None, "beta"),
        raw_message(2),
    )
    add_file(
        warehouse,
        "raw_images",
        ("a", 2, "beta", None),
        (None, 2, "beta", None),
        ("b", 2, "alpha", None),
    )
    add_file(warehouse, "raw_images", ("c", 1, "alpha", None), ("d", None, None, None))
    candidate_files = [
        add_file(
            warehouse,
            "raw_messages",
            raw_message(1),
            raw_message(None),
            raw_message(3, None),
        ),
        add_file(
            warehouse, "raw_images", ("a", 3, "alpha", None), (None, 3, "alpha", None)
        ),
        add_file(
            warehouse,
            "raw_detections",
            (2, "a", "cup", 0.5, None),
            (None, None, "cup", 0.5, None),
        ),
    ]
    id_only_match_file = add_file(
        warehouse,
        "raw_detections",
        (1, "b", "cup", 0.5, None),
        (2, "b", "cup", 0.5, None),
    )

    purge_all_but_alpha(warehouse)

    assert sorted_rows(warehouse["message_files"].read(), "file_path") == [
        (None,),
        tracked[:1],
        tracked[:1],
    ]
    assert sorted_rows(warehouse["raw_messages"].read(), "message_id") == [(2,), (3,)]
    assert sorted_rows(warehouse["raw_images"].read(), "image_path") == [("b",), ("d",)]
    assert sorted_rows(
        warehouse["raw_detections"].read(), "message_id", "image_path"
    ) == [(None, None), (2, "b")]
    assert not warehouse["image_files"].exists()
    assert searched == Counter(
        [*candidate_files, id_only_match_file, id_only_match_file]
    )


def test_purge_builds_one_filter_per_key_set_without_count_actions(
    spark, warehouse, monkeypatch
):
    def spy_may_be_among(keys, *columns, original=joins.may_be_among, **kwargs):
        filter_columns.append(columns)
        return original(keys, *columns, **kwargs)

    filter_columns = []
    add_file(warehouse, "raw_messages", raw_message(1, "beta"), raw_message(2))
    add_file(warehouse, "raw_images", ("a", 1, "beta", None))
    add_file(warehouse, "raw_detections", (1, "a", "cup", 0.5, None))
    monkeypatch.setattr(joins, "_FEW_KEYS", 0)
    monkeypatch.setattr(joins, "may_be_among", spy_may_be_among)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("rows were read only to count them"),
    )

    purge_all_but_alpha(warehouse)

    assert filter_columns == [("message_id",), ("image_path",)]
    assert sorted_rows(warehouse["raw_detections"].read()) == []


def test_delete_ignores_matched_files_from_other_tables(spark, warehouse):
    other_table_file = add_file(
        warehouse, "raw_images", ("a", 1, "beta", None), ("b", 3, "beta", None)
    )
    add_file(warehouse, "raw_messages", raw_message(1), raw_message(2))
    warehouse["raw_messages"].delete(
        Keys.of(create_dataframe(spark, "message_id bigint", [(1,)])).found(
            [other_table_file]
        )
    )
    assert sorted_rows(warehouse["raw_messages"].read(), "message_id") == [(2,)]


def test_merge_looks_up_facts_once_and_preserves_null_and_duplicate_ids(
    warehouse, searched, any_number_of_keys
):
    # Synthetic posts. One ID has facts in two monthly partitions, and a third partition is unchanged.
    posts = [
        (1, "2024-01-05"),
        (1, "2024-02-05"),
        (None, "2024-02-05"),
        (2, "2024-03-05"),
    ]
    add_file(
        warehouse,
        "raw_messages",
        *(raw_message(message_id, time=day, text="hello") for message_id, day in posts)
    )
    build_message_facts(warehouse, RUN_TIME)
    fact_table = warehouse["fct_messages"]
    initial_files = set(fact_table.read().inputFiles())
    add_file(
        warehouse,
        "raw_messages",
        raw_message(3, None, text="new"),
        (4, "alpha", None, None),
    )
    add_file(
        warehouse,
        "raw_images",
        ("a", 1, "alpha", None),
        ("b", None, None, None),
        (None, 3, None, None),
    )

    result = merge_message_facts(warehouse, RUN_TIME)

    assert result.counts == {"inserted": 1, "updated": 4, "deleted": 0}
    assert sorted_rows(fact_table.read(), "message_id", "num_images_attached") == [
        (None, 0),
        *[(1, 1)] * 4,
        (2, 0),
        (3, 0),
    ]
    assert initial_files & set(fact_table.read().inputFiles()) == {
        file for file in initial_files if "2024-03-01" in file
    }
    assert not searched


def test_incremental_read_skips_older_files(spark, warehouse, tmp_path, monkeypatch):
    source_path = str(tmp_path / "source")
    table = warehouse["raw_messages"]
    create_dataframe(spark, schemas.RAW_MESSAGES, [raw_message(1)]).write.parquet(
        source_path
    )
    table.clone_from(source_path)
    add_file(warehouse, "raw_messages", raw_message(2))
    last_read_version = table.version().number
    assert sorted_rows(table.read(after=last_read_version)) == []
    new_file = add_file(warehouse, "raw_messages", raw_message(3))
    assert table.read(after=last_read_version).inputFiles() == [new_file]

    current_version = table.version()
    # Simulate expiry of the earlier version files.
    monkeypatch.setattr(HadoopPath, "has", lambda *_: False)
    assert sorted_rows(
        table.read(current_version, after=last_read_version), "message_id"
    ) == [(3,)]
