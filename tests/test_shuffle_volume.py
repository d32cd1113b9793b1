"""Test how much message text table-rewriting jobs shuffle when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import input_file_name

from feedmart import schemas, session
from feedmart.jobs.build import StarSettings, build_message_facts
from feedmart.jobs.load import upsert_messages
from feedmart.jobs.maintain import purge_untracked_channels
from feedmart.jobs.merge import merge_message_facts
from feedmart.operators import blocks, joins
from feedmart.sources.star import StoredMarts
from tests.builders import RUN_TIME, create_dataframe, raw_message, rows, sorted_rows
from tests.small_star import populate_warehouse

MESSAGES, TEXT_BYTES = 4_000, 8_000
TOTAL_TEXT_BYTES = MESSAGES * TEXT_BYTES
BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    monkeypatch.setattr(session, "_SMALLEST_SPLIT", 1)
    monkeypatch.setattr(joins, "_FEW_KEYS", 0)
    monkeypatch.setattr(blocks, "_MOST_ROWS", 500)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shuffled_by(monkeypatch):
    """Provide a function that runs a job and returns the uncompressed bytes shuffled by its writes."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        plan = writer._df._sc._jvm.PythonSQLUtils.explainString(execution, "formatted")
        matches = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
        shuffle_sizes.extend(
            float(size) * BYTES_PER_UNIT[unit] for size, unit in matches
        )

    def measure_shuffle_bytes(job, *args) -> float:
        shuffle_sizes.clear()
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_and_measure)
            job(*args)
        return sum(shuffle_sizes)

    return measure_shuffle_bytes


def long_messages(spark) -> DataFrame:
    """Generate synthetic messages for ten channels, half in January and the rest over the next ten months."""
    return spark.range(1, MESSAGES + 1, numPartitions=4).selectExpr(
        "id as message_id",
        "concat('channel', id % 10) as channel_username",
        "make_timestamp(2024, if(id % 20 < 10, 1, 2 + int(id % 10)), 15, 0, 0, 0) as message_timestamp",
        f"to_json(named_struct('id', id, 'message', repeat(md5(string(id)), {TEXT_BYTES // 32}))) as raw_json",
    )


@pytest.fixture
def stocked(spark, warehouse):
    messages_df = long_messages(spark)
    images_df = messages_df.filter("message_id % 4 = 0").selectExpr(
        "concat('picture', message_id) as image_path",
        "message_id",
        "channel_username",
        "date(null) as image_date",
    )
    warehouse["raw_messages"].append(messages_df)
    warehouse["raw_images"].append(images_df)
    return warehouse


def test_build_shuffles_text_once_and_writes_few_balanced_files(stocked, shuffled_by):
    assert (
        TOTAL_TEXT_BYTES
        < shuffled_by(build_message_facts, stocked, RUN_TIME)
        < 1.1 * TOTAL_TEXT_BYTES
    )
    facts_df = stocked["fct_messages"].read()
    expected = [
        (message_id, int(message_id % 4 == 0)) for message_id in range(1, MESSAGES + 1)
    ]
    assert sorted(rows(facts_df, "message_id", "num_images_attached")) == expected
    rows_per_file = [
        count for _, count in rows(facts_df.groupBy(input_file_name()).count())
    ]
    assert max(rows_per_file) < 600 and len(rows_per_file) < 11 + max(
        8, stocked.spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "star",
    [StarSettings(widen_calendar=True), StarSettings(schemas.CHANNEL_MESSAGE_KEY)],
)
def test_block_partitioned_facts_match_plain_join_with_duplicate_or_null_keys(
    spark, warehouse, monkeypatch, star
):
    monkeypatch.setattr(blocks, "_MOST_ROWS", 2)
    days = ("2024-03-01", "2024-03-01", "2023-01-01", "1999-01-01")
    edge_cases = [
        raw_message(message_id, "alpha_med", day, message="again")
        for message_id in (1, None)
        for day in days
    ]
    populate_warehouse(warehouse)["raw_messages"].append(
        create_dataframe(spark, schemas.RAW_MESSAGES, edge_cases)
    )
    warehouse["raw_images"].append(
        create_dataframe(spark, schemas.RAW_IMAGES, [("z", None, "alpha_med", None)])
    )
    build_message_facts(warehouse, RUN_TIME, star)
    expected_df = star.message_facts(
        warehouse["raw_messages"].read(), warehouse["raw_images"].read(), RUN_TIME
    )
    assert sorted_rows(StoredMarts(warehouse).read("fct_messages")) == sorted_rows(
        expected_df
    )


def test_purge_shuffles_remaining_text_only_to_rebuild_facts(
    spark, stocked, shuffled_by
):
    channels_df = create_dataframe(
        spark, schemas.TRACKED_CHANNELS, [(f"channel{i}",) for i in range(1, 10)]
    )
    stocked["raw_images"].append(
        create_dataframe(spark, schemas.RAW_IMAGES, [("orphan", 10, "channel1", None)])
    )
    detection_keys = [
        (4, "picture4"),
        (None, "picture4"),
        (10, "picture4"),
        (4, "picture20"),
        (4, "orphan"),
    ]
    detections = stocked["raw_detections"]
    detections.append(
        create_dataframe(
            spark,
            schemas.RAW_DETECTIONS,
            [(*key, "cup", 0.5, None) for key in detection_keys],
        )
    )

    assert (
        shuffled_by(purge_untracked_channels, stocked, stocked, channels_df, RUN_TIME)
        < 1.2 * TOTAL_TEXT_BYTES
    )

    remaining_ids = [
        (message_id,) for message_id in range(1, MESSAGES + 1) if message_id % 10
    ]
    for name in ("raw_messages", "fct_messages"):
        assert sorted(rows(stocked[name].read(), "message_id")) == remaining_ids
    assert sorted(rows(stocked["raw_images"].read(), "message_id")) == [
        row for row in remaining_ids if row[0] % 4 == 0
    ]
    assert set(rows(detections.read(), "message_id", "image_path")) == set(
        detection_keys[:2]
    )


@pytest.mark.parametrize("partition_by", [[], ["channel_username"]])
def test_delete_shuffles_few_retained_rows(spark, warehouse, shuffled_by, partition_by):
    table = warehouse["things"]
    messages_df = long_messages(spark)
    table.replace(messages_df, partition_by=partition_by)
    assert (
        shuffled_by(
            table.delete, messages_df.filter("message_id % 11 = 0").select("message_id")
        )
        < 0.15 * TOTAL_TEXT_BYTES
    )
    assert sorted(rows(table.read(), "message_id")) == [
        (message_id,) for message_id in range(1, MESSAGES + 1) if message_id % 11
    ]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_delete_handles_null_and_duplicate_keys_of_compatible_types(
    spark, warehouse, key_type
):
    table = warehouse["things"]
    table.replace(
        create_dataframe(
            spark,
            "id bigint, name string",
            [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (2, "d")],
        )
    )
    table.delete(create_dataframe(spark, f"id {key_type}", [(None,), (1,), (1,)]))
    assert rows(table.read()) == [(2, "d"), (2, "d")]


def test_upserts_propagate_to_facts_without_shuffling_unchanged_text(
    spark, stocked, shuffled_by
):
    # Synthetic files: updates in every month, one update that blanks the message text, and one insert.
    texts_by_id = {
        **dict.fromkeys(range(1, MESSAGES, 101), "edited"),
        2: " ",
        MESSAGES + 1: "new",
    }
    files = [
        (
            f"2024-12-01/channel{message_id % 10}/{message_id}.json",
            f'{{"id": {message_id}, "message": "{text}"}}',
            RUN_TIME,
        )
        for message_id, text in texts_by_id.items()
    ]
    build_message_facts(stocked, RUN_TIME)

    upsert_shuffle_bytes = shuffled_by(
        upsert_messages,
        create_dataframe(spark, schemas.MESSAGE_FILES, files),
        stocked,
        RUN_TIME,
    )
    merge_shuffle_bytes = shuffled_by(merge_message_facts, stocked, RUN_TIME)

    assert (
        0 < upsert_shuffle_bytes < 0.1 * TOTAL_TEXT_BYTES
        and 0 < merge_shuffle_bytes < 0.1 * TOTAL_TEXT_BYTES
    )
    assert sorted(
        rows(
            stocked["fct_messages"].read(),
            "message_id",
            "message_length",
            "num_images_attached",
        )
    ) == [
        (
            message_id,
            len(texts_by_id[message_id]) if message_id in texts_by_id else TEXT_BYTES,
            int(message_id % 4 == 0),
        )
        for message_id in range(1, MESSAGES + 2)
        if message_id != 2
    ]
