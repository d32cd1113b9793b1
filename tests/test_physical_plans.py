"""Tests for physical plan properties that query results on small inputs cannot reveal."""

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from feedmart import session
from feedmart.functions.paths import image_path
from feedmart.functions.times import DateRange
from feedmart.jobs.index import build_index, search_index
from feedmart.jobs.land import pack_messages
from feedmart.operators.joins import join_skewed, filter_by_batch_keys
from feedmart.operators.matching import match_patterns
from feedmart.operators.reports import filter_by_channel
from feedmart.plans import (
    channels,
    detection,
    landing,
    products,
    quality,
    reports,
    star,
)
from feedmart.plans.inputs import Inputs
from feedmart.session import ensure_parallelism, task_count
from feedmart.sources.files import write_files
from feedmart.sources.lake import TableLake
from feedmart.sources.star import StoredMarts


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    monkeypatch.setattr(session, "_SMALLEST_SPLIT", 1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (star.stage_messages, 0),
        (reports.search_messages, 0),
        (reports.channel_activity, 2),
        (reports.top_products, 4),
        (channels.activity_daily_trend, 2),
        (channels.posting_hours_profile, 2),
        (channels.approx_view_quantiles, 1),
        (products.top_messages_per_channel, 4),
        (quality.message_id_collisions, 2),
        (quality.reconcile_image_paths, 1),
        (quality.check_image_consistency, 2),
    ],
    ids=lambda value: value.__name__ if inspect.isfunction(value) else None,
)
def test_payloads_are_parsed_once_in_jvm_without_forced_broadcast(
    spark, snapshot, query, shuffles
):
    plan = get_physical_plan(query(spark, snapshot))
    assert plan.count("from_json(") == 1 and plan.count("Exchange ") == shuffles
    assert not re.search("Python|MapInArrow|Broadcast|Cartesian", plan)


def test_top_n_reports_avoid_global_sort(spark, snapshot):
    for query in (reports.search_messages, reports.top_products):
        assert "TakeOrderedAndProject" in get_physical_plan(query(spark, snapshot))


def test_channel_filter_is_applied_before_payload_parsing(spark, snapshot):
    assert (
        "orvane"
        in get_physical_plan(reports.channel_activity(spark, snapshot)).partition(
            "from_json("
        )[2]
    )


def test_window_group_limit_is_applied_before_shuffle(spark, snapshot):
    for query in (
        landing.newest_posts_per_channel,
        products.top_messages_per_channel,
        reports.batch_search_messages,
    ):
        plan = get_physical_plan(query(spark, snapshot))
        assert (
            len(re.findall(r"WindowGroupLimit .*Partial", plan))
            == plan.count("Window [")
            > 0
        )


def test_unused_large_columns_are_pruned(spark, snapshot):
    for query in (
        channels.channel_freshness,
        quality.check_unique,
        landing.newest_posts_per_channel,
    ):
        assert not re.search(
            "raw_json|photo:binary", get_physical_plan(query(spark, snapshot))
        )
    assert "ReadSchema: struct<image_path:string>" in get_physical_plan(
        detection.pending_images(spark, snapshot)
    )


def test_table_reads_use_partition_pruning(spark, snapshot, warehouse):
    inputs = Inputs(spark, snapshot)
    march = DateRange(date(2024, 3, 1), date(2024, 3, 31))
    packed_df = pack_messages(inputs.lake(), warehouse["packed"]).rows
    StoredMarts(warehouse).write("fct_messages", inputs.message_facts())
    build_index(inputs.messages(), warehouse["index"])
    reads_by_partition_column = {
        "folder_month": TableLake(packed_df, None).message_files(march),
        "fact_month": StoredMarts(warehouse, march).read("fct_messages"),
        "word_bucket": search_index(warehouse["index"], "free delivery"),
    }
    for column, df in reads_by_partition_column.items():
        assert re.search(rf"PartitionFilters: \[[^\]]*{column}", get_physical_plan(df))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as text"
    )
    totals_df = (
        join_skewed(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    assert len(totals_df.collect()) == 40_001 and "skew=true" in get_physical_plan(
        totals_df
    )


def test_write_files_uses_all_tasks_after_shuffle_by_path(spark, tmp_path):
    files_df = (
        spark.range(2_000)
        .selectExpr("string(id) as file_path")
        .distinct()
        .withColumn("file_bytes", lit(b""))
    )
    partition_ids = (
        write_files(files_df, str(tmp_path)).select(spark_partition_id()).collect()
    )
    assert len(set(partition_ids)) == task_count(spark)


def test_batch_keys_are_broadcast_only_below_threshold(spark, data_root, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    stored_df = Inputs(spark, str(data_root / "sf0.1"))["raw_messages"]
    for size, strategy in [(100, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]:
        assert strategy in get_physical_plan(
            filter_by_batch_keys(
                spark.range(size).toDF("message_id"), stored_df, ["message_id"]
            )
        )


def test_scan_is_repartitioned_only_with_fewer_splits_than_cores(
    spark, snapshot, monkeypatch
):
    df = Inputs(spark, snapshot)["raw_messages"]
    assert "Exchange" not in get_physical_plan(ensure_parallelism(df, "message_id"))
    monkeypatch.undo()
    assert ("Exchange" in get_physical_plan(ensure_parallelism(df, "message_id"))) == (
        spark.sparkContext.defaultParallelism > 1
    )


def test_date_and_channel_key_filters_are_pushed_down(spark, snapshot):
    pushdown_regex = r"PushedFilters: \[[^\]]*GreaterThanOrEqual\("
    assert re.search(
        pushdown_regex + "message_timestamp",
        get_physical_plan(reports.channel_activity(spark, snapshot)),
    )
    marts = StoredMarts(Inputs(spark, snapshot).built_warehouse())
    assert re.search(
        pushdown_regex + "channel_fk",
        get_physical_plan(marts.channel_messages("orvane%")),
    )
    for pattern in ("orvane%", "%", "no such channel"):
        assert (
            marts.channel_messages(pattern).count()
            == filter_by_channel(marts.messages(), pattern).count()
        )


def test_match_patterns_uses_same_single_parse_plan_for_any_pattern_count(
    spark, snapshot
):
    def get_plan_operators(num_patterns: int) -> list[str]:
        patterns_df = spark.range(num_patterns).selectExpr(
            "concat('%', id, ' birr%') as pattern"
        )
        plan = get_physical_plan(
            match_patterns(
                Inputs(spark, snapshot).messages(), "message_text", patterns_df
            )
        )
        assert plan.count("from_json(") == 1 and "Exchange" not in plan
        return re.findall(r"\+- (?:\*\(\d+\) )?(\w+)", plan)

    assert get_plan_operators(10) == get_plan_operators(1_000)


def test_attach_image_bytes_shuffles_few_unrequested_images(spark, data_root):
    lake = Inputs(spark, str(data_root / "sf0.1")).lake()
    sample_df = lake.images.filter("xxhash64(file_path) % 100 = 0")
    requested_df = sample_df.select(image_path(col("file_path")).alias("image_path"))
    result_df = lake.attach_image_bytes(requested_df)
    assert all(row.file_bytes is not None for row in result_df.collect())
    plan = result_df._sc._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
    assert requested_df.count() <= max(shuffle_row_counts) < lake.images.count() / 25
