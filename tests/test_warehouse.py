import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from feedmart import schemas
from feedmart.sources.hadoop import HadoopPath
from feedmart.sources.warehouse import TableVersion
from tests.builders import read_files, create_dataframe, raw_message, rows, sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *data: create_dataframe(spark, "id bigint, name string", list(data))


def test_missing_raw_table_reads_as_empty_and_other_missing_tables_raise(warehouse):
    assert rows(warehouse["raw_images"].read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse["fct_messages"].read()


def test_replace_append_and_upsert(warehouse, pairs):
    table = warehouse["things"]
    table.replace(pairs((1, "gone")))
    previous_df = table.read()
    table.replace(pairs((1, "a"), (2, "b")))
    table.upsert(pairs((2, "B"), (3, "c")), ["id"])
    assert table.append(pairs((4, None))).row_count == 1
    table.upsert(pairs((2, "BB"), (4, "d")), ["id"])
    assert sorted_rows(table.read()) == [(1, "a"), (2, "BB"), (3, "c"), (4, "d")]
    assert rows(previous_df) == [(1, "gone")]
    assert previous_df.inputFiles()[0].split("/")[-2] in {
        folder.split("/")[-1] for folder in table.unused_folders()
    }


def test_upsert_supports_deletes_and_null_safe_key_matching(warehouse, pairs):
    table = warehouse["things"]
    table.replace(pairs((None, "a"), (2, "b"), (3, "c")))
    table.upsert(
        pairs((None, "A")), ["id"], replacing=pairs((None, ""), (2, ""), (3, ""))
    )
    version_after_delete = table.version()
    table.upsert(pairs((3, "back")), ["id"])
    assert sorted_rows(table.read()) == [(None, "A"), (3, "back")]
    assert rows(table.read(after=version_after_delete.number)) == [(3, "back")]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, pairs, write):
    table = warehouse["things"]
    table.replace(pairs((1, "a")))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('stop'), 'x') as name"
    )
    with pytest.raises(Exception, match="stop"):
        getattr(table, write)(failing_df)
    assert rows(table.read()) == [(1, "a")]


def test_draft_is_not_visible_and_cannot_overwrite_later_commit(warehouse, pairs):
    table = warehouse["things"]
    table.replace(pairs((1, "a")))
    draft = table.draft(pairs((9, "draft")))
    table.append(pairs((2, "b")))
    with pytest.raises(FileExistsError):
        draft.commit()
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_current_version_is_resolved_without_directory_listing(warehouse, monkeypatch):
    monkeypatch.delattr(HadoopPath, "last_name")
    table = warehouse["things"]
    for version_number in range(1, 35):
        table.commit(TableVersion(version_number))
        assert table.exists() and table.version().number == version_number


def test_current_version_is_resolved_after_old_versions_expire(warehouse):
    table = warehouse["things"]
    for version_number in (5, 6, 7):
        table.commit(TableVersion(version_number))
    assert table.version().number == 7


def test_empty_append_and_upsert_are_noops(warehouse, pairs):
    table = warehouse["things"]
    table.replace(pairs((1, "a")))
    files_before = read_files(table.path)
    assert (
        rows(table.append(pairs()).rows)
        == rows(table.upsert(pairs(), ["id"]).rows)
        == []
    )
    assert read_files(table.path) == files_before


def test_append_rejects_schema_mismatch(warehouse, pairs):
    table = warehouse["things"]
    table.replace(pairs((1, "a")))
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(pairs((2, "b")).withColumn("name", lit(1)))


def test_incremental_read_returns_each_upsert_and_compaction_preserves_rows_and_metadata(
    warehouse, pairs
):
    table = warehouse["things"]
    table.replace(
        pairs((0, "first"), (100, None)), partition_by=["name"], note={"seen": 3}
    )
    for i in range(20):
        previous_version = table.version().number
        table.upsert(pairs((i % 3, f"take: {i}%")), ["id"])
        assert rows(table.read(after=previous_version)) == [(i % 3, f"take: {i}%")]
    expected = [(0, "take: 18%"), (1, "take: 19%"), (2, "take: 17%"), (100, None)]
    assert sorted_rows(table.read()) == expected
    table.compact()
    assert (len(table.version().paths), table.version().note) == (1, {"seen": 3})
    assert sorted_rows(table.read()) == expected


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_upsert_rewrites_only_affected_files_and_read_uses_single_scan(
    spark, warehouse, settings, partition_by
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse["things"]
    base_df = spark.range(0, 400, 1, 4).selectExpr("id", "string(id div 100) as name")
    table.replace(base_df.withColumn("value", lit(0)), partition_by=partition_by)
    files_before = set(table.read().inputFiles())
    table.upsert(base_df.filter("id in (150, 160)").withColumn("value", lit(1)), ["id"])
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert (
        len(files_before) == 4
        and len(files_before & set(table.read().inputFiles())) == 3
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan
    assert rows(table.read().agg(count("*"), F.sum("value"))) == [(400, 2)]


def test_writes_to_clone_do_not_modify_source(spark, warehouse, tmp_path):
    source = str(tmp_path / "source")
    table = warehouse["raw_messages"]
    create_dataframe(
        spark, schemas.RAW_MESSAGES, [raw_message(1), raw_message(3)]
    ).write.parquet(source)
    files_before = read_files(source)
    table.clone_from(source)
    cloned_version = table.version()
    table.append(create_dataframe(spark, schemas.RAW_MESSAGES, [raw_message(2)]))
    table.delete(create_dataframe(spark, "message_id bigint", [(3,)]))
    assert sorted_rows(table.read(), "message_id") == [(1,), (2,)]
    table.compact()
    assert rows(table.read(after=cloned_version.number), "message_id") == [(2,)]
    assert sorted_rows(table.read(), "message_id") == [(1,), (2,)]
    assert read_files(source) == files_before and not any(
        source in folder for folder in table.unused_folders()
    )
