import re
import zlib

import pytest
from pyspark.sql.functions import col, lit

from feedmart.llm import queries, sharding
from tests.builders import rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    edge_case_documents,
)


def skewed_records(spark):
    """Return a skewed DataFrame: a third of the records share one key, and sizes vary 100x across keys."""
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 77, id % 5000) as key", "1 + id % 5000 div 50 as size"
    )


def test_shards_are_balanced_contiguous_ranges_and_only_hot_key_is_split(spark):
    def shard_records(df):
        return sharding.assign_shards(df, 6, col("key"), col("id"), col("size"))

    assignments = sorted_rows(
        shard_records(skewed_records(spark)), "shard", "slot", "key", "size", "id"
    )

    assert [key for _, _, key, *_ in assignments] == sorted(
        key for _, _, key, *_ in assignments
    )
    for shard in range(6):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [slot for _, slot, *_ in shard_rows] == list(range(len(shard_rows)))
        assert sum(row[3] for row in shard_rows) == pytest.approx(
            sum(row[3] for row in assignments) / 6, rel=0.02
        )
    assert (
        len({(shard, key) for shard, _, key, *_ in assignments if key != 77}) == 4_999
    )
    assert (
        sorted_rows(
            shard_records(skewed_records(spark).repartition(3)),
            "shard",
            "slot",
            "key",
            "size",
            "id",
        )
        == assignments
    )


def test_oversized_ranges_from_sparse_sample_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    sort_key = sharding.build_sort_key(col("key"), col("id"))
    ranges = sharding.split_ranges(skewed_records(spark), sort_key, lit(1), 200)
    loads = [load for (load,) in rows(ranges.loads, "load")]
    assert sum(loads) == 30_000 and max(loads) <= 2 * 150 + 1


def test_edge_case_rows_are_assigned_exactly_once(spark, tmp_path):
    edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.document_shards(spark, str(tmp_path))
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert sorted_rows(sharded_df.drop("shard", "slot")) == sort_nulls_first(expected)
    shard_slots = set(rows(sharded_df, "shard", "slot"))
    assert len(shard_slots) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= shard < 8 and (shard, max(0, slot - 1)) in shard_slots
        for shard, slot in shard_slots
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = edge_case_documents(spark)
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(
        docs_df.drop("shard", "slot")
    )


def test_empty_input_returns_no_shards(spark):
    assert (
        rows(
            sharding.assign_shards(
                documents(spark, []), 4, col("text"), col("doc_id"), lit(1)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        sharding.assign_shards(
            documents(spark, []), 0, col("text"), col("doc_id"), lit(1)
        )
