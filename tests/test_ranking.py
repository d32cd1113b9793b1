import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, floor

from feedmart.operators.ranking import median_per_key, running_total, top_per_key
from tests.builders import create_dataframe, rows, sorted_rows


@pytest.mark.parametrize("limit", [1, 3, 1_200])
def test_top_per_key_returns_top_n_rows_for_hot_and_cold_keys(spark, limit):
    df = spark.range(3_000).selectExpr("id", "if(id < 2, 'cold', 'hot') as key")
    top_df = top_per_key(df, ["key"], [desc("id")], limit)
    expected = [("cold", rank, 2 - rank) for rank in (1, 2)[:limit]]
    expected += [("hot", rank, 3_000 - rank) for rank in range(1, limit + 1)]
    assert sorted_rows(top_df, "key", "rank", "id") == expected


def test_running_total_accumulates_across_buckets(spark):
    df = spark.range(-20, 30).selectExpr(
        "id", "pmod(id, 2) as key", "abs(id) as weight"
    )
    totals_df = running_total(
        df, ["key"], col("id"), floor(col("id") / 7), col("weight")
    )
    expected = [
        (
            n,
            sum(map(abs, range(n % 2 - 20, n + 1, 2))),
            sum(map(abs, range(n % 2 - 20, 30, 2))),
        )
        for n in range(-20, 30)
    ]
    assert sorted_rows(totals_df, "id", "running", "total") == expected


def test_weighted_medians_are_exact(spark):
    rng = random.Random(3)
    values = [None, 0, 0, -1, 5, 5, 1_000, 1_001, -(2**31), 2**31 - 1]
    data = [
        (key, rng.choice(values), rng.randint(1, 3))
        for key in range(60)
        for _ in range(key % 7 + 1)
    ]
    values_by_key = {}
    for key, value, weight in data:
        if value is not None:
            values_by_key.setdefault(key, []).extend([value] * weight)
    medians_df = median_per_key(
        create_dataframe(spark, "key int, value int, weight int", data),
        ["key"],
        "value",
        "weight",
        "median",
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(key_values) for key, key_values in values_by_key.items()
    }
