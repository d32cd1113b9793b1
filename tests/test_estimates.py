import numpy as np
import pytest

from feedmart.operators import estimates
from feedmart.plans import channels, channels_sql
from feedmart.plans.inputs_sql import MESSAGES
from tests.brute_force import query
from tests.builders import rows


def assert_senders_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert sorted(row[:3] for row in estimated) == sorted(row[:3] for row in exact)
    for (*_, estimated_count), (*_, exact_count) in zip(
        sorted(estimated), sorted(exact)
    ):
        assert abs(estimated_count - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def assert_quantiles_close(
    estimated: list[tuple], views_by_channel: dict[str, list[int]]
) -> None:
    assert len(estimated) == len(views_by_channel)
    for channel, message_count, *quantiles in estimated:
        views = np.array(views_by_channel[channel])
        assert message_count == len(views) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value in views
                and (views < value).mean() <= probability + 0.005
                and (views <= value).mean() >= probability - 0.005
            )


def test_estimates_are_within_tolerance_on_snapshot(spark, snapshot):
    exact = query(channels_sql.EXACT_DISTINCT_SENDERS, snapshot)
    assert_senders_close(rows(channels.approx_distinct_senders(spark, snapshot)), exact)
    views_sql = f"""WITH {MESSAGES} SELECT channel_username, list(message_views) FROM messages
                WHERE channel_username IS NOT NULL AND message_views > 0 GROUP BY ALL"""
    assert_quantiles_close(
        rows(channels.approx_view_quantiles(spark, snapshot)),
        dict(query(views_sql, snapshot)),
    )


@pytest.fixture
def big_channel(spark):
    """Return a channel with far more distinct senders and view counts than the sketches can represent exactly."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "'big' as channel_username",
        "timestamp(if(id < 150000, '2024-01-15', '2024-02-15')) as message_timestamp",
        "string(id % 200000) as sender_id",
        "int(id * id % 999983 + 1) as message_views",
    )


def test_estimates_are_within_tolerance_for_high_cardinality_channel(big_channel):
    exact = [("big", month, 150_000, 150_000) for month in ("2024-01", "2024-02")] + [
        ("big", "all", 300_000, 200_000)
    ]
    assert_senders_close(rows(estimates.approx_distinct_senders(big_channel)), exact)
    views = [n * n % 999_983 + 1 for n in range(300_000)]
    assert_quantiles_close(
        rows(estimates.approx_view_quantiles(big_channel)), {"big": views}
    )
