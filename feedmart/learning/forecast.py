"""Weekly message count forecasts for each channel.

The forecast is a weighted average of two baselines: a channel's count for the last week and its historical mean.
The weight is fitted across all channels by least squares on the most recent weeks with known actuals. Because the
forecast is a convex combination, its error never exceeds that of the worse baseline.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
)

from feedmart.functions.times import DateRange, utc_date
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators.reports import filter_with_channel
from feedmart.session import materialize


def forecast_activity(
    messages: DataFrame, first_week: date, weeks: int = 4, history_weeks: int = 12
) -> Outcome:
    """Forecast `weeks` weeks from the date `first_week` for each channel that posted in the preceding history window.

    Reports the RMSE of the forecast and of each baseline.
    """
    week_offset = floor(datediff(utc_date("message_timestamp"), lit(first_week)) / 7)
    week_range = range(-history_weeks - weeks, weeks)
    date_range = DateRange(
        first_week + timedelta(weeks=week_range.start),
        first_week + timedelta(weeks=week_range.stop, days=-1),
    )
    weekly_counts = materialize(
        filter_with_channel(messages)
        .filter(date_range.holds_instant(col("message_timestamp")))
        .withColumn("week", week_offset)
        .groupBy("channel_username")
        .agg(
            array(*(expr(f"count_if(week = {week})") for week in week_range)).alias(
                "counts"
            )
        ),
        "weekly-counts",
    )

    def build_samples(start_week: int) -> DataFrame:
        """Return one row per channel and week from `start_week` on, with features computed from earlier weeks only."""
        start_index = week_range.index(start_week)
        return weekly_counts.selectExpr(
            "channel_username",
            f"counts[{start_index - 1}] as last_week",
            f"aggregate(slice(counts, {start_index - history_weeks + 1}, {history_weeks}), 0L, (total, n) -> total + n)"
            f" / {history_weeks} as history_mean",
            f"posexplode(slice(counts, {start_index + 1}, {weeks})) as (ahead, actual_messages)",
        ).filter("history_mean > 0")

    mean = col("history_mean")
    actual = col("actual_messages")
    delta = col("last_week") - mean
    (raw_weight,) = (
        build_samples(-weeks)
        .agg(try_divide(F.sum(delta * (actual - mean)), F.sum(delta * delta)))
        .first()
    )
    weight = 0.5 if raw_weight is None else min(max(raw_weight, 0.0), 1.0)

    forecast = build_samples(0).withColumn(
        "model", (1 - weight) * mean + weight * col("last_week")
    )
    prediction_cols = ("model", "last_week", "history_mean")
    errors = forecast.agg(
        *(
            sqrt(avg((col(name) - actual) ** 2)).alias(f"{name}_error")
            for name in prediction_cols
        )
    )
    week_start = date_add(lit(first_week), 7 * col("ahead")).alias("week_start")
    result = forecast.select(
        "channel_username", week_start, actual, col("model").alias("forecast_messages")
    )
    return finish_job(
        "forecast_activity", result, last_week_weight=weight, **errors.first().asDict()
    )
