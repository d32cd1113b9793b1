"""Queries that compare channels and track their activity over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import channels, estimates, photo_networks
from feedmart.plans.inputs import RUN_TIME, Inputs


def channel_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report each tracked channel's data freshness and longest posting gap, to detect stalled scrapes."""
    inputs = Inputs(spark, data_dir)
    return channels.channel_freshness(
        inputs["tracked_channels"], inputs["raw_messages"], run_time
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write activity rollups by day, month, quarter and year, with all-channel totals, for dashboards."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.warehouse()["activity_rollup"]
        .replace(channels.activity_rollup(inputs.calendar_messages()))
        .rows
    )


def activity_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily message counts per channel, with 7-day rolling and cumulative totals."""
    return channels.activity_daily_trend(Inputs(spark, data_dir).calendar_messages())


def posting_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's messages and views by local day of week and hour."""
    return channels.posting_hours_profile(Inputs(spark, data_dir).messages())


def channel_visual_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's photo usage, detection coverage, and average views with and without photos."""
    inputs = Inputs(spark, data_dir)
    return channels.channel_visual_content(
        inputs.messages(), inputs.images(), inputs["raw_detections"]
    )


def channel_groups_by_shared_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reseller networks as connected components of channels linked by shared photos."""
    return photo_networks.channel_groups(Inputs(spark, data_dir).images())


def channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by how much other channels reuse the photos they posted first."""
    return photo_networks.channel_influence(Inputs(spark, data_dir).images())


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct sender counts per channel."""
    return estimates.approx_distinct_senders(Inputs(spark, data_dir).messages())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each channel's views."""
    return estimates.approx_view_quantiles(Inputs(spark, data_dir).messages())
