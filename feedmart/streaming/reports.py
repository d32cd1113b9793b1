"""Streaming reports that are updated incrementally from raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, row_number, struct

from feedmart.functions.times import DateRange
from feedmart.operators.joins import join_skewed, filter_by_batch_keys
from feedmart.operators.marts import CALENDAR, FINDING_KEY, detection_recency, with_keys
from feedmart.operators.reports import daily_activity, detection_count_order
from feedmart.operators.requests import keyword_alerts
from feedmart.operators.staging import stage_messages
from feedmart.schemas import MESSAGE_KEY
from feedmart.session import scratch_copy
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import append_batches, for_each_batch

CHANNEL_ACTIVITY_TABLE = "channel_activity"
KEYWORD_ALERTS_TABLE = "keyword_alerts"
PRODUCT_COUNTS_TABLE = "product_counts"
CURRENT_DETECTIONS_TABLE = "current_findings"
_COUNTS_SCHEMA = "detected_object_class string, detection_count bigint"


def update_channel_activity(
    raw_messages: DataFrame, warehouse: Warehouse, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Update the daily activity of each channel and return the table.

    The state store holds a few sums per channel and day. Each micro-batch upserts the new totals for the affected
    days, so replaying it after a restart is idempotent.
    """
    table = warehouse[CHANNEL_ACTIVITY_TABLE]
    totals = daily_activity(with_keys(stage_messages(raw_messages), calendar))
    for_each_batch(
        totals,
        warehouse.checkpoint(CHANNEL_ACTIVITY_TABLE),
        lambda batch, _: table.upsert(batch, ["channel_username", "date_fk"]),
        stateful=True,
    )
    return table.read_or_empty(totals.schema)


def raise_keyword_alerts(
    raw_messages: DataFrame, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append one alert per incoming message and matching saved search, and return all alerts."""
    return append_batches(
        raw_messages,
        warehouse,
        KEYWORD_ALERTS_TABLE,
        lambda batch: keyword_alerts(requests, stage_messages(batch)),
    )


def update_product_counts(
    raw_detections: DataFrame, messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update the image count per class and return the classes ranked by count.

    `messages` holds the staged message ids. A newer detection supersedes the current one for the same image and
    class, and retracts its count if it has no matching staged message. Counts are updated by applying deltas.
    """
    detections_table = warehouse[CURRENT_DETECTIONS_TABLE]
    counts_table = warehouse[PRODUCT_COUNTS_TABLE]
    staged_messages = messages.selectExpr("message_id", "1 as counted")

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        classified = batch.filter("detected_object_class is not null")
        matched_messages = filter_by_batch_keys(
            classified, staged_messages, MESSAGE_KEY
        )
        incoming = join_skewed(
            classified, matched_messages, MESSAGE_KEY, "left"
        ).fillna(0, "counted")
        current = filter_by_batch_keys(
            classified, detections_table.read_or_empty(incoming.schema), FINDING_KEY
        )
        with scratch_copy(
            _merge_latest_detections(current, incoming), "findings"
        ) as latest:
            # Commit the counts first, tagged with the batch key. A replay skips them but still upserts the detections.
            if counts_table.version().note.get("batch") != batch_key:
                combined = counts_table.read_or_empty(_COUNTS_SCHEMA).union(
                    latest.select("detected_object_class", "count_change")
                )
                totals = combined.groupBy("detected_object_class").agg(
                    F.sum("detection_count").alias("detection_count")
                )
                counts_table.replace(totals, note={"batch": batch_key})
            detections_table.upsert(latest.drop("count_change"), FINDING_KEY)

    for_each_batch(
        raw_detections, warehouse.checkpoint(PRODUCT_COUNTS_TABLE), process_batch
    )
    rank = row_number().over(Window.orderBy(*detection_count_order()))
    return (
        counts_table.read_or_empty(_COUNTS_SCHEMA)
        .filter("detection_count > 0")
        .withColumn("product_rank", rank)
    )


def _merge_latest_detections(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest detection per image and class across both inputs, with the resulting count delta."""
    combined = current.withColumn("was_counted", col("counted")).unionByName(
        incoming.withColumn("was_counted", lit(0))
    )
    values = struct(*incoming.drop(*FINDING_KEY).columns)
    merged = combined.groupBy(*FINDING_KEY).agg(
        max_by(values, detection_recency()).alias("newest"),
        F.sum("was_counted").alias("was_counted"),
    )
    return merged.selectExpr(
        *FINDING_KEY, "newest.*", "newest.counted - was_counted as count_change"
    )
