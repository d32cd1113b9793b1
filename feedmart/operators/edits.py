"""Detect lake files that contain edits to stored messages, which the first-write-wins load skips."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from feedmart.operators.joins import may_be_among, filter_by_batch_keys
from feedmart.operators.loading import (
    RAW_MESSAGE_COLUMNS,
    resolve_message_timestamp,
    filter_valid_files,
)
from feedmart.operators.ranking import first_per_key
from feedmart.operators.staging import extract_message_fields
from feedmart.schemas import CHANNEL_MESSAGE_KEY, MESSAGE_KEY


def detect_message_changes(
    parsed: DataFrame,
    stored: DataFrame,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Return the raw rows to upsert so each message matches its latest file, with `action` inserted or updated.

    A stored message is updated only by a file from the same channel whose text or views differ, and it keeps its
    timestamp. Stored payloads are parsed only when the raw JSON differs, and a Bloom filter drops nearly all messages
    without a matching file before the shuffle. `parsed` is read several times, so it should be materialized.
    """
    valid = filter_valid_files(parsed)
    prefiltered = stored.filter(may_be_among(valid, *key))
    before = filter_by_batch_keys(valid, prefiltered, key).select(
        *key, struct(*RAW_MESSAGE_COLUMNS).alias("before")
    )
    latest_first = [desc("modified_at"), desc("file_path")]
    candidates = (
        first_per_key(valid, CHANNEL_MESSAGE_KEY, latest_first)
        .join(before, list(key), "left")
        .filter("before is null or before.channel_username = channel_username")
    )
    latest = first_per_key(candidates, key, latest_first).withColumnRenamed(
        "raw_json", "file_text"
    )
    json_changed = latest.filter("not file_text <=> before.raw_json")
    compared = _with_content(
        _with_content(json_changed, "file_text", "content"),
        "before.raw_json",
        "content_before",
    )
    changed = compared.filter("before is null or content != content_before")
    return resolve_message_timestamp(changed, run_time).selectExpr(
        "message_id",
        "channel_username",
        "if(before is null, message_timestamp, before.message_timestamp) as message_timestamp",
        "file_text as raw_json",
        "if(before is null, 'inserted', 'updated') as action",
    )


def _with_content(df: DataFrame, payload_column: str, output_column: str) -> DataFrame:
    extracted = extract_message_fields(df.withColumn("raw_json", col(payload_column)))
    return extracted.select(
        *df.columns, struct("message_text", "message_views").alias(output_column)
    )
