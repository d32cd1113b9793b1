"""Load lake files into the raw tables.

Loads are idempotent: each compares the lake with the stored rows and commits the difference atomically, so retries
and reruns create no duplicates.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, count_if, expr, lit, md5

from feedmart.functions.paths import IMAGE_FOLDER
from feedmart.functions.times import DateRange
from feedmart.jobs.outcome import Outcome, finish_job, count_by_value
from feedmart.operators import loading
from feedmart.operators.edits import detect_message_changes
from feedmart.operators.joins import join_skewed, filter_by_batch_keys, filter_new_rows
from feedmart.operators.ranking import first_per_key
from feedmart.schemas import MESSAGE_KEY
from feedmart.session import run_concurrently, scratch_copy
from feedmart.sources.lake import Lake
from feedmart.sources.warehouse import Table, Warehouse, Written

REJECTS = "rejected_message_files"


def append_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> Written:
    """Append the rows whose key is not already in the table. The key must be unique within `rows`."""
    return table.append(
        filter_new_rows(rows, table.read(), key) if table.exists() else rows
    )


def load_messages(
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | Column,
    key: Sequence[str] = MESSAGE_KEY,
    order: Sequence[str] = loading.FOLDER_ORDER,
    strict: bool = False,
) -> Outcome:
    """Insert messages with new keys and quarantine invalid files. Existing rows are never updated.

    `files` is a lake's `message_files()` or a DataFrame with the same schema. Files for existing messages are filtered
    out before materialization. The result's `rows` holds the inserted messages with their source `file_path`. With
    `strict`, any invalid file fails the load before anything is stored.
    """
    with _materialize_parsed_files(
        files, known=warehouse["raw_messages"].read().select(*key)
    ) as (parsed, counts):
        if strict and counts["rejected"]:
            rejected_file = loading.filter_rejected_files(parsed).first()
            raise ValueError(
                f"{counts['rejected']} files cannot be loaded, such as {rejected_file.file_path}: {rejected_file.reason}"
            )
        return _insert_messages(
            loading.deduplicate_message_files(parsed, run_time, key, order),
            parsed,
            counts,
            warehouse,
        )


def load_new_message_files(
    files: DataFrame, warehouse: Warehouse, run_time: datetime, key: Sequence[str]
) -> Outcome:
    """Load a batch of newly arrived files like `load_messages`, keeping the earliest arrival per key.

    The batch is materialized first so its keys can filter the target table, avoiding a shuffle of all existing keys.
    """
    with _materialize_parsed_files(files) as (parsed, counts):
        existing = filter_by_batch_keys(
            loading.filter_valid_files(parsed), warehouse["raw_messages"].read(), key
        )
        deduplicated = loading.deduplicate_message_files(
            parsed, run_time, key, loading.ARRIVAL_ORDER
        )
        return _insert_messages(
            filter_new_rows(deduplicated, existing, key), parsed, counts, warehouse
        )


def _insert_messages(
    new_messages: DataFrame,
    parsed: DataFrame,
    counts: Mapping[str, int],
    warehouse: Warehouse,
) -> Outcome:
    table = warehouse["raw_messages"]
    observation = Observation()
    observed = new_messages.observe(
        observation, count_if("timestamp_replaced").alias("timestamps_replaced")
    )
    rows = observed.select(*loading.RAW_MESSAGE_COLUMNS, "file_path")
    inserted, _ = run_concurrently(
        warehouse.spark,
        lambda: table.append(rows),
        lambda: _quarantine_rejected_files(parsed, warehouse),
    )
    return finish_job(
        "load_messages",
        inserted.rows,
        inserted=inserted.row_count,
        skipped=counts["valid"] - inserted.row_count,
        rejected=counts["rejected"],
        **observation.get,
    )


def backfill_messages(
    lake: Lake,
    warehouse: Warehouse,
    dates: DateRange,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
) -> Outcome:
    """Load only the date folders within `dates`. Other dates are not listed (file lake) or read (compacted lake)."""
    return load_messages(lake.message_files(dates), warehouse, run_time, key)


def upsert_messages(
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
) -> Outcome:
    """Insert new messages and update edited payloads. The result's `rows` holds changed messages and their `action`."""
    table = warehouse["raw_messages"]
    observation = Observation()
    with _materialize_parsed_files(files) as (parsed, counts):
        changes = detect_message_changes(parsed, table.read(), run_time, key)
        changes = changes.observe(
            observation, *count_by_value("action", ("inserted", "updated"))
        )
        upserted, _ = run_concurrently(
            warehouse.spark,
            lambda: table.upsert(changes, key),
            lambda: _quarantine_rejected_files(parsed, warehouse),
        )
    return finish_job(
        "upsert_messages", upserted.rows, rejected=counts["rejected"], **observation.get
    )


def load_images(
    listing: DataFrame,
    warehouse: Warehouse,
    key: Sequence[str] = MESSAGE_KEY,
    images_at: str = IMAGE_FOLDER,
) -> Outcome:
    """Register new images that have a valid file name and belong to an existing message.

    `listing` is a lake's `image_listing()` or any DataFrame with `file_path`, and `images_at` is the prefix added to
    stored paths. The result has a count per status, and its `rows` holds the inserted images.
    """
    messages = warehouse["raw_messages"].read()
    images = warehouse["raw_images"].read()
    classified = loading.classify_image_files(
        listing.select("file_path"), messages, images, key, images_at
    )
    return register_images(classified, warehouse)


def register_images(
    classified: DataFrame, warehouse: Warehouse, orphan_table: Table | None = None
) -> Outcome:
    """Append the image files with status `inserted`. If given, overwrite `orphan_table` with the orphaned files."""
    observation = Observation()
    with scratch_copy(
        classified.observe(
            observation, *count_by_value("status", loading.IMAGE_STATUSES)
        ),
        "image-files",
    ) as files:
        inserted = warehouse["raw_images"].append(
            files.filter("status = 'inserted'").select(*loading.RAW_IMAGE_COLUMNS)
        )
        # Register images before removing them from the orphan table, so a failure between the writes loses none.
        if orphan_table:
            orphan_table.replace(files.filter("status = 'orphan'").select("file_path"))
    return finish_job(
        "load_images",
        inserted.rows,
        skipped=sum(observation.get.values()) - inserted.row_count,
        **observation.get,
    )


@contextmanager
def _materialize_parsed_files(
    files: DataFrame, known: DataFrame | None = None
) -> Iterator[tuple[DataFrame, Mapping[str, int]]]:
    """Yield the parsed files whose key is not in `known`, materialized to avoid rereads, and counts over all files."""
    observation = Observation()
    counts = (
        expr("count(message_id) as valid"),
        expr("count_if(problem != 'ignored') as rejected"),
    )
    parsed = (
        loading.parse_message_files(files)
        .observe(observation, *counts)
        .filter("not problem <=> 'ignored'")
    )
    new_files = (
        parsed
        if known is None
        else join_skewed(parsed, known, known.columns, "left_anti")
    )
    with scratch_copy(new_files, "parsed-files") as materialized:
        yield materialized, observation.get


def _quarantine_rejected_files(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid files to the rejects table, deduplicated across loads by file path and content hash."""
    rejected = loading.filter_rejected_files(parsed)
    dedup_key = ["file_path", "digest"]
    incoming, existing = (
        rows.withColumn("digest", md5(coalesce("file_text", lit(""))))
        for rows in (rejected, warehouse[REJECTS].read_or_empty(rejected.schema))
    )
    warehouse[REJECTS].append(
        filter_new_rows(
            first_per_key(incoming, dedup_key, ["modified_at"]), existing, dedup_key
        ).drop("digest")
    )
