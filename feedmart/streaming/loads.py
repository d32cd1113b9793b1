"""Streaming ingestion of messages and images, deduplicated against the raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from feedmart.functions.paths import IMAGE_FOLDER
from feedmart.jobs.load import load_new_message_files, register_images
from feedmart.operators.joins import filter_by_batch_keys
from feedmart.operators.loading import classify_image_files, parse_image_listing
from feedmart.schemas import MESSAGE_KEY
from feedmart.session import scratch_copy
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import for_each_batch

PENDING_IMAGES_TABLE = "waiting_images"


def load_message_stream(
    files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
) -> None:
    """Load new messages from a stream of message files, deduplicating by key and keeping the first to arrive."""
    checkpoint_path = warehouse.checkpoint("load_messages")
    for_each_batch(
        files,
        checkpoint_path,
        lambda batch, _: load_new_message_files(batch, warehouse, run_time, key),
    )


def load_file_streams(
    message_files: DataFrame,
    image_files: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    key: Sequence[str] = MESSAGE_KEY,
    image_prefix: str = IMAGE_FOLDER,
) -> None:
    """Load both streams, buffering each image until its parent message arrives, with no timeout.

    A stream-stream join would have to keep every message in state indefinitely. Instead, only pending images are
    stored in a table, and they are retried in each micro-batch.
    """
    pending = warehouse[PENDING_IMAGES_TABLE]

    def load_batch(batch: DataFrame, _: str) -> None:
        load_new_message_files(
            batch.filter("not is_image").drop("is_image"), warehouse, run_time, key
        )
        incoming = batch.filter("is_image").select("file_path")
        with scratch_copy(
            incoming.union(pending.read_or_empty(incoming.schema)).distinct(),
            "pictures",
        ) as images:
            parsed = parse_image_listing(images, image_prefix)
            parents = filter_by_batch_keys(
                parsed, warehouse["raw_messages"].read(), key
            )
            registered = filter_by_batch_keys(
                parsed, warehouse["raw_images"].read(), ["image_path"]
            )
            register_images(
                classify_image_files(images, parents, registered, key, image_prefix),
                warehouse,
                pending,
            )

    messages = message_files.selectExpr(
        "file_path", "file_text", "modified_at", "false as is_image"
    )
    all_files = messages.unionByName(
        image_files.selectExpr("file_path", "true as is_image"),
        allowMissingColumns=True,
    )
    for_each_batch(all_files, warehouse.checkpoint("load_files"), load_batch)
