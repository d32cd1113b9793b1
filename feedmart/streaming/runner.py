"""Streaming file sources and helpers that run a stream until all available data is processed.

These streams have no watermark because a message or image may arrive years late and must still be counted.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmart.functions import paths
from feedmart.operators.joins import filter_new_rows
from feedmart.session import (
    SHUFFLE_PARTITIONS_SETTING,
    empty_dataframe,
    task_count,
    temporary_settings,
)
from feedmart.sources.files import list_files, read_files
from feedmart.sources.hadoop import HadoopPath
from feedmart.sources.lake import FolderLake, read_texts
from feedmart.sources.warehouse import Warehouse

# Spark permanently skips files that are older than the newest file by more than this. The default is one week.
_MAX_FILE_AGE = "100000000d"
_MANIFEST_SCHEMA = "file_path string, modified_at timestamp"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `folder` recursively, oldest first and regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_message_files(lake: FolderLake) -> DataFrame:
    """Stream the lake's new or modified message files as `file_path`, `file_text` and `modified_at`."""
    listing = _stream_new_files(
        lake, lake.messages_at, paths.is_message_file, ["file_path", "modified_at"]
    )
    return read_texts(listing, lake.message_folder)


def stream_image_listing(lake: FolderLake) -> DataFrame:
    """Stream the `file_path` and `modified_at` of the lake's new images, once per path."""
    return _stream_new_files(lake, lake.images_at, paths.is_picture, ["file_path"])


def stream_image_files(lake: FolderLake) -> DataFrame:
    """Return `stream_image_listing` with each image's `file_bytes` added."""
    return read_files(stream_image_listing(lake), lake.image_folder, col("file_path"))


def _stream_new_files(
    lake: FolderLake,
    folder: str,
    path_filter: Callable[[Column], Column],
    key_columns: list[str],
) -> DataFrame:
    """Append a folder's new files to its manifests and stream the manifests.

    Spark's file source would hold the whole listing on the driver, and skip empty files and names that start with
    `_` or `.`. Here the listing is distributed, as in a batch load, and Spark only tracks a few manifests per run.
    """
    spark = lake.spark
    manifest_dir = f"{lake.root}/manifests/{folder}"
    HadoopPath(spark, manifest_dir).create_folder()
    listing = (
        list_files(spark, f"{lake.root}/{folder}")
        .filter(path_filter(col("file_path")))
        .drop("byte_count")
    )
    filter_new_rows(
        listing, spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_dir), key_columns
    ).write.mode("append").parquet(manifest_dir)
    return read_parquet_stream(spark, manifest_dir, _MANIFEST_SCHEMA)


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], object],
    stateful: bool = False,
) -> None:
    """Resume from `checkpoint`, call `batch_handler` with each available micro-batch and its key, then stop.

    If a run is interrupted mid-batch, the next run replays that batch with the same key. Batch keys are unique, even
    across checkpoint resets. A `stateful` stream is an aggregation run in update mode, so its batches contain only
    the groups that changed.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(HadoopPath(spark, checkpoint).read_text("metadata"))[
            "id"
        ]
        batch_handler(batch, f"{stream_id}/{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = _start_stateful_query(spark, writer) if stateful else writer.start()
    query.awaitTermination()


def _start_stateful_query(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a RocksDB-backed query. Its first run pins the session's state store provider and partition count."""
    with temporary_settings(
        spark, _ROCKSDB_STATE_CONF | {SHUFFLE_PARTITIONS_SETTING: task_count(spark)}
    ):
        return writer.outputMode("update").start()


def append_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append each transformed batch to the named table exactly once, and return the table."""
    table = warehouse[table_name]

    def append_batch(batch: DataFrame, batch_key: str) -> None:
        if table.version().note.get("batch") != batch_key:
            table.append(transform(batch), note={"batch": batch_key})

    for_each_batch(stream, warehouse.checkpoint(table_name), append_batch)
    return (
        table.read()
        if table.exists()
        else transform(empty_dataframe(warehouse.spark, stream.schema))
    )
