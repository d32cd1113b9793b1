"""The data lake of message documents and images, backed by folders or by tables with one row per file."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedmart.functions import paths
from feedmart.functions.times import (
    DateRange,
    to_timestamp_column,
    parse_folder_date,
    year_month,
)
from feedmart.operators.joins import may_be_among
from feedmart.session import new_scratch_path, task_count
from feedmart.sources.files import list_files, read_files
from feedmart.sources.hadoop import HadoopPath

# The partition column of a packed lake: the month of a document's date folder.
FOLDER_MONTH = "folder_month"


class Lake(Protocol):
    """The lake interface used by load jobs. Every `file_path` is relative to the message or image folder."""

    # The prefix prepended to `file_path` in stored image paths.
    images_at: str

    def message_files(
        self, dates: DateRange | None = None, landed_since: datetime | None = None
    ) -> DataFrame:
        """Return `file_path`, `file_text` and `modified_at` for every file.

        `dates` filters by date folder, and `landed_since` keeps only files modified at or after that time.
        """

    def image_listing(self) -> DataFrame:
        """Return `file_path`, `byte_count` and `modified_at` for every file."""

    def attach_image_bytes(self, images: DataFrame) -> DataFrame:
        """Add `file_bytes` for each row's stored `image_path`, or null if the file is not in the lake."""


def folder_date() -> Column:
    """Parse the top-level folder of `file_path` as a date, or return null if it is not one."""
    return parse_folder_date(paths.date_folder(col("file_path")))


def _filter_modified_since(files: DataFrame, since: datetime | None) -> DataFrame:
    return (
        files.filter(col("modified_at") >= to_timestamp_column(since))
        if since
        else files
    )


@dataclass(frozen=True)
class FolderLake:
    """A lake backed by a file system. Both folders and all stored image paths are relative to `root`."""

    spark: SparkSession
    root: str
    messages_at: str = paths.MESSAGE_FOLDER
    images_at: str = paths.IMAGE_FOLDER

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderLake":
        """Return a lake at a new path in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def message_folder(self) -> str:
        return f"{self.root}/{self.messages_at}"

    @property
    def image_folder(self) -> str:
        return f"{self.root}/{self.images_at}"

    def create(self) -> None:
        """Create both folders if they are missing. Without them, reads fail instead of returning an empty result."""
        for folder in (self.message_folder, self.image_folder):
            HadoopPath(self.spark, folder).create_folder()

    def message_files(
        self, dates: DateRange | None = None, landed_since: datetime | None = None
    ) -> DataFrame:
        listing = list_files(
            self.spark,
            self.message_folder,
            dates.holds(folder_date()) if dates else None,
        )
        return read_texts(
            _filter_modified_since(listing, landed_since), self.message_folder
        )

    def image_listing(self) -> DataFrame:
        return list_files(self.spark, self.image_folder)

    def attach_image_bytes(self, images: DataFrame) -> DataFrame:
        """Read each image in the task that consumes it, so that only paths are shuffled."""
        return read_files(
            images, self.root, paths.strip_leading_slashes(col("image_path"))
        )


@dataclass(frozen=True)
class TableLake:
    """A lake backed by a table of message files and a table of image files, such as an export or a packed lake."""

    messages: DataFrame
    images: DataFrame
    images_at: str = paths.IMAGE_FOLDER

    def message_files(
        self, dates: DateRange | None = None, landed_since: datetime | None = None
    ) -> DataFrame:
        files = self.messages
        if dates and FOLDER_MONTH in files.columns:
            files = files.filter(
                col(FOLDER_MONTH).between(*map(year_month, dates.ends))
            )
        if dates:
            files = files.filter(dates.holds(folder_date()))
        return _filter_modified_since(files, landed_since).select(
            "file_path", "file_text", "modified_at"
        )

    def image_listing(self) -> DataFrame:
        return self.images.selectExpr(
            "file_path", "bigint(length(file_bytes)) as byte_count", "modified_at"
        )

    def attach_image_bytes(self, images: DataFrame) -> DataFrame:
        """Join image bytes by path, applying a Bloom filter at the scan to avoid shuffling unneeded images."""
        requested = images.withColumn(
            "_path", paths.strip_leading_slashes(col("image_path"))
        )
        stored = self.images.select(
            paths.image_path(col("file_path"), self.images_at).alias("_path"),
            "file_bytes",
        )
        num_tasks = task_count(images.sparkSession)
        candidates = stored.filter(may_be_among(requested, "_path"))
        df = requested.repartition(num_tasks, "_path").join(
            candidates.repartition(num_tasks, "_path"), "_path", "left"
        )
        return df.drop("_path")


def read_texts(listing: DataFrame, folder: str) -> DataFrame:
    """Return the listed files with `file_text`. Non-JSON files can be arbitrarily large, so they are not read."""
    path = col("file_path")
    files = read_files(
        listing.select(path, "modified_at"), folder, when(path.endswith(".json"), path)
    )
    return files.selectExpr(
        "file_path", "string(file_bytes) as file_text", "modified_at"
    )


def scan_message_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `<date>/<channel>/<name>.json` under `folder` with its raw text, even if malformed."""
    path = col("file_path")
    documents = read_texts(
        list_files(spark, folder).filter(paths.is_message_file(path)), folder
    )
    return documents.select(
        *paths.path_parts(path, "channel"), col("file_text").alias("raw_json")
    )


def scan_image_lake(spark: SparkSession, folder: str) -> DataFrame:
    """List each `<date>/<channel>/<name>.jpg` or `.png` under `folder` with its size, without reading it."""
    path = col("file_path")
    return (
        list_files(spark, folder)
        .filter(paths.is_image_file(path))
        .select(*paths.path_parts(path), "byte_count")
    )
