"""Warehouse maintenance jobs: purge untracked channels and relocate images."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, isnotnull, isnull

from feedmart.detectors.inference import Detector
from feedmart.functions import paths
from feedmart.jobs.build import StarSettings, build_star_schema
from feedmart.jobs.enrich import enrich_images
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators.joins import Keys, join_skewed
from feedmart.schemas import DETECTION_KEY
from feedmart.session import run_concurrently, scratch_copy
from feedmart.sources.files import write_files
from feedmart.sources.lake import FolderLake
from feedmart.sources.warehouse import STORED_IN, Warehouse

FILE_TABLES = ("message_files", "image_files")


def purge_untracked_channels(
    lake: Warehouse,
    warehouse: Warehouse,
    channels: DataFrame,
    run_time: datetime,
    settings: StarSettings = StarSettings(),
) -> Outcome:
    """Delete channels not in `channels.channel_name` from the lake's file tables and the raw tables, then rebuild.

    Deletes cascade from messages to images and detections, and from images to detections. Rows with a null channel are
    kept. Files are deleted first and messages last, so a retry can still find all dependent rows. Only data files
    containing deleted rows are rewritten; expire the tables' unused folders to physically remove the old files.
    """
    tracked_channels = channels.selectExpr(
        "channel_name as channel_username", "true as is_tracked"
    ).distinct()
    is_untracked = isnotnull("channel_username") & isnull("is_tracked")

    def with_tracked_flag(df: DataFrame) -> DataFrame:
        return join_skewed(df, tracked_channels, ["channel_username"], "left")

    def purge_files(name: str) -> None:
        files = (
            lake[name]
            .located()
            .withColumn("channel_username", paths.channel_folder(col("file_path")))
        )
        with _materialize_keys(
            with_tracked_flag(files).filter(is_untracked),
            ["file_path"],
            "untracked-files",
        ) as file_keys:
            # The channel is derived from the path, so the scan above found every row with one of these paths.
            lake[name].delete(file_keys.found(file_keys.found_in, only_there=True))

    def find_images_to_delete(message_keys: Keys) -> DataFrame:
        registered = with_tracked_flag(images.located())
        candidates = registered.filter(
            ~is_untracked & message_keys.may_include(*settings.key)
        )
        orphaned = join_skewed(candidates, message_keys.rows, settings.key, "left_semi")
        return registered.filter(is_untracked).unionByName(orphaned)

    messages, images, detections = (
        warehouse[name] for name in ("raw_messages", "raw_images", "raw_detections")
    )
    untracked_messages = with_tracked_flag(messages.located()).filter(is_untracked)
    with (
        _materialize_keys(
            untracked_messages, settings.key, "untracked-messages", reused=True
        ) as message_keys,
        _materialize_keys(
            find_images_to_delete(message_keys),
            ["image_path"],
            "untracked-images",
            reused=True,
        ) as image_keys,
    ):
        # When message ids are only unique per channel, the id alone cannot identify a detection's parent message.
        parent_keys = (
            [image_keys]
            if "channel_username" in settings.key
            else [image_keys, message_keys]
        )
        file_purge_tasks = (partial(purge_files, name) for name in FILE_TABLES)
        run_concurrently(
            warehouse.spark,
            *file_purge_tasks,
            partial(detections.delete, *(keys.as_parents() for keys in parent_keys)),
        )
        images.delete(image_keys)
        messages.delete(message_keys)
    return finish_job(
        "purge_untracked_channels",
        **build_star_schema(warehouse, run_time, settings).counts,
    )


@contextmanager
def _materialize_keys(
    df: DataFrame, key: Sequence[str], label: str, reused: bool = False
) -> Iterator[Keys]:
    """Materialize the keys of rows from `Table.located`, collecting the row count and source files during the write."""
    observation = Observation()
    observed = df.observe(
        observation, count("*").alias("count"), collect_set(STORED_IN).alias("files")
    )
    with scratch_copy(observed.select(*key), label) as keys_df:
        yield Keys.of(keys_df, observation.get["count"], reused).found(
            observation.get["files"]
        )


def relocate_images(
    images: DataFrame,
    old_folder: str,
    lake: FolderLake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    run_time: datetime,
) -> Outcome:
    """Copy `images` to the lake's image folder, update stored paths under `old_folder` to match, and resume detection.

    `images` has `file_path` and `file_bytes` columns, and its source is not modified. Raises ValueError before any
    write if two stored paths would collide. Each table records the move in the same commit, so a retry never rewrites
    a path twice. The marts are updated at their next build. The result's `rows` holds the detection run's audit records.
    """
    prefixes = [old_folder.strip("/"), lake.images_at.strip("/")]
    new_path = paths.replace_path_prefix(col("image_path"), *prefixes)
    tables = [warehouse[name] for name in ("raw_images", "raw_detections")]
    tables = [
        table
        for table in tables
        if table.version().note.get("images_moved") != prefixes
    ]
    if tables:
        existing_paths = reduce(
            DataFrame.union, (table.read().select("image_path") for table in tables)
        ).distinct()
        if (
            collision := existing_paths.groupBy(new_path.alias("path"))
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(f"two stored paths would both become {collision.path!r}")

    lake.create()
    valid_files = images.select("file_path", "file_bytes").filter(
        paths.is_safe_relative_path(col("file_path"))
    )
    copied_count = write_files(valid_files, lake.image_folder).count()
    for table in tables:
        table.replace(
            table.read().withColumn("image_path", new_path),
            note={"images_moved": prefixes},
        )
    enrich_result = enrich_images(lake, warehouse, load_model, run_time)
    return finish_job(
        "relocate_images",
        enrich_result.rows,
        copied=copied_count,
        **enrich_result.counts,
    )
