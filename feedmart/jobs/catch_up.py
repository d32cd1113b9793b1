"""Backfill missed runs in one pass, with the same result as if each had run on schedule.

A single refresh after an outage would store each post's latest text and score each photo's latest bytes. Scheduled
runs store the first text and the first photo version with a detection. Both can be derived from the feed alone, so
the cost of the backfill scales with the number of fetches rather than the number of runs.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmart.detectors.inference import Detector
from feedmart.functions import paths
from feedmart.jobs.build import StarSettings, build_star_schema
from feedmart.jobs.land import land_feed
from feedmart.jobs.load import load_images, load_messages
from feedmart.jobs.outcome import Outcome, finish_job, count_by_value
from feedmart.operators import detection
from feedmart.operators import feed as feeds
from feedmart.operators.loading import ARRIVAL_ORDER
from feedmart.operators.ranking import first_per_key
from feedmart.operators.staging import stage_images
from feedmart.schemas import MESSAGE_KEY
from feedmart.session import materialize
from feedmart.sources.lake import FolderLake
from feedmart.sources.warehouse import Warehouse, Written

_RUN_COLUMN = "scraped_at"
_INSERT_METRICS = ("messages", "images", "detections")


def catch_up(
    feed: DataFrame,
    channels: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    limit: int | None = None,
    key: Sequence[str] = MESSAGE_KEY,
) -> Outcome:
    """Land and load all runs in the feed, then rebuild the marts. `limit` is passed to `land_feed`.

    The result's `rows` holds the counts of `messages`, `images` and `detections` this call inserted per `run_at`.
    Pending images that no run in the feed fetched are left for the next refresh.
    """
    land_feed(feed, channels, lake, limit)
    posts = feeds.select_channels(feeds.limit_per_run(feed, limit), channels)

    versions = feeds.to_message_files(
        feeds.normalize_feed(posts, lake.images_at, per=[_RUN_COLUMN])
    )
    earliest_versions = materialize(
        first_per_key(versions, ["file_path"], [_RUN_COLUMN]), "first-documents"
    )
    files = earliest_versions.withColumnRenamed(_RUN_COLUMN, "modified_at")
    messages = load_messages(files, warehouse, col("modified_at"), key, ARRIVAL_ORDER)
    images = load_images(lake.image_listing(), warehouse, key, lake.images_at)

    downloads = feeds.to_photo_files(posts, per=[_RUN_COLUMN]).filter(
        "file_bytes is not null"
    )
    downloads = downloads.groupBy(
        paths.image_path(col("file_path"), lake.images_at).alias("path"), "file_bytes"
    )
    photo_versions = materialize(
        downloads.agg(F.min(_RUN_COLUMN).alias(_RUN_COLUMN)), "photo-versions"
    )
    detections = _store_earliest_detections(photo_versions, warehouse, load_model)

    runs = feed.select(_RUN_COLUMN).distinct()
    build_star_schema(
        warehouse,
        runs.agg(F.max(_RUN_COLUMN)).scalar(),
        StarSettings(key, widen_calendar=True),
    )
    first_run_per_image = photo_versions.groupBy(col("path").alias("image_path")).agg(
        F.min(_RUN_COLUMN).alias(_RUN_COLUMN)
    )
    inserted_dfs = (
        messages.rows.join(earliest_versions, "file_path"),
        images.rows.join(first_run_per_image, "image_path"),
        detections.rows.withColumnRenamed("detection_timestamp", _RUN_COLUMN),
    )
    tagged_dfs = (
        df.select(_RUN_COLUMN, lit(kind).alias("kind"))
        for kind, df in zip(("run", *_INSERT_METRICS), (runs, *inserted_dfs))
    )
    counts_per_run = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(col(_RUN_COLUMN).alias("run_at"))
        .agg(*count_by_value("kind", _INSERT_METRICS))
    )
    totals = (
        messages.counts["inserted"],
        images.counts["inserted"],
        detections.row_count,
    )
    return finish_job("catch_up", counts_per_run, **dict(zip(_INSERT_METRICS, totals)))


def _store_earliest_detections(
    photo_versions: DataFrame, warehouse: Warehouse, load_model: Callable[[], Detector]
) -> Written:
    """Score every version of each pending image and append the detections from the earliest version that has any."""
    table = warehouse["raw_detections"]
    pending = detection.pending_images(
        stage_images(warehouse["raw_images"].read()), table.read()
    )
    pending_versions = pending.withColumn(
        "path", paths.strip_leading_slashes(col("image_path"))
    ).join(photo_versions, "path")
    scored = materialize(
        detection.score_images(pending_versions, load_model).filter(
            "status = 'detected'"
        ),
        "scored-versions",
    )
    detections = detection.aggregate_boxes_by_class(
        first_per_key(scored, ["message_id", "image_path"], [_RUN_COLUMN])
    )
    return table.append(detection.to_raw_detections(detections, col(_RUN_COLUMN)))
