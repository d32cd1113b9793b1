"""Land the exported feed as files in the lake, and compact those files for later loads."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    inline,
    isnull,
    lit,
    when,
)

from feedmart.functions import paths
from feedmart.functions.payloads import to_json_object
from feedmart.functions.times import utc_text, year_month
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators import feed as feeds
from feedmart.session import materialize, run_concurrently
from feedmart.sources.files import write_files
from feedmart.sources.lake import (
    FOLDER_MONTH,
    FolderLake,
    Lake,
    folder_date,
    scan_message_lake,
)
from feedmart.sources.warehouse import Table


def land_feed(
    feed: DataFrame, channels: DataFrame, lake: FolderLake, limit: int | None = None
) -> Outcome:
    """Write photos and documents for `channels`, then the run summaries. The result's `rows` is the photo manifest.

    If `limit` is set, only the `limit` highest ids per run and channel are landed. Each file is written atomically.
    Landing a post again overwrites only its own files, and only if they changed, so an interrupted or repeated
    run needs no cleanup.
    """
    lake.create()
    posts = feeds.select_channels(feeds.limit_per_run(feed, limit), channels)
    photo_result, document_count = run_concurrently(
        lake.spark,
        lambda: write_image_lake(feeds.to_photo_files(posts), lake),
        lambda: write_message_lake(feeds.normalize_feed(posts, lake.images_at), lake),
    )
    summary_count = write_summaries(feeds.landing_summary(feed, channels, limit), lake)
    return finish_job(
        "land_feed",
        photo_result.rows,
        documents=document_count,
        summaries=summary_count,
        **photo_result.counts,
    )


def write_message_lake(documents: DataFrame, lake: FolderLake) -> int:
    """Write each document to `<date_dir>/<channel>/<id>.json` and return the document count."""
    files = feeds.to_message_files(documents).selectExpr(
        "file_path", "binary(file_text) as file_bytes"
    )
    return write_files(files, lake.message_folder).count()


def write_summaries(summaries: DataFrame, lake: FolderLake) -> int:
    """Write each summary to the folder for its run date and channel, and return the summary count.

    Channels whose names are not valid folder names have no landed data and are skipped. Any other error fails the job.
    """
    channel = col("channel")
    document = to_json_object(
        channel, utc_text("scrape_date").alias("scrape_date"), "messages_downloaded"
    )
    files = summaries.filter(
        paths.is_safe_relative_path(channel) & ~channel.contains("/")
    ).select(
        concat_ws(
            "/", col("run_date").cast("string"), channel, lit(paths.SUMMARY_FILE_NAME)
        ).alias("file_path"),
        document.cast("binary").alias("file_bytes"),
    )
    return write_files(files, lake.message_folder).count()


def write_image_lake(photos: DataFrame, lake: FolderLake) -> Outcome:
    """Write each downloaded photo. The result's `rows` is a manifest with the size and checksum of each saved photo.

    Photos that were not downloaded or fail three write attempts are marked as failed without blocking the others.
    """
    photos_with_metadata = photos.selectExpr(
        "*",
        "bigint(length(file_bytes)) as byte_count",
        "sha2(file_bytes, 256) as sha256",
    )
    is_saved = isnull("write_error")
    observation = Observation()
    manifest = (
        write_files(photos_with_metadata, lake.image_folder, keep_going=True)
        .observe(
            observation,
            count_if(is_saved).alias("photos_saved"),
            count("write_error").alias("photos_failed"),
        )
        .select(
            paths.image_path(col("file_path"), lake.images_at).alias("image_path"),
            when(is_saved, "saved").otherwise("failed").alias("status"),
            when(is_saved, col("byte_count")).alias("byte_count"),
            when(is_saved, col("sha256")).alias("sha256"),
        )
    )
    return finish_job(
        "land_photos", materialize(manifest, "photo-manifest"), **observation.get
    )


def read_documents(lake: FolderLake) -> DataFrame:
    """Read the landed documents and parse their JSON into typed columns."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in feeds.DOCUMENT_FIELDS.items()
    )
    files = scan_message_lake(lake.spark, lake.message_folder)
    return files.select(
        "date_dir", "channel", inline(array(from_json("raw_json", schema)))
    )


def pack_messages(lake: Lake, target: Table) -> Outcome:
    """Compact all message files, including invalid ones, into a table partitioned by month. The lake is not modified.

    A `TableLake` over the compacted table loads like the original lake, and date ranges prune by month partition.
    """
    documents = lake.message_files().filter(paths.is_message_file(col("file_path")))
    documents_with_month = documents.withColumn(FOLDER_MONTH, year_month(folder_date()))
    compacted = target.replace(
        documents_with_month, partition_by=[FOLDER_MONTH], sort_by=["file_path"]
    )
    return finish_job("pack_messages", compacted.rows, documents=compacted.row_count)
