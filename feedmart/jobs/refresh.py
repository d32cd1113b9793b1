"""End-to-end pipeline, exposed as a single job for a scheduler to call.

Stages keep no separate checkpoint state: each derives its pending work from the stored tables. To resume a run
that was interrupted at any point, rerun it with the same arguments.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedmart.detectors.inference import Detector
from feedmart.jobs.build import StarSettings, build_star_schema
from feedmart.jobs.enrich import enrich_images
from feedmart.jobs.land import land_feed
from feedmart.jobs.load import load_images, load_messages
from feedmart.jobs.merge import update_star_schema
from feedmart.jobs.outcome import Outcome
from feedmart.schemas import MESSAGE_KEY
from feedmart.sources.lake import FolderLake, Lake
from feedmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshOptions:
    """The message key, plus three options that make refresh cost scale with new data rather than total data.

    Set `landed_since` to the start time of the last successful run to skip older message files. `skip_empty`
    avoids rescoring images that had no detections. `incremental` merges into the marts instead of rebuilding them.
    """

    key: Sequence[str] = MESSAGE_KEY
    landed_since: datetime | None = None
    skip_empty: bool = False
    incremental: bool = False


def iter_refresh_stages(
    lake: Lake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    run_time: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> Iterator[Outcome]:
    """Run the refresh stages lazily, yielding the result of each.

    Detection runs before the mart build, so an image is loaded, scored and counted in the same run that it arrives in.
    """
    yield load_messages(
        lake.message_files(landed_since=options.landed_since),
        warehouse,
        run_time,
        options.key,
    )
    yield load_images(lake.image_listing(), warehouse, options.key, lake.images_at)
    yield enrich_images(
        lake, warehouse, load_model, run_time, skip_empty=options.skip_empty
    )
    build_marts = update_star_schema if options.incremental else build_star_schema
    yield build_marts(
        warehouse, run_time, StarSettings(options.key, widen_calendar=True)
    )


def refresh_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    run_time: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> list[Outcome]:
    """Refresh the marts from the lake and return each stage's result. A failing stage raises and aborts the run."""
    return list(iter_refresh_stages(lake, warehouse, load_model, run_time, options))


def run_daily_pipeline(
    feed: DataFrame,
    channels: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    load_model: Callable[[], Detector],
    run_time: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> list[Outcome]:
    """Land the feed, then refresh the warehouse from the lake. The lake and warehouse are created if missing."""
    return [
        land_feed(feed, channels, lake),
        *iter_refresh_stages(lake, warehouse, load_model, run_time, options),
    ]
