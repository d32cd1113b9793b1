"""Build the star schema from the raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedmart.functions.times import DateRange
from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators import marts
from feedmart.operators.blocks import BlockPartitioning
from feedmart.operators.staging import stage_images, stage_messages
from feedmart.schemas import MESSAGE_KEY, RAW_TABLES
from feedmart.session import run_concurrently
from feedmart.sources.star import draft_mart, month_blocks
from feedmart.sources.warehouse import CommitMetadata, TableVersion, Warehouse, Written


@dataclass(frozen=True)
class StarSettings:
    """Message key and calendar settings. Only dates in `calendar` get a date key, unless `widen_calendar` is set."""

    key: Sequence[str] = MESSAGE_KEY
    calendar: DateRange = marts.CALENDAR
    widen_calendar: bool = False

    def with_keys(self, messages: DataFrame) -> DataFrame:
        return marts.with_keys(messages, None if self.widen_calendar else self.calendar)

    def message_facts(
        self,
        raw_messages: DataFrame,
        raw_images: DataFrame,
        run_time: datetime,
        blocks: BlockPartitioning | None = None,
    ) -> DataFrame:
        messages = self.with_keys(stage_messages(raw_messages))
        return marts.fct_messages(
            messages, stage_images(raw_images), run_time, self.key, blocks
        )

    def detection_facts(
        self,
        latest_detections: DataFrame,
        images: DataFrame,
        facts: DataFrame,
        run_time: datetime,
    ) -> DataFrame:
        if "channel_username" in self.key:
            latest_detections = marts.with_image_channel(latest_detections, images)
        return marts.attach_message_keys(latest_detections, facts, run_time)

    def label(self) -> str:
        calendar_label = f"days {self.calendar.first} to {self.calendar.last}{' widened' if self.widen_calendar else ''}"
        return f"by {', '.join(self.key)}; {calendar_label}"


@dataclass(frozen=True)
class RawTables:
    """A snapshot of the raw tables. Fact commits record these versions so later merges can identify new rows."""

    warehouse: Warehouse
    versions: Mapping[str, TableVersion]

    @classmethod
    def current(cls, warehouse: Warehouse) -> "RawTables":
        return cls(warehouse, {name: warehouse[name].version() for name in RAW_TABLES})

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse[name].read(self.versions[name])

    def note(self, settings: StarSettings) -> CommitMetadata:
        return {
            "settings": settings.label(),
            **{name: version.number for name, version in self.versions.items()},
        }


def publish_staging_views(warehouse: Warehouse) -> None:
    """Register the staged raw tables as the temporary views `stg_messages` and `stg_images`."""
    stage_messages(warehouse["raw_messages"].read()).createOrReplaceTempView(
        "stg_messages"
    )
    stage_images(warehouse["raw_images"].read()).createOrReplaceTempView("stg_images")


def build_star_schema(
    warehouse: Warehouse, run_time: datetime, settings: StarSettings = StarSettings()
) -> Outcome:
    """Rebuild the four marts. All are written before any is committed, so a failed build leaves them unchanged.

    Payloads are parsed once, for the message facts. The other marts need only the key columns of those facts.
    """
    raw = RawTables.current(warehouse)
    messages = _stage_message_facts(raw, run_time, settings)
    facts = messages.rows
    channels, dates, detections, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_dim_channels(raw, facts),
        lambda: _stage_dim_dates(warehouse, facts, settings),
        lambda: _stage_detection_facts(raw, facts, run_time, settings),
        lambda: publish_staging_views(warehouse),
    )
    drafts = dict(zip(marts.MARTS, (channels, dates, messages, detections)))
    for draft in drafts.values():
        draft.commit()
    return finish_job(
        "build_star_schema", **{name: draft.row_count for name, draft in drafts.items()}
    )


def build_message_facts(
    warehouse: Warehouse, run_time: datetime, settings: StarSettings = StarSettings()
) -> Outcome:
    """Rebuild only the message facts and the channel dimension."""
    raw = RawTables.current(warehouse)
    messages = _stage_message_facts(raw, run_time, settings)
    channels = stage_dim_channels(raw, messages.rows).commit()
    messages.commit()
    return finish_job(
        "build_message_facts",
        dim_channels=channels.row_count,
        fct_messages=messages.row_count,
    )


def stage_dim_channels(raw: RawTables, facts: DataFrame) -> Written:
    """Write an uncommitted dimension of the channels referenced by `facts`, without reading any payloads."""
    referenced_keys = facts.selectExpr("channel_fk as channel_sk").distinct()
    channels = marts.dim_channels(raw["raw_messages"]).join(
        referenced_keys, "channel_sk", "left_semi"
    )
    return draft_mart(raw.warehouse["dim_channels"], channels)


def _stage_dim_dates(
    warehouse: Warehouse, facts: DataFrame, settings: StarSettings
) -> Written:
    calendar = settings.calendar
    if settings.widen_calendar:
        calendar = calendar.covering_all(facts, "date_fk")
    return draft_mart(
        warehouse["dim_dates"], marts.dim_dates(warehouse.spark, calendar)
    )


def _stage_message_facts(
    raw: RawTables, run_time: datetime, settings: StarSettings
) -> Written:
    """Write uncommitted message facts. Month blocks are computed from the raw rows, which avoids reading payloads."""
    messages = raw["raw_messages"]
    blocks = month_blocks(settings.with_keys(messages), settings.key)
    facts = settings.message_facts(messages, raw["raw_images"], run_time, blocks)
    return draft_mart(
        raw.warehouse["fct_messages"], facts, raw.note(settings), laid_out=True
    )


def _stage_detection_facts(
    raw: RawTables, facts: DataFrame, run_time: datetime, settings: StarSettings
) -> Written:
    latest_detections = marts.latest_detections(raw["raw_detections"])
    detections = settings.detection_facts(
        latest_detections, raw["raw_images"], facts, run_time
    )
    return draft_mart(
        raw.warehouse["fct_image_detections"], detections, raw.note(settings)
    )
