"""The default run time and derived tables shared by the predefined queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmart.jobs.build import build_star_schema
from feedmart.operators import marts
from feedmart.operators.staging import prefilter_by_text, stage_images, stage_messages
from feedmart.schemas import RAW_TABLES
from feedmart.sources.snapshot import Snapshot
from feedmart.sources.warehouse import Warehouse

# The default run time is fixed rather than read from the clock, so queries over a snapshot are reproducible.
RUN_TIME = datetime(2026, 2, 1, tzinfo=timezone.utc)


class Inputs(Snapshot):
    """A snapshot exposing staging views and marts as lazy DataFrames, so Spark can prune what a query does not use."""

    def messages(self, prefilter_text: str = "") -> DataFrame:
        """Return staged messages with dimension keys.

        Searches can set `prefilter_text` to a substring of every match, to skip parsing most non-matching payloads.
        """
        return marts.with_keys(
            stage_messages(prefilter_by_text(self["raw_messages"], prefilter_text))
        )

    def calendar_messages(self) -> DataFrame:
        """Return messages that have a date key, for daily reports. The filter is pushed down to the scan."""
        return self.messages().filter(
            marts.CALENDAR.holds_instant(col("message_timestamp"))
        )

    def images(self) -> DataFrame:
        return stage_images(self["raw_images"])

    def latest_detections(self) -> DataFrame:
        return marts.latest_detections(self["raw_detections"])

    def message_facts(self, run_time: datetime = RUN_TIME) -> DataFrame:
        return marts.fct_messages(self.messages(), self.images(), run_time)

    def detection_facts(self, run_time: datetime = RUN_TIME) -> DataFrame:
        return marts.fct_image_detections(
            self["raw_detections"], self.messages(), run_time
        )

    def built_warehouse(self, run_time: datetime = RUN_TIME) -> Warehouse:
        """Create a new warehouse containing the raw tables and the marts built from them."""
        warehouse = self.warehouse(*RAW_TABLES)
        build_star_schema(warehouse, run_time)
        return warehouse
