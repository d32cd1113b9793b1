"""Storage layout of the warehouse marts, and readers for the reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, trunc

from feedmart.functions.times import DateRange
from feedmart.operators.blocks import BlockPartitioning, plan_balanced_blocks
from feedmart.operators.marts import MARTS, star_join
from feedmart.operators.reports import filter_by_channel
from feedmart.sources.warehouse import Table, Warehouse, Written

# Fact table partition column, holding the first day of the month. It is internal and hidden from readers.
FACT_MONTH = "fact_month"


def _month() -> Column:
    return trunc("date_fk", "month")


def with_fact_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn(FACT_MONTH, _month())


def month_blocks(messages: DataFrame, key: Sequence[str]) -> BlockPartitioning:
    """Plan balanced blocks of keyed messages by month, used to partition their facts for writing."""
    return plan_balanced_blocks(messages, _month(), key)


def draft_mart(
    table: Table,
    rows: DataFrame,
    note: Mapping[str, Any] | None = None,
    laid_out: bool = False,
) -> Written:
    """Stage a mart overwrite. Facts are partitioned by month and sorted by channel for data skipping on both."""
    if "date_fk" not in rows.columns:
        return table.draft(rows, note=note)
    return table.draft(
        with_fact_month(rows), [FACT_MONTH], ["channel_fk", "date_fk"], note, laid_out
    )


@dataclass(frozen=True)
class StoredMarts:
    """The marts of a warehouse. If `dates` is set, facts are filtered to that range with month partition pruning."""

    warehouse: Warehouse
    dates: DateRange | None = None

    def write(self, name: str, rows: DataFrame) -> None:
        draft_mart(self.warehouse[name], rows).commit()

    def read(self, name: str) -> DataFrame:
        df = self.warehouse[name].read()
        if self.dates and FACT_MONTH in df.columns:
            month_bounds = (trunc(day, "month") for day in self.dates.ends)
            df = df.filter(
                col(FACT_MONTH).between(*month_bounds)
                & self.dates.holds(col("date_fk"))
            )
        return df.drop(FACT_MONTH)

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MARTS}

    def messages(self) -> DataFrame:
        """Return the message facts joined to the channel dimension, as input for the reports."""
        return star_join(self.read("fct_messages"), self.read("dim_channels"))

    def channel_messages(self, pattern: str) -> DataFrame:
        """Return the joined message facts for the channels that match `pattern`.

        Channel keys are pushed down as at most 16 range predicates, however many match, so the scan skips other facts.
        """
        channels = filter_by_channel(self.read("dim_channels"), pattern)
        ranges = channels.groupBy(substring("channel_sk", 1, 1)).agg(
            F.min("channel_sk"), F.max("channel_sk")
        )
        predicate = reduce(
            or_,
            (col("channel_fk").between(lo, hi) for _, lo, hi in ranges.collect()),
            lit(False),
        )
        return filter_by_channel(
            star_join(self.read("fct_messages").filter(predicate), channels), pattern
        )

    def detections(self) -> DataFrame:
        return self.read("fct_image_detections")
