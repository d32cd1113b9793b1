"""Date and timestamp helpers. Dates are derived from epoch seconds, so they are UTC in any session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    lit,
    overlay,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# ISO 8601 with three capture groups: date, optional time and optional UTC offset.
_ISO_TIMESTAMP_REGEX = r"\A((?!0000)\d{4}-\d\d-\d\d)(?:[T ](\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_FOLDER_DATE_REGEX = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`.

    Bounds may be passed as dates but are stored as epoch days, since payloads can have years outside Python's range.
    """

    first: date | int
    last: date | int

    def __post_init__(self) -> None:
        if _to_epoch_day(self.first) > _to_epoch_day(self.last):
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )
        for field_name in ("first", "last"):
            object.__setattr__(
                self, field_name, _to_epoch_day(getattr(self, field_name))
            )

    @property
    def ends(self) -> tuple[Column, Column]:
        return date_from_unix_date(lit(self.first)), date_from_unix_date(lit(self.last))

    def holds(self, day: Column) -> Column:
        return day.between(*self.ends)

    def holds_instant(self, timestamp: Column) -> Column:
        """Check whether a timestamp's UTC date is in range, using comparisons that allow Parquet predicate pushdown."""
        start, end = (
            timestamp_seconds(lit(day * SECONDS_PER_DAY))
            for day in (self.first, self.last + 1)
        )
        return (timestamp >= start) & (timestamp < end)

    def covering(self, *days: date | int | None) -> "DateRange":
        """Return this range extended to include all given days, ignoring None."""
        epoch_days = [
            self.first,
            self.last,
            *(_to_epoch_day(day) for day in days if day is not None),
        ]
        return DateRange(min(epoch_days), max(epoch_days))

    def covering_all(self, df: DataFrame, day: Column | str) -> "DateRange":
        """Return this range extended to include every `day` value in `df`."""
        return self.covering(
            *df.agg(F.min(unix_date(day)), F.max(unix_date(day))).first()
        )


def _to_epoch_day(day: date | int) -> int:
    return day if isinstance(day, int) else (day - date(1970, 1, 1)).days


def to_timestamp_column(timestamp: datetime | Column) -> Column:
    """Convert a datetime to a timestamp literal, treating naive values as UTC. A Column is returned unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    aware_timestamp = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    return expr(f"timestamp_ltz'{aware_timestamp.isoformat()}'")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_text(timestamp: Column | str) -> Column:
    """The instant cut to the second, like 2025-03-01T08:00:00+00:00."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("+00:00"))


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def year_month(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def quarter_name(day: Column | str) -> Column:
    return date_format(day, "yyyy-'Q'Q")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset (UTC by default), returning null for invalid input.

    The format is validated first because a plain cast also accepts a bare year, time zone names and padding.
    """
    date_part, time_part, offset = (
        regexp_extract(text, _ISO_TIMESTAMP_REGEX, group) for group in (1, 2, 3)
    )
    full_time = overlay(lit("00:00:00"), translate(time_part, ",", "."), 1)
    normalized = concat(date_part, lit("T"), full_time, overlay(lit("Z"), offset, 1))
    return when(text.rlike(_ISO_TIMESTAMP_REGEX), normalized.try_cast("timestamp_ltz"))


def parse_folder_date(name: Column) -> Column:
    """Parse a year-month-day folder name with optional zero padding, returning null if it is not a valid date."""
    return when(name.rlike(_FOLDER_DATE_REGEX), name.try_cast("date"))
