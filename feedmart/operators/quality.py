"""Data quality checks. Each `check_*` function returns its violations; an empty result means the check passed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedmart.functions.keys import UNKNOWN_CHANNEL_KEY
from feedmart.operators.joins import join_skewed
from feedmart.operators.marts import fact_key
from feedmart.schemas import MESSAGE_KEY

REQUIRED_COLUMNS = {
    "raw_messages": ("message_id",),
    "raw_images": ("message_id", "image_path"),
    "dim_channels": ("channel_sk", "channel_username"),
    "dim_dates": ("date_pk", "date_id"),
    "fct_messages": (
        "message_id",
        "channel_fk",
        "date_fk",
        "message_views",
        "num_images_attached",
    ),
    "fct_image_detections": (
        "message_id",
        "image_path",
        "detected_object_class",
        "confidence_score",
    ),
}


@dataclass(frozen=True)
class RowCheck:
    """A row-level SQL constraint. A row fails if the condition is false; a null result passes."""

    table: str
    column: str
    name: str
    condition: str


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness constraint on one or more columns. Rows with a null in any of them are ignored."""

    table: str
    columns: tuple[str, ...]
    name: str = "unique"

    @property
    def column(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A referential integrity constraint: every non-null value of the column must exist in the parent table."""

    table: str
    column: str
    parent: str
    parent_column: str
    name: str = "relationships"


Check = RowCheck | UniqueCheck | ForeignKeyCheck

NOT_NULL_CHECKS = tuple(
    RowCheck(table, column, "not_null", f"{column} is not null")
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)
NON_NEGATIVE_CHECKS = (
    RowCheck("fct_messages", "message_views", "non_negative", "message_views >= 0"),
    RowCheck(
        "fct_messages",
        "num_images_attached",
        "non_negative",
        "num_images_attached >= 0",
    ),
)
PHOTO_HAS_IMAGE_CHECK = RowCheck(
    "fct_messages",
    "has_image_attachment",
    "photo_has_image",
    "not has_image_attachment or num_images_attached != 0",
)
MART_FOREIGN_KEYS = (
    ForeignKeyCheck("fct_messages", "channel_fk", "dim_channels", "channel_sk"),
    ForeignKeyCheck("fct_messages", "date_fk", "dim_dates", "date_pk"),
    ForeignKeyCheck("fct_image_detections", "message_id", "fct_messages", "message_id"),
)
# Diagnostic checks for investigating bad data. A warehouse is not required to pass them.
CONFIDENCE_RANGE_CHECK = RowCheck(
    "fct_image_detections",
    "confidence_score",
    "in_range",
    "confidence_score between 0 and 1",
)
RAW_FOREIGN_KEYS = (
    ForeignKeyCheck("raw_images", "message_id", "raw_messages", "message_id"),
    ForeignKeyCheck("raw_detections", "message_id", "raw_messages", "message_id"),
    ForeignKeyCheck("raw_detections", "image_path", "raw_images", "image_path"),
)
# Conditions that exclude an individual fact row from a release, keyed by failure reason.
MESSAGE_FAILURE_CONDITIONS = {
    "no_channel": f"channel_fk = '{UNKNOWN_CHANNEL_KEY}'",
    "no_date": "date_fk is null",
    "negative_views": "message_views < 0",
    "photo_without_image": f"not ({PHOTO_HAS_IMAGE_CHECK.condition})",
}
DETECTION_FAILURE_CONDITIONS = {
    "no_class": "detected_object_class is null",
    "no_confidence": "confidence_score is null",
    "parent_failed": "parent_failed",
}


def build_warehouse_checks(key: Sequence[str] = MESSAGE_KEY) -> list[Check]:
    """Return the 29 checks that a warehouse with this message key is expected to pass."""
    return [
        UniqueCheck("raw_messages", tuple(key)),
        UniqueCheck("raw_images", ("image_path",)),
        UniqueCheck("dim_channels", ("channel_sk",)),
        UniqueCheck("dim_channels", ("channel_username",)),
        UniqueCheck("dim_dates", ("date_pk",)),
        UniqueCheck("dim_dates", ("date_id",)),
        UniqueCheck("fct_messages", tuple(fact_key(key))),
        *NOT_NULL_CHECKS,
        *MART_FOREIGN_KEYS,
        *NON_NEGATIVE_CHECKS,
        PHOTO_HAS_IMAGE_CHECK,
    ]


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicated non-null values with their `occurrences` count."""
    non_null_rows = reduce(DataFrame.where, map(isnotnull, columns), df)
    return (
        non_null_rows.groupBy(*columns)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(isnull(column))


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where the condition is false. A null result passes."""
    return df.filter(~condition)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null orphan keys with their `child_rows` count. Aggregating before the join avoids hot-key skew."""
    key_counts = (
        child.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("child_rows"))
    )
    return key_counts.join(
        parent.select(col(parent_column).alias(column)).distinct(), column, "left_anti"
    )


def check_image_consistency(message_facts: DataFrame) -> DataFrame:
    """Return the ids of messages that are flagged as photos but have no image."""
    return check_expression(
        message_facts, expr(PHOTO_HAS_IMAGE_CHECK.condition)
    ).select("message_id")


def with_failure_reasons(
    message_facts: DataFrame, detection_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add sorted, comma-separated failure `reasons` to both fact tables. Passing rows get an empty string."""

    def build_reasons(conditions: Mapping[str, str]) -> Column:
        return concat_ws(
            ",",
            *(
                when(expr(condition), name)
                for name, condition in sorted(conditions.items())
            ),
        )

    join_key = ["message_id", "channel_fk"]
    messages = message_facts.withColumn(
        "reasons", build_reasons(MESSAGE_FAILURE_CONDITIONS)
    )
    failed_messages = messages.filter("reasons != ''").selectExpr(
        *join_key, "true as parent_failed"
    )
    detections = join_skewed(
        detection_facts, failed_messages, join_key, "left"
    ).withColumn("reasons", build_reasons(DETECTION_FAILURE_CONDITIONS))
    return messages, detections.select(*detection_facts.columns, "reasons")


def find_duplicate_values(
    tables: Mapping[str, DataFrame], checks: Iterable[UniqueCheck]
) -> DataFrame:
    """Return every value that violates a uniqueness check, cast to string."""
    return _union_all(
        check_unique(tables[check.table], *check.columns).select(
            *_label_columns(check.table, check.column),
            concat_ws(
                ",", *(col(column).cast("string") for column in check.columns)
            ).alias("repeated_value"),
            "occurrences",
        )
        for check in checks
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], checks: Iterable[ForeignKeyCheck]
) -> DataFrame:
    """Return every value that violates a foreign key check, cast to string."""
    return _union_all(
        check_relationship(
            tables[check.table], check.column, tables[check.parent], check.parent_column
        ).select(
            *_label_columns(check.table, check.column),
            col(check.column).cast("string").alias("missing_value"),
            "child_rows",
        )
        for check in checks
    )


def find_failing_rows(
    tables: Mapping[str, DataFrame],
    checks: Iterable[RowCheck],
    id_columns: Sequence[str],
    value_type: str = "string",
) -> DataFrame:
    """Return one row per input row and failed check, with its `bad_value` and any `id_columns` the table has.

    Each table is scanned once for all of its checks.
    """

    def find_violations(table: str, table_checks: list[RowCheck]) -> DataFrame:
        violation_exprs = (
            when(
                ~expr(check.condition),
                struct(
                    *_label_columns(table, check.column),
                    col(check.column).cast(value_type).alias("bad_value"),
                ),
            )
            for check in table_checks
        )
        df = (
            tables[table]
            .withColumn("offence", explode(array(*violation_exprs)))
            .filter("offence is not null")
        )
        return df.select(
            "offence.*", *(column for column in id_columns if column in df.columns)
        )

    violations = _union_all(
        find_violations(table, table_checks)
        for table, table_checks in _group_by_table(checks).items()
    )
    available_id_columns = [name for name in id_columns if name in violations.columns]
    return violations.select(
        "table_name", "column_name", *available_id_columns, "bad_value"
    )


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its `failures` count. All row-level checks on a table run in a single pass."""
    check_ids = {check: check_id for check_id, check in enumerate(checks)}
    violations = []
    for table, row_checks in _group_by_table(
        check for check in check_ids if isinstance(check, RowCheck)
    ).items():
        failed_check_id = explode(
            array(
                *(
                    when(~expr(row_check.condition), check_ids[row_check])
                    for row_check in row_checks
                )
            )
        )
        violations.append(
            tables[table]
            .select(failed_check_id.alias("number"), lit(1).alias("failures"))
            .dropna()
        )
    for check, check_id in check_ids.items():
        if isinstance(check, UniqueCheck):
            duplicates = check_unique(tables[check.table], *check.columns)
            violations.append(
                duplicates.selectExpr(f"{check_id} as number", "1 as failures")
            )
        elif isinstance(check, ForeignKeyCheck):
            orphans = check_relationship(
                tables[check.table],
                check.column,
                tables[check.parent],
                check.parent_column,
            )
            violations.append(
                orphans.selectExpr(f"{check_id} as number", "child_rows as failures")
            )
    totals = (
        _union_all(violations)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
    )
    check_metadata = [
        {
            "number": check_id,
            "table_name": check.table,
            "column_name": check.column,
            "check_name": check.name,
        }
        for check, check_id in check_ids.items()
    ]
    report = totals.sparkSession.createDataFrame(
        pa.Table.from_pylist(check_metadata)
    ).join(totals, "number", "left")
    return report.drop("number").fillna(0).selectExpr("*", "failures = 0 as passed")


def _group_by_table(checks: Iterable[RowCheck]) -> dict[str, list[RowCheck]]:
    checks_by_table = {}
    for check in checks:
        checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table


def _label_columns(table: str, column: str) -> list[Column]:
    return [lit(table).alias("table_name"), lit(column).alias("column_name")]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
