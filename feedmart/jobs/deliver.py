"""Run data quality checks on the marts and publish them to downstream consumers."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, lit

from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators.marts import FACTS
from feedmart.operators.quality import (
    quality_report,
    build_warehouse_checks,
    with_failure_reasons,
)
from feedmart.operators.records import ENTITIES, conform_records
from feedmart.operators.requests import build_responses
from feedmart.schemas import MESSAGE_KEY, RAW_TABLES
from feedmart.session import run_concurrently
from feedmart.sources.serving import ServingStore, open_serving_store
from feedmart.sources.star import StoredMarts, draft_mart
from feedmart.sources.warehouse import Warehouse


class DataQualityError(Exception):
    """Raised when a release is blocked by check failures that quarantining individual fact rows cannot resolve."""


def check_warehouse(warehouse: Warehouse, key: Sequence[str] = MESSAGE_KEY) -> Outcome:
    """Run all quality checks, store the report and return it as `rows`. The `passed` metric is true if all passed."""
    tables = {name: warehouse[name].read() for name in RAW_TABLES} | StoredMarts(
        warehouse
    ).read_all()
    observation = Observation()
    metrics = [expr("count_if(not passed) as failed"), expr("every(passed) as passed")]
    report = warehouse["quality_report"].replace(
        quality_report(tables, build_warehouse_checks(key)).observe(
            observation, *metrics
        )
    )
    return finish_job(
        "check_warehouse", report.rows, checks=report.row_count, **observation.get
    )


def release_marts(
    warehouse: Warehouse, release: Warehouse, key: Sequence[str] = MESSAGE_KEY
) -> Outcome:
    """Copy the marts to `release`, routing invalid fact rows, with all columns, to its `quarantined_<mart>` tables.

    The cleaned marts are validated before any table is committed. If a check still fails, this raises
    `DataQualityError` and leaves the previous release unchanged. `counts` holds the row count of each table written.
    """
    tables = StoredMarts(warehouse).read_all()
    quarantined = {}
    for name, checked_df in zip(
        FACTS, with_failure_reasons(*(tables[name] for name in FACTS))
    ):
        tables[name] = checked_df.filter("reasons = ''").drop("reasons")
        quarantined[f"quarantined_{name}"] = checked_df.filter("reasons != ''")
    writes = {
        name: partial(release[name].draft, df) for name, df in quarantined.items()
    }
    writes |= {
        name: partial(draft_mart, release[name], df) for name, df in tables.items()
    }
    drafts = dict(zip(writes, run_concurrently(warehouse.spark, *writes.values())))

    checks = [check for check in build_warehouse_checks(key) if check.table in tables]
    if (
        failed_checks := quality_report(
            {name: drafts[name].rows for name in tables}, checks
        )
        .filter("not passed")
        .collect()
    ):
        raise DataQualityError(
            ", ".join(
                f"{row.check_name} of {row.table_name}.{row.column_name}"
                for row in failed_checks
            )
        )
    return finish_job(
        "release_marts",
        **{name: draft.commit().row_count for name, draft in drafts.items()},
    )


def serve_reports(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return a response for each report request, reading only the stored marts. See `requests.build_responses`."""
    marts = StoredMarts(warehouse)
    return build_responses(requests, marts.messages(), marts.detections())


def publish_marts(
    warehouse: Warehouse, location: str, options: Mapping[str, str] | None = None
) -> ServingStore:
    """Copy the four marts to a folder or a `jdbc:` URL, and return a serving store that reads them by name."""
    store = open_serving_store(warehouse.spark, location, options)
    tables = StoredMarts(warehouse).read_all()
    run_concurrently(
        warehouse.spark,
        *(partial(store.write, name, df) for name, df in tables.items()),
    )
    return store


def export_records(marts: Mapping[str, DataFrame], target: Warehouse) -> Outcome:
    """Write each entity's complete records to `<entity>_records` and incomplete ones to `refused_<entity>_records`.

    The result's `rows` holds record counts by entity and `missing_fields`, an empty string for complete records.
    """

    def export_entity(entity: str, complete: bool) -> DataFrame:
        records = conform_records(marts[ENTITIES[entity].source], ENTITIES[entity])
        if complete:
            accepted = target[f"{entity}_records"].replace(
                records.filter("missing_fields = ''").drop("missing_fields")
            )
            return accepted.rows.select(
                lit(entity).alias("entity"), lit("").alias("missing_fields")
            )
        rejected = target[f"refused_{entity}_records"].replace(
            records.filter("missing_fields != ''")
        )
        return rejected.rows.select(lit(entity).alias("entity"), "missing_fields")

    export_tasks = (
        partial(export_entity, entity, complete)
        for entity in ENTITIES
        for complete in (True, False)
    )
    exported = reduce(DataFrame.union, run_concurrently(target.spark, *export_tasks))
    totals = exported.groupBy("entity", "missing_fields").agg(
        count("*").alias("records")
    )
    return finish_job("export_records", totals, entities=len(ENTITIES))
