"""Queries that run data quality checks on the warehouse and reconcile it with the lake."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmart.jobs.deliver import check_warehouse, release_marts
from feedmart.operators import marts, quality, reconcile
from feedmart.operators.quality import UniqueCheck
from feedmart.plans.inputs import RUN_TIME, Inputs
from feedmart.schemas import DETECTION_KEY, RAW_TABLES
from feedmart.session import materialize

UNIQUE_KEY_CHECKS = (
    UniqueCheck("raw_messages", ("message_id",)),
    UniqueCheck("raw_images", ("image_path",)),
    UniqueCheck("feed_posts", ("id",)),
    UniqueCheck("feed_posts", ("photo_id",)),
)


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then count the failures of each of the 29 declared checks."""
    return check_warehouse(Inputs(spark, data_dir).built_warehouse()).rows


def quarantine_failing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, quarantine failing facts and return each fact's failure reasons (empty if published)."""
    data = Inputs(spark, data_dir)
    release_warehouse = data.warehouse()
    release_marts(data.built_warehouse(), release_warehouse)
    facts = (
        release_warehouse[prefix + name].read().withColumn("table_name", lit(name))
        for name in marts.FACTS
        for prefix in ("", "quarantined_")
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), facts
    )
    return combined_df.select("table_name", *DETECTION_KEY, "reasons").fillna(
        "", "reasons"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in the raw table keys and feed ID columns."""
    data = Inputs(spark, data_dir)
    return quality.find_duplicate_values(
        {check.table: data[check.table] for check in UNIQUE_KEY_CHECKS},
        UNIQUE_KEY_CHECKS,
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required fact table column."""
    facts = _build_fact_tables(Inputs(spark, data_dir))
    checks = [check for check in quality.NOT_NULL_CHECKS if check.table in facts]
    return quality.find_failing_rows(facts, checks, DETECTION_KEY).drop("bad_value")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values in the marts and their upstream raw tables."""
    data = Inputs(spark, data_dir)
    message_keys = materialize(
        data.messages().select(
            "message_id", "channel_username", "channel_fk", "date_fk"
        ),
        "fact-keys",
    )
    tables = {name: data[name] for name in RAW_TABLES} | {
        "dim_channels": marts.dim_channels(message_keys),
        "dim_dates": marts.dim_dates(spark),
        "fct_messages": message_keys,
        "fct_image_detections": marts.fct_image_detections(
            data["raw_detections"], message_keys, RUN_TIME
        ),
    }
    return quality.find_orphan_keys(
        tables, quality.MART_FOREIGN_KEYS + quality.RAW_FOREIGN_KEYS
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose view count, image count or confidence score is out of range."""
    checks = [*quality.NON_NEGATIVE_CHECKS, quality.CONFIDENCE_RANGE_CHECK]
    return quality.find_failing_rows(
        _build_fact_tables(Inputs(spark, data_dir)), checks, DETECTION_KEY, "double"
    ).drop("table_name")


def check_image_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages flagged as photos that have no registered image."""
    return quality.check_image_consistency(Inputs(spark, data_dir).message_facts())


def message_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message IDs shared by multiple channels, where a key without the channel drops or misattributes data."""
    data = Inputs(spark, data_dir)
    return reconcile.message_id_collisions(
        data["raw_messages"], data["raw_images"], data["message_files"]
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in stored payloads to detect drift from the schema that staging expects."""
    return reconcile.payload_key_profile(Inputs(spark, data_dir)["raw_messages"])


def reconcile_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image paths that are inconsistent across the messages, the image table and the lake."""
    data = Inputs(spark, data_dir)
    return reconcile.reconcile_image_paths(
        data.messages(), data.images(), data.lake().image_listing()
    )


def reconcile_landing_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's latest run summary with the message files in the lake."""
    return reconcile.reconcile_landing_summaries(
        Inputs(spark, data_dir)["message_files"]
    )


def _build_fact_tables(data: Inputs) -> dict[str, DataFrame]:
    """Build both fact tables, parsing the payloads once and keeping only the message columns that are checked."""
    messages = materialize(
        data.message_facts().select(*quality.REQUIRED_COLUMNS["fct_messages"]),
        "checked-facts",
    )
    detections = marts.fct_image_detections(data["raw_detections"], messages, RUN_TIME)
    return {"fct_messages": messages, "fct_image_detections": detections}
