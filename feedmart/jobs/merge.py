"""Update the stored marts incrementally.

Each fact table records its source raw table versions in the same commit as its rows. A merge recomputes only the facts
affected by raw rows written since those versions, and rewrites only the files that contain them. Counts are recomputed
rather than incremented, so an interrupted or repeated merge never double-counts. Apart from `loaded_at`, the result
matches a full rebuild.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count

from feedmart.jobs.build import (
    RawTables,
    StarSettings,
    build_star_schema,
    stage_dim_channels,
)
from feedmart.jobs.outcome import Outcome, finish_job, log, count_by_value
from feedmart.operators import marts
from feedmart.operators.joins import (
    Keys,
    join_skewed,
    may_be_among,
    filter_by_batch_keys,
)
from feedmart.operators.staging import stage_messages
from feedmart.session import materialize, scratch_copy
from feedmart.sources.star import with_fact_month
from feedmart.sources.warehouse import STORED_IN, Warehouse

Changes = dict[str, DataFrame]

_CHANGE_TYPES = ("inserted", "updated", "deleted")


class RebuildRequiredError(Exception):
    """Raised when the stored facts cannot be updated incrementally and need a full rebuild."""


def update_star_schema(
    warehouse: Warehouse, run_time: datetime, settings: StarSettings = StarSettings()
) -> Outcome:
    """Merge raw table changes into all four marts, falling back to a full rebuild when required."""
    raw = RawTables.current(warehouse)
    try:
        changes_for_messages = _read_changes_since(raw, "fct_messages", settings)
        changes_for_detections = _read_changes_since(
            raw, "fct_image_detections", settings
        )
    except RebuildRequiredError as reason:
        log.info("rebuilding the marts: %s", reason)
        return build_star_schema(warehouse, run_time, settings)
    message_result = _merge_messages(raw, changes_for_messages, run_time, settings)
    detection_count = _merge_detections(raw, changes_for_detections, run_time, settings)
    return finish_job(
        "update_star_schema",
        message_result.rows,
        **message_result.counts,
        findings_revised=detection_count,
    )


def merge_message_facts(
    warehouse: Warehouse, run_time: datetime, settings: StarSettings = StarSettings()
) -> Outcome:
    """Merge new and edited messages and late-arriving images into the message facts, and extend the dimensions.

    The result's `rows` holds the changed facts with `images_before` and a `change_type`: inserted, updated, or deleted
    (when an edit leaves a message blank).
    """
    raw = RawTables.current(warehouse)
    return _merge_messages(
        raw, _read_changes_since(raw, "fct_messages", settings), run_time, settings
    )


def _merge_messages(
    raw: RawTables, raw_changes: Changes, run_time: datetime, settings: StarSettings
) -> Outcome:
    table = raw.warehouse["fct_messages"]
    key = settings.key
    key_observation = Observation()
    change_observation = Observation()
    keys = (
        raw_changes["raw_messages"]
        .select(*key)
        .union(raw_changes["raw_images"].select(*key))
        .dropna()
    )
    fact_key = marts.fact_key(key)

    with scratch_copy(
        keys.distinct().observe(key_observation, count("*").alias("keys")),
        "touched-messages",
    ) as affected_keys:
        affected_fact_keys = marts.to_fact_keys(affected_keys)
        key_count = key_observation.get["keys"]
        # Prefilter so the joins do not shuffle every stored payload and fact when there are too many keys to broadcast.
        key_prefilter = may_be_among(affected_keys, *key, count=key_count)
        candidate_facts = table.located().filter(
            may_be_among(affected_fact_keys, *fact_key, count=key_count)
        )
        images = join_skewed(
            raw["raw_images"].filter(key_prefilter), affected_keys, key, "left_semi"
        )
        new_facts = settings.message_facts(
            filter_by_batch_keys(
                affected_keys, raw["raw_messages"].filter(key_prefilter), key
            ),
            images,
            run_time,
        )
        existing_facts = filter_by_batch_keys(
            affected_fact_keys, candidate_facts, fact_key
        )
        changes = marts.fact_changes(
            existing_facts, new_facts, fact_key, keep=[STORED_IN]
        )
        changes = changes.observe(
            change_observation,
            *count_by_value("change_type", _CHANGE_TYPES),
            collect_set(STORED_IN).alias("files"),
        )
        changes = materialize(changes.drop(STORED_IN), "fact-changes")
    counts = {name: change_observation.get[name] for name in _CHANGE_TYPES}

    # Add dimension rows before committing the facts and remove unused ones after, to preserve referential integrity.
    _extend_dimensions(raw.warehouse, raw_changes["raw_messages"], settings)
    upserts = with_fact_month(
        changes.filter("change_type != 'deleted'").select(new_facts.columns)
    )
    # Inserts replace no existing rows, and the files containing the updated and deleted rows were collected above.
    stale_keys = changes.filter("change_type != 'inserted'").select(*fact_key)
    keys_to_replace = Keys.of(stale_keys, counts["updated"] + counts["deleted"]).found(
        change_observation.get["files"], only_there=True
    )
    table.upsert(upserts, fact_key, raw.note(settings), replacing=keys_to_replace)
    if counts["deleted"]:
        stage_dim_channels(raw, table.read()).commit()
    return finish_job("merge_message_facts", changes, **counts)


def _merge_detections(
    raw: RawTables, raw_changes: Changes, run_time: datetime, settings: StarSettings
) -> int:
    """Recompute detection facts for images with a new detection or changed message. Return the upserted row count."""
    table = raw.warehouse["fct_image_detections"]
    detections = raw["raw_detections"]
    changed_ids = raw_changes["raw_messages"].select("message_id").distinct()
    changed_message_detections = join_skewed(
        detections, changed_ids, ["message_id"], "left_semi"
    )
    sources = (
        changed_message_detections,
        raw_changes["raw_detections"],
        raw_changes["raw_images"],
    )
    paths = reduce(DataFrame.union, (df.select("image_path") for df in sources))

    with scratch_copy(paths.distinct(), "touched-images") as affected_paths:
        latest_detections = marts.latest_detections(
            join_skewed(detections, affected_paths, ["image_path"], "left_semi")
        )
        new_facts = settings.detection_facts(
            latest_detections,
            raw["raw_images"],
            raw.warehouse["fct_messages"].read(),
            run_time,
        )
        return table.upsert(
            with_fact_month(new_facts),
            ["image_path"],
            raw.note(settings),
            replacing=affected_paths,
        ).row_count


def _read_changes_since(raw: RawTables, mart: str, settings: StarSettings) -> Changes:
    """Return the rows written to each raw table since the mart was last updated."""
    metadata = raw.warehouse[mart].version().note
    if metadata.get("settings") != settings.label():
        raise RebuildRequiredError(f"{mart} has not been built {settings.label()}")
    for name, version in raw.versions.items():
        if version.last_removal > metadata[name]:
            raise RebuildRequiredError(
                f"{name} has been rewritten since {mart} was built"
            )
    return {
        name: raw.warehouse[name].read(version, after=metadata[name])
        for name, version in raw.versions.items()
    }


def _extend_dimensions(
    warehouse: Warehouse, raw_messages: DataFrame, settings: StarSettings
) -> None:
    """Add new channels and dates to the dimensions, staging only messages whose channel or date is not yet present."""
    channels = warehouse["dim_channels"]
    dates = warehouse["dim_dates"]
    new_channel_messages = join_skewed(
        raw_messages, channels.read(), ["channel_username"], "left_anti"
    )
    channels.append(marts.dim_channels(stage_messages(new_channel_messages)))
    if settings.widen_calendar and dates.exists():
        current_range = settings.calendar.covering_all(dates.read(), "date_pk")
        required_range = marts.extend_calendar(
            stage_messages(raw_messages), current_range
        )
        if required_range != current_range:
            dates.replace(marts.dim_dates(warehouse.spark, required_range))
