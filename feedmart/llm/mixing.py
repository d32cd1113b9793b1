"""Mix sources to target weights using full epochs, then a quality-weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). Each document's key is an
exponential variate divided by its quality, and documents are selected in ascending key order until their source's
budget is reached. The sources table is never collected to the driver, so high-cardinality sources such as web hosts
are supported.
"""

import string
from collections.abc import Sequence
from operator import ne

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmart.llm.batches import to_utf8_bytes
from feedmart.llm.words import iter_text_chunks
from feedmart.operators.joins import join_skewed
from feedmart.session import materialize, task_count

MIN_QUALITY = 0.01
_BANDS_PER_TASK = 8
_BANDS_PER_SECTION = 64
_NON_PROSE_BYTES = (string.punctuation + string.digits).encode()


def mix_sources(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of `doc_stats` (`doc_id`, `source`, `size`, `quality`) in the mix.

    A budget of `share` times the total size is allocated in proportion to each `source`'s `weight` in `weights`. Each
    target is capped at `max_epochs` times its source's size, and the excess is redistributed to the other sources.
    Returns the four input columns plus `source_size`, `target` and `copies`. The size sampled from each source is
    within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight get no copies, and duplicate weight rows are
    summed. A null size is treated as 0, and a quality that is null or below `MIN_QUALITY` as `MIN_QUALITY`. Rows equal
    in all four columns share a sampling key and count as one document. Results are deterministic for a given `seed`,
    regardless of partitioning.
    """
    plan = plan_mix(doc_stats, weights, share, max_epochs, seed)
    with_plan = join_skewed(
        _with_sampling_keys(
            doc_stats.select("doc_id", "source", "size", "quality"), seed
        ),
        plan,
        ["origin"],
    )
    return with_plan.select(
        "doc_id",
        "source",
        "size",
        "quality",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def resample_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat or drop each row of `docs` according to a `plan` built from `compute_document_stats(docs)`."""
    with_stats = docs.select(
        "doc_id",
        "source",
        struct("*").alias("row"),
        _text_stats_column().alias("measures"),
    )
    with_plan = join_skewed(
        _with_sampling_keys(with_stats.select("*", "measures.*"), seed),
        plan,
        ["origin"],
    )
    return with_plan.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    ).select("row.*")


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of `doc_id`, `source`, `size` and `quality`.

    `size` is the word count after splitting on ASCII whitespace. `quality`, from 0 to 1, is the fraction of bytes that
    are neither digits nor punctuation, times the fraction of words that differ from the previous word. Both are 0 for
    null text.
    """
    with_stats = docs.select("doc_id", "source", _text_stats_column().alias("measures"))
    return materialize(
        with_stats.select("doc_id", "source", "measures.*"), "document-sizes"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = materialize(sources.withColumn("band", spark_partition_id()), "sources")
    ranked = _with_prefix_sum(
        sources.withColumn("size", lit(1)), [], asc_nulls_last("source")
    )
    weight_idx = (col("before") % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Materialize one row per source with its `target`, full `epochs` and the `cutoff` key for an extra copy."""
    keyed = _with_sampling_keys(
        doc_stats.select("doc_id", "source", "size", "quality"), seed
    )
    sources = keyed.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        F.max("quality").alias("best_quality"),
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(sources, "source-sizes")
    total_size, num_docs = sources.agg(F.sum("source_size"), F.sum("documents")).first()
    sources = sources.withColumn(
        "target", _compute_target_sizes(sources, share * (total_size or 0), max_epochs)
    )
    sources = sources.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )

    # Keys are roughly exponential, so this range-partitions a source of any size into similarly sized bands.
    num_bands = ceil(
        col("documents")
        * _BANDS_PER_TASK
        * task_count(doc_stats.sparkSession)
        / (num_docs or 1)
    )
    band = floor(-num_bands * expm1(-col("key") * col("best_quality") / 2))
    budget = col("target") - col("epochs") * col("source_size")
    candidates = join_skewed(keyed, sources, ["origin"]).groupBy(
        "origin", band.alias("band"), "key", budget.alias("budget")
    )
    candidates = _with_prefix_sum(
        candidates.agg(F.sum("size").alias("size")), ["origin"], col("key")
    )
    cutoffs = (
        candidates.filter("before + size / 2 < budget")
        .groupBy("origin")
        .agg(F.max("key").alias("cutoff"))
    )
    plan = sources.join(cutoffs, "origin", "left").select(
        "origin", "source_size", "target", "epochs", "cutoff"
    )
    return materialize(plan, "mix-plan")


def _compute_target_sizes(
    sources: DataFrame, total_budget: float, max_epochs: float
) -> Column:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    max_size = col("source_size") * float(max_epochs)
    weighted_sources = sources.filter("weight > 0")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight >= max_size
        num_capped, capped_size, uncapped_weight = weighted_sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(col("weight") * size_per_weight, max_size)
        size_per_weight = (total_budget - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _with_prefix_sum(
    df: DataFrame, group_keys: list[str], order_by: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each group.

    `band` must be an integer column that is non-decreasing in `order_by`. The sum is hierarchical: rows within bands,
    then bands within sections, so only the section totals need a window over the entire group.
    """

    def sum_preceding(order_by: Column | str, *partition_keys: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*group_keys, *partition_keys).orderBy(order_by)
        ) - col("size")

    section = floor(col("band") / _BANDS_PER_SECTION).alias("section")
    bands = df.groupBy(*group_keys, section, "band").agg(F.sum("size").alias("size"))
    sections = bands.groupBy(*group_keys, "section").agg(F.sum("size").alias("size"))
    bands = bands.join(
        sections.select(
            *group_keys, "section", sum_preceding("section").alias("before")
        ),
        [*group_keys, "section"],
    )
    bands = bands.select(
        *group_keys,
        "band",
        (col("before") + sum_preceding("band", "section")).alias("before")
    )
    return df.join(bands, [*group_keys, "band"]).withColumn(
        "before", col("before") + sum_preceding(order_by, "band")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return struct("source").alias("origin")


def _with_sampling_keys(doc_stats: DataFrame, seed: int) -> DataFrame:
    size = greatest(col("size").cast("long"), lit(0))
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size, quality), 12) + 0.5
    ) / 2**52
    return doc_stats.withColumns(
        {
            "origin": _null_safe_source_key(),
            "key": -ln(uniform) / quality,
            "size": size,
            "quality": quality,
        }
    )


def _copy_count() -> Column:
    return col("epochs") + when(col("key") <= col("cutoff"), 1).otherwise(0)


def _text_stats_column() -> Column:
    @arrow_udf("size long, quality double")
    def compute_text_stats(texts: pa.Array) -> pa.Array:
        stats_type = pa.struct([("size", pa.int64()), ("quality", pa.float64())])
        return pa.array(
            [_compute_size_and_quality(text) for text in to_utf8_bytes(texts)],
            stats_type,
        )

    return compute_text_stats(col("text").cast("binary"))


def _compute_size_and_quality(text: bytes) -> tuple[int, float]:
    word_count, non_repeat_count, words = 0, 0, [b""]
    for chunk in iter_text_chunks(text):
        words = words[-1:] + chunk.split()
        word_count += len(words) - 1
        non_repeat_count += sum(map(ne, words, words[1:]))
    if not word_count:
        return 0, 0.0
    prose_ratio = len(text.translate(None, _NON_PROSE_BYTES)) / len(text)
    return word_count, prose_ratio * non_repeat_count / word_count
