"""Toxicity scoring and filtering with a recurrent network trained on a sample of labelled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from feedmart.llm.batches import to_utf8_bytes, map_rows, map_texts
from feedmart.llm.toxicity_model import ToxicityModel, TrainingSettings

TOXICITY_THRESHOLD = 0.7


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 2500,
    max_example_bytes: int = 16_384,
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on the documents that have a `toxic` value of 0 or 1 in `labels`, using only their text as input.

    The sample is limited to `examples_per_label` ids per label, selected by hash. Texts over `max_example_bytes` are
    then dropped. Null ids and labels are ignored. An id is toxic if any of its labels is toxic, and an id with multiple
    texts uses the lexicographically greatest. Without toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    clean_ids, toxic_ids = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_label)
        for label in (False, True)
    )
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    texts = texts.filter(length("text") <= max_example_bytes).join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    sample = (
        texts.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel.fit(
        to_utf8_bytes(sample["text"]), sample["toxic"].to_pylist(), training
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_columns` and `score`, the maximum toxicity (0 to 1) across the text's overlapping windows."""
    return map_texts(
        docs, lambda texts: [model.score(texts)], "score double", keep_columns
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged. Does not trigger a shuffle."""
    return map_rows(
        docs,
        lambda batch, text_column: batch.filter(
            model.score(to_utf8_bytes(batch.column(text_column))) < threshold
        ),
    )
