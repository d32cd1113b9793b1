"""Convert raw documents to training tokens in five stages, materializing each stage's output before the next."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from feedmart.llm import byte_pairs, mixing, personal_data, queries, simhash, toxicity
from feedmart.session import build_session, materialize, ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels` in `sf_dir`. Rows with null text are kept."""
    model = toxicity.fit_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(ensure_parallelism(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, radius=2
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped, and null text is unchanged."""
    masked_df = personal_data.mask_personal_data(
        ensure_parallelism(docs), personal_data.default_model()
    )
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep the same id."""
    stats_df = mixing.compute_document_stats(ensure_parallelism(docs))
    plan = mixing.plan_mix(
        stats_df, mixing.assign_cyclic_weights(stats_df, queries.SOURCE_WEIGHTS)
    )
    return mixing.resample_documents(ensure_parallelism(docs), plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed `token_ids` (none for null text), with digests of the tokens and the decoded text."""
    tokenizer = queries.load_tokenizer()
    encoded_df = byte_pairs.encode_documents(
        ensure_parallelism(docs),
        tokenizer,
        ("doc_id", "source"),
        packed=True,
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id", "n_tokens", *queries.token_digests(), "source", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
