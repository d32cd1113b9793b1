"""Predefined jobs over a directory containing the Parquet tables `documents`, `labels` and `embeddings`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from feedmart.llm import (
    byte_pairs,
    language_model,
    licenses,
    mixing,
    neighbours,
    personal_data,
    sharding,
    simhash,
    spot_signatures,
    toxicity,
)
from feedmart.session import materialize, ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold, one of `num_folds`. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the classifier training split (two thirds of the documents)."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(3))


def load_tokenizer(tokenizer_dir: str | None = None) -> byte_pairs.BytePairTokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_pairs.BytePairTokenizer.from_rank_file(
        os.path.join(vocab_dir, VOCABULARY_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under trigram and unigram models trained on 80% of the corpus."""
    scores_df = language_model.score_documents(
        read_documents(spark, data_dir), training=~is_held_out(5)
    )
    held_out = (~col("in_training")).alias("held_out")
    return scores_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document (`taken`) for a corpus-sized mix with at most 3 epochs per source."""
    stats_df = mixing.compute_document_stats(read_documents(spark, data_dir))
    mix_df = mixing.mix_sources(
        stats_df, mixing.assign_cyclic_weights(stats_df, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "quality",
        "copies",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its template coverage and all license matches."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "coverage", "matches"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a hash of those matches and all spans as `kind:start:end`."""
    spans_df = personal_data.find_personal_data(
        read_documents(spark, data_dir), personal_data.default_model()
    )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, personal_data.PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vector whose ID is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping duplicate texts adjacent."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        checksum,
        xxhash64("text").alias("text_hash"),
    )
    records_df = materialize(records_df, "shard-records")
    sharded_df = sharding.assign_shards(
        records_df, num_shards, col("text_hash"), col("doc_id"), col("size")
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and its cluster, linked by Hamming distance <= 2."""
    groups_df = simhash.group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    docs_df = read_documents(spark, data_dir)
    tokenizer = load_tokenizer(tokenizer_dir)
    encoded_df = byte_pairs.encode_documents(
        docs_df, tokenizer, packed=True, round_trip=True
    )
    return encoded_df.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> tuple[Column, Column]:
    """Return SHA-256 columns for packed `token_ids` and `decoded`. The latter equals the original text's digest."""
    return sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose spot signatures have a Jaccard similarity of at least 0.8."""
    return spot_signatures.group_similar_documents(
        read_documents(spark, data_dir), threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the `held_out` third."""
    model = toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    scores_df = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores_df.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted
    )
