"""Score a corpus with an n-gram language model trained on it, to separate fluent text from low-quality text.

The model retains every training n-gram, so it grows with the corpus and always stays distributed. Texts are stored in
blocks. Each block sends its distinct n-grams, as hashed keys with local counts, to the shards that own those keys, and
receives their global counts. It then builds its part of the backoff automaton and uses it to score its texts. The
texts are never shuffled, and each n-gram is sent once per block regardless of its frequency. A text that is longer
than a block is split into overlapping chunks, whose scores sum to exactly the score of the full text.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from feedmart.llm import count_exchange
from feedmart.llm.backoff_automaton import (
    BackoffAutomaton,
    TextChunk,
    WittenBellSmoothing,
    Trie,
    build_trie,
    chunk_text,
)
from feedmart.llm.batches import to_utf8_bytes, slices, stable_argsort
from feedmart.session import (
    materialize,
    new_scratch_path,
    task_count,
    temporary_settings,
)

_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
# The request shuffle files dominate disk usage and are no longer needed once the replies are materialized.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: WittenBellSmoothing = WittenBellSmoothing(),
    block_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Score every document with a model trained on the rows where `training` is true.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Returns `doc_id`,
    `in_training`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (the log10 probability under the
    add-half unigram model), `score` (the log10 probability under the full model), `train_tokens` and `perplexity`.

    A null or empty text has only the end-of-text token. A null in `training` is treated as false, duplicate rows are
    each counted and scored, and every score is 0 if there are no training rows. A task needs about 50 times
    `block_bytes` of memory; larger blocks produce fewer, larger messages and do not affect the scores.
    """
    if order < 1 or block_bytes < 1:
        raise ValueError("order and block_bytes must be at least 1")
    blocks, text_bytes = _materialize_blocks(docs, training, order, block_bytes)
    num_shards = max(task_count(docs.sparkSession), text_bytes // block_bytes)
    # Key width scales with the corpus. About one n-gram in 10**8 has a hash collision, or one in 10**6 at 100 TB.
    key_bits = min(64, max(56, text_bytes.bit_length() + 26))

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                trie = _build_block_trie(batch, row_idx, order)
                nodes, keys = _sort_nodes_by_key(trie, key_bits)
                yield count_exchange.requests(
                    block_id, keys, trie.training_count[nodes], num_shards, key_bits
                )

    requests = blocks.drop("row", "doc_id").mapInArrow(
        build_count_requests, count_exchange.REQUEST_SCHEMA
    )
    replies = requests.groupBy("shard").applyInArrow(
        count_exchange.replies, count_exchange.REPLY_SCHEMA
    )
    with temporary_settings(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        replies = materialize(replies, "ngram-counts")
    train_tokens, vocab_size = (
        total or 0
        for total in replies.agg(F.sum("odd_total"), F.sum("odd_keys")).first()
    )

    def score_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        trie = _build_block_trie(block, 0, order)
        counts = np.zeros(len(trie.key), np.int64)
        counts[_sort_nodes_by_key(trie, key_bits)[0]] = count_exchange.decode_counts(
            block_replies.sort_by("shard")
        )
        automaton = BackoffAutomaton(trie, counts, train_tokens, vocab_size, smoothing)

        def sum_per_chunk(values: np.ndarray | int) -> np.ndarray:
            return np.add.reduceat(values * trie.own, trie.bounds[:-1])

        return pa.table(
            {
                "row": block["row"][0].values,
                "doc_id": block["doc_id"][0].values,
                "in_training": block["training"][0].values,
                "n_tokens": sum_per_chunk(1),
                "n_known": sum_per_chunk(np.sign(counts[trie.tokens])),
                "base_score": sum_per_chunk(automaton.root_weight[trie.tokens]),
                "score": sum_per_chunk(automaton.traverse(trie.tokens)),
            }
        )

    replies_by_block = replies.drop("odd_total", "odd_keys").groupBy("block")
    key_types = {
        "row": "long",
        "doc_id": dict(docs.select("doc_id").dtypes)["doc_id"],
        "in_training": "boolean",
    }
    schema = ", ".join(map(" ".join, (key_types | _SUM_COLUMN_TYPES).items()))
    chunk_scores = (
        blocks.groupBy("block")
        .cogroup(replies_by_block)
        .applyInArrow(score_block, schema)
    )
    scores = (
        chunk_scores.groupBy(*key_types)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
        .drop("row")
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


def _materialize_blocks(
    docs: DataFrame, training: Column, order: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Write the text chunks to shared storage, one row per block, and return the blocks and their total size in bytes.

    The `row` column identifies each chunk's input row. Materializing keeps block contents stable across task retries,
    and bucketing avoids shuffling the blocks when they are cogrouped with the replies. Spark only buckets catalog
    tables, so one is registered just long enough to get a DataFrame over the files.
    """
    spark = docs.sparkSession
    table_name = f"feedmart_blocks_{uuid.uuid4().hex}"
    training = coalesce(training, lit(False)).alias("training")
    row_id = monotonically_increasing_id().alias("row")
    rows = docs.select(row_id, "doc_id", training, col("text").cast("binary"))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = enumerate(to_utf8_bytes(batch["text"]))
        row_indices, chunks = zip(
            *(
                (i, chunk)
                for i, text in texts
                for chunk in chunk_text(text, block_bytes, order)
            )
        )
        metadata = batch.drop_columns("text").take(list(row_indices))
        return pa.record_batch(
            [*metadata.columns, *map(pa.array, zip(*chunks))],
            [*metadata.schema.names, *TextChunk._fields],
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(map(chunk_batch, filter(len, batches)), -1, block_bytes):
            columns = [
                pa.ListArray.from_arrays([0, len(block)], column)
                for column in block.columns
            ]
            yield pa.record_batch(
                [*columns, [block.nbytes]], names=[*block.schema.names, "bytes"]
            )

    fields = [*rows.dtypes[:-1], *zip(TextChunk._fields, ("long", "boolean", "binary"))]
    blocks = rows.mapInArrow(
        pack_blocks,
        "".join(f"{column} array<{dtype}>, " for column, dtype in fields)
        + "bytes long",
    )
    num_buckets = min(
        task_count(spark), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = blocks.withColumn("block", monotonically_increasing_id()).write.bucketBy(
        num_buckets, "block"
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_path(spark, "text-blocks"),
        compression="zstd",
    )
    stored_blocks = spark.table(table_name)
    spark.sql(f"drop table {table_name}")
    return (
        stored_blocks.drop("bytes"),
        stored_blocks.agg(F.sum("bytes")).first()[0] or 0,
    )


def _build_block_trie(
    blocks: pa.Table | pa.RecordBatch, row_idx: int, order: int
) -> Trie:
    metadata = (
        blocks[name][row_idx].values.to_numpy(zero_copy_only=False)
        for name in ("training", "lead", "closes")
    )
    return build_trie(to_utf8_bytes(blocks["text"][row_idx].values), *metadata, order)


def _sort_nodes_by_key(trie: Trie, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their keys, truncated to `key_bits`, in ascending key order."""
    keys = trie.key & np.uint64(2**key_bits - 1)
    nodes = stable_argsort(keys[1:]) + 1
    return nodes, keys[nodes]
