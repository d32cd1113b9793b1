"""Full-text search: an inverted index and BM25 relevance ranking."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    zeroifnull,
)

from feedmart.functions.text import words
from feedmart.operators.reports import SEARCH_LIMIT, filter_with_channel
from feedmart.session import materialize

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def build_postings(messages: DataFrame) -> DataFrame:
    """Build one posting per message and `word`, with its `occurrences` and the message's `word_count`.

    Messages without a channel are skipped. Term frequencies are run lengths in each row's sorted token array, which
    avoids a shuffle. `is_first_word` flags one posting per message so that messages can be counted cheaply.
    """
    tokenized = filter_with_channel(messages).select(
        "message_id",
        "channel_username",
        sort_array(words("message_text")).alias("words"),
    )
    run_ends = "array_compact(transform(words, (word, i) -> if(word <=> get(words, i + 1), null, i + 1)))"
    runs = tokenized.selectExpr("*", f"{run_ends} as ends").selectExpr(
        "*", "posexplode_outer(ends) as (run, run_end)"
    )
    return runs.filter("run is not null").selectExpr(
        "words[run_end - 1] as word",
        "message_id",
        "channel_username",
        "run_end - coalesce(get(ends, run - 1), 0) as occurrences",
        "size(words) as word_count",
        "run = 0 as is_first_word",
    )


def compute_word_stats(index: DataFrame) -> DataFrame:
    """Compute the document frequency, total occurrences and message ID range of each indexed word."""
    return index.groupBy("word").agg(
        count("*").alias("messages"),
        F.sum("occurrences").alias("occurrences"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )


def tokenize_query(spark: SparkSession, query: str) -> list[str]:
    """Return the distinct query terms, using the same tokenizer as for message text."""
    terms = sorted(set(spark.sql("values (1)").select(words(lit(query))).first()[0]))
    if not terms:
        raise ValueError(f"the query {query!r} holds no word")
    return terms


def bm25_term_score(
    term_freq: Column, doc_freq: int, num_docs: int, total_words: int
) -> Column:
    """Compute a term's contribution to a message's BM25 score, given it occurs in `doc_freq` of `num_docs` messages."""
    idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = col("word_count") * (num_docs / max(total_words, 1))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)


def top_by_score(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows by score, with `result_rank`. Ties at nine decimals are broken by descending ID."""
    order = [F.round("score", 9).desc(), desc("message_id")]
    top_results = scored.orderBy(order).limit(SEARCH_LIMIT.checked(limit))
    rank = row_number().over(Window.orderBy(*order))
    return top_results.select(
        rank.alias("result_rank"), "message_id", "channel_username", "score"
    )


def ranked_search(
    messages: DataFrame, query: str, limit: int = SEARCH_LIMIT.default
) -> DataFrame:
    """Return the messages most relevant to the query by BM25 score, without using an index.

    Each message is tokenized once and reduced to a few counts. Corpus statistics are collected as observed metrics
    while those counts are materialized.
    """
    terms = {
        f"count_{i}": term
        for i, term in enumerate(tokenize_query(messages.sparkSession, query))
    }
    tokenized = filter_with_channel(messages).select(
        "message_id", "channel_username", words("message_text").alias("words")
    )
    counts = tokenized.select(
        "message_id",
        "channel_username",
        size("words").alias("word_count"),
        *(
            (size("words") - size(array_remove("words", term))).alias(name)
            for name, term in terms.items()
        ),
    )
    metrics = Observation()
    doc_counts = [
        count_if(col(name) > 0).alias(name) for name in (*terms, "word_count")
    ]
    counts = materialize(
        counts.observe(
            metrics, zeroifnull(F.sum("word_count")).alias("words"), *doc_counts
        ),
        "counts",
    )
    stats = metrics.get
    term_scores = (
        bm25_term_score(col(name), stats[name], stats["word_count"], stats["words"])
        for name in terms
    )
    matches = counts.filter(reduce(operator.or_, (col(name) > 0 for name in terms)))
    return top_by_score(
        matches.withColumn("score", reduce(operator.add, term_scores)), limit
    )
