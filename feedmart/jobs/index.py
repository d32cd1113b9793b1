"""Build an inverted index and search it, reading only the partitions that contain the query terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from feedmart.jobs.outcome import Outcome, finish_job
from feedmart.operators import search
from feedmart.operators.reports import SEARCH_LIMIT
from feedmart.session import task_count
from feedmart.sources.warehouse import Table

WORD_INDEX_TABLE = "word_index"
WORD_BUCKET_COLUMN = "word_bucket"


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(word), num_buckets).cast("int")


def build_index(
    messages: DataFrame, target: Table, num_buckets: int | None = None
) -> Outcome:
    """Rebuild the index, hashing words into `num_buckets` partitions. The default scales with cluster size."""
    num_buckets = num_buckets or 2 * task_count(target.spark)
    postings = search.build_postings(messages).withColumn(
        WORD_BUCKET_COLUMN, _hash_bucket(col("word"), num_buckets)
    )
    draft = target.draft(postings, [WORD_BUCKET_COLUMN], sort_by=["word"])
    messages, words = draft.rows.agg(
        count_if("is_first_word"), zeroifnull(F.sum("occurrences"))
    ).first()
    draft.commit(note={"buckets": num_buckets, "messages": messages, "words": words})
    return finish_job(
        "build_index",
        draft.rows,
        postings=draft.row_count,
        messages=messages,
        words=words,
    )


def search_index(
    index: Table, query: str, limit: int = SEARCH_LIMIT.default
) -> DataFrame:
    """Return the same results as `search.ranked_search`, reading only the postings for the query terms."""
    version = index.version()
    terms = search.tokenize_query(index.spark, query)
    metadata = version.note
    bucket_filter = col(WORD_BUCKET_COLUMN).isin(
        *(_hash_bucket(lit(term), metadata["buckets"]) for term in terms)
    )
    postings = index.read(version).filter(bucket_filter & col("word").isin(terms))
    doc_frequencies = dict(postings.groupBy("word").count().collect())
    term_scores = (
        when(
            col("word") == term,
            search.bm25_term_score(
                col("occurrences"),
                doc_frequencies.get(term, 0),
                metadata["messages"],
                metadata["words"],
            ),
        )
        for term in terms
    )
    scored = postings.groupBy("message_id", "channel_username").agg(
        F.sum(coalesce(*term_scores)).alias("score")
    )
    return search.top_by_score(scored, limit)
