"""Topic discovery for messages.

Posts are short and usually cover a single topic, so they are clustered by the cosine similarity of their
IDF-weighted word sets. There are too few words per post for mixed-membership topic models such as LDA.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    ln,
    sort_array,
    struct,
    unwrap_udt,
)

from feedmart.functions.text import extract_alphabetic_words
from feedmart.operators.ranking import top_per_key
from feedmart.session import materialize


def discover_topics(
    messages: DataFrame,
    topics: int = 16,
    num_top_words: int = 8,
    iterations: int = 15,
    num_features: int = 2**15,
    seed: int = 1,
) -> DataFrame:
    """Assign each message a `topic` and `topic_words`, a comma-separated list of that topic's most distinctive words.

    Words are hashed into `num_features` features, so none are dropped and model size is independent of vocabulary size.
    Both columns are null for a message that has no words, or only words that occur in every message.
    """
    words = array_distinct(extract_alphabetic_words("message_text")).alias("words")
    tokenized = materialize(
        messages.select("message_id", "channel_username", words), "topic-words"
    )
    null_topic_exprs = (
        "message_id",
        "channel_username",
        "int(null) as topic",
        "string(null) as topic_words",
    )
    if tokenized.isEmpty():
        return tokenized.selectExpr(*null_topic_exprs)
    term_counts = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    ).transform(tokenized)
    tfidf = (
        IDF(inputCol="counts", outputCol="features")
        .fit(term_counts)
        .transform(term_counts)
    )
    has_features = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    unassigned = tfidf.filter(~has_features).selectExpr(*null_topic_exprs)
    if tfidf.filter(has_features).isEmpty():
        return unassigned

    kmeans = KMeans(
        k=topics,
        distanceMeasure="cosine",
        solver="row",
        maxIter=iterations,
        tol=0.01,
        seed=seed,
    )
    model = kmeans.setParams(initMode="random", predictionCol="topic").fit(
        tfidf.filter(has_features)
    )
    assigned = materialize(
        model.transform(tfidf.filter(has_features)).select(*tokenized.columns, "topic"),
        "topics",
    )
    topic_words = broadcast(_get_top_topic_words(assigned, num_top_words))
    return (
        assigned.join(topic_words, "topic").select(unassigned.columns).union(unassigned)
    )


def _get_top_topic_words(assigned: DataFrame, count: int) -> DataFrame:
    """Return one row per topic with its top `count` words, favouring those both frequent and overrepresented in it."""
    topic_shares = assigned.groupBy("topic").agg(
        (F.count("*") / assigned.count()).alias("share")
    )
    word_counts = (
        assigned.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    expected_count = col("share") * F.sum("count").over(Window.partitionBy("word"))
    scored = word_counts.join(broadcast(topic_shares), "topic").withColumn(
        "score", word_counts["count"] * ln(word_counts["count"] / expected_count)
    )
    top_words = top_per_key(scored, ["topic"], [desc("score"), "word"], count)
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(ranked_words, ",").alias("topic_words")
    )
