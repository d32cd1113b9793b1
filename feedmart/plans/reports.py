"""Single and batch queries for the three reports, plus full-text search. Default arguments are example values."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.functions.patterns import longest_literal
from feedmart.jobs import deliver, index
from feedmart.operators import reports, requests, search
from feedmart.operators.reports import PRODUCT_LIMIT, SEARCH_LIMIT
from feedmart.plans.inputs import Inputs

EXAMPLE_QUERY = "zorvexin delivery free"


def top_products(
    spark: SparkSession, data_dir: str, limit: int = PRODUCT_LIMIT.default
) -> DataFrame:
    """Return the object classes that appear in the most images."""
    return reports.top_products(Inputs(spark, data_dir).detection_facts(), limit)


def channel_activity(
    spark: SparkSession, data_dir: str, pattern: str = "ORVANE_MEDS"
) -> DataFrame:
    """Return daily message, view and photo counts and average text length for channels matching `pattern`."""
    return reports.channel_activity(
        Inputs(spark, data_dir).calendar_messages(), pattern
    )


def search_messages(
    spark: SparkSession,
    data_dir: str,
    query: str = "ZORVEXIN%birr",
    limit: int = SEARCH_LIMIT.default,
) -> DataFrame:
    """Return the latest messages containing `query`, treating `%` and `_` as wildcards."""
    return reports.search_messages(
        Inputs(spark, data_dir).messages(longest_literal(query)), query, limit
    )


def search_messages_literal(
    spark: SparkSession,
    data_dir: str,
    query: str = "50% off",
    limit: int = SEARCH_LIMIT.maximum,
) -> DataFrame:
    """Return the latest messages containing `query` as a literal substring."""
    return reports.search_messages(
        Inputs(spark, data_dir).messages(query), query, limit, literal=True
    )


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and effective row limit of each report request."""
    validated = requests.validate_requests(Inputs(spark, data_dir)["report_requests"])
    return validated.select("request_id", "status", "effective_limit")


def batch_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for all search requests in a single pass over the messages."""
    inputs = Inputs(spark, data_dir)
    return requests.answer_search_requests(inputs["report_requests"], inputs.messages())


def batch_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for all channel activity requests in a single pass over the messages."""
    inputs = Inputs(spark, data_dir)
    return requests.answer_activity_requests(
        inputs["report_requests"], inputs.calendar_messages()
    )


def batch_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for all top product requests from a single aggregation of the detections."""
    inputs = Inputs(spark, data_dir)
    return requests.answer_product_requests(
        inputs["report_requests"], inputs.detection_facts()
    )


def serve_reports_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts and return typed records for each request, or a status explaining why there are none."""
    inputs = Inputs(spark, data_dir)
    return deliver.serve_reports(inputs.built_warehouse(), inputs["report_requests"])


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index and return each word's document frequency and total occurrences."""
    inputs = Inputs(spark, data_dir)
    return search.compute_word_stats(
        index.build_index(
            inputs.messages(), inputs.warehouse()[index.WORD_INDEX_TABLE]
        ).rows
    )


def ranked_message_search(
    spark: SparkSession,
    data_dir: str,
    query: str = EXAMPLE_QUERY,
    limit: int = SEARCH_LIMIT.default,
) -> DataFrame:
    """Return the messages most relevant to the query terms, ranked by BM25."""
    return search.ranked_search(Inputs(spark, data_dir).messages(), query, limit)


def indexed_message_search(
    spark: SparkSession,
    data_dir: str,
    query: str = EXAMPLE_QUERY,
    limit: int = SEARCH_LIMIT.default,
) -> DataFrame:
    """Write the inverted index and rank messages by BM25, using only the postings for the query terms."""
    inputs = Inputs(spark, data_dir)
    index_table = inputs.warehouse()[index.WORD_INDEX_TABLE]
    index.build_index(inputs.messages(), index_table)
    return index.search_index(index_table, query, limit)
