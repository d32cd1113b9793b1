"""Validate and process a batch of report requests in a single pass over the fact tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, length, lit, row_number, when

from feedmart.functions.patterns import is_valid_pattern
from feedmart.operators import reports
from feedmart.operators.joins import join_skewed
from feedmart.operators.matching import match_patterns
from feedmart.operators.ranking import running_total, top_per_key
from feedmart.operators.records import REPORT_RECORDS, conform_records
from feedmart.operators.reports import MIN_QUERY_LENGTH, PRODUCT_LIMIT, SEARCH_LIMIT
from feedmart.session import materialize

_RESPONSE_KEY = ("request_id", "row_no", "report_name")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `status` (unknown_report, bad_argument, bad_limit or ok) and the `effective_limit` of valid requests."""
    argument = col("argument")
    limit = col("row_limit")
    is_products, is_activity, is_search = (
        col("report_name") == name
        for name in ("top_products", "channel_activity", "search_messages")
    )
    is_too_short = length(argument) < when(is_search, MIN_QUERY_LENGTH).otherwise(1)
    max_limit = when(is_products, PRODUCT_LIMIT.maximum).when(
        is_search, SEARCH_LIMIT.maximum
    )
    default_limit = when(is_products, PRODUCT_LIMIT.default).when(
        is_search, SEARCH_LIMIT.default
    )
    status = (
        when(~(is_products | is_activity | is_search), "unknown_report")
        .when(
            ~is_products
            & (argument.isNull() | is_too_short | ~is_valid_pattern(argument)),
            "bad_argument",
        )
        .when(~is_activity & ~limit.between(1, max_limit), "bad_limit")
        .otherwise("ok")
    )
    effective_limit = when(
        (col("status") == "ok") & ~is_activity, coalesce(limit, default_limit)
    )
    return requests.withColumn("status", status).withColumn(
        "effective_limit", effective_limit
    )


def _filter_valid_requests(requests: DataFrame, report_name: str) -> DataFrame:
    return validate_requests(requests.filter(col("report_name") == report_name)).filter(
        "status = 'ok'"
    )


def _build_search_patterns(requests: DataFrame) -> DataFrame:
    valid_requests = _filter_valid_requests(requests, "search_messages")
    return valid_requests.selectExpr(
        "request_id", "effective_limit", "concat('%', lower(argument), '%') as pattern"
    )


def answer_search_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ranked results for each valid search request.

    Duplicate queries are matched and ranked once, then each request's limit is applied.
    """
    searches = _build_search_patterns(requests)
    matches = match_patterns(
        reports.filter_with_channel(messages), "message_text", searches
    )
    ranked = top_per_key(
        matches,
        ["pattern"],
        reports.message_recency_order(),
        SEARCH_LIMIT.maximum,
        "result_rank",
    )
    results = ranked.join(searches, "pattern").filter("result_rank <= effective_limit")
    return results.selectExpr("request_id", "result_rank", *reports.SEARCH_COLUMNS)


def answer_activity_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return results for each valid activity request. Patterns are matched against daily aggregates, not messages."""
    queries = _filter_valid_requests(requests, "channel_activity").selectExpr(
        "request_id", "lower(argument) as pattern"
    )
    activity = reports.daily_activity(messages)
    matches = match_patterns(activity, "channel_username", queries)
    return join_skewed(matches, queries, ["pattern"]).select(
        "request_id", *activity.columns
    )


def answer_product_requests(requests: DataFrame, detections: DataFrame) -> DataFrame:
    """Return ranked results for each valid product request, reusing one ranking computed at the maximum limit."""
    products = reports.top_products(detections, PRODUCT_LIMIT.maximum)
    ranked = products.withColumn(
        "product_rank",
        row_number().over(Window.orderBy(*reports.detection_count_order())),
    )
    requested_ranks = _filter_valid_requests(requests, "top_products").selectExpr(
        "request_id", "explode(sequence(1, effective_limit)) as product_rank"
    )
    return requested_ranks.join(ranked, "product_rank").select(
        "request_id", "product_rank", *products.columns
    )


def build_responses(
    requests: DataFrame, messages: DataFrame, detections: DataFrame
) -> DataFrame:
    """Build each request's response rows, with a 1-based `row_no`, a `status` and all three reports' typed fields.

    Rows missing a required field have status `bad_record`; the rest are `ok`. A request with no results gets one row
    with `row_no` 0, whose status is the validation error, or `not_found` if the request is valid. A valid product
    request with no results is `ok`.
    """
    activity = answer_activity_requests(requests, messages)
    results = {
        "top_products": answer_product_requests(requests, detections).withColumnRenamed(
            "product_rank", "row_no"
        ),
        "channel_activity": _number_rows_by_day(
            materialize(activity, "activity-answers")
        ),
        "search_messages": answer_search_requests(requests, messages).withColumnRenamed(
            "result_rank", "row_no"
        ),
    }
    typed_dfs = (
        conform_records(
            results[record.source].withColumn("report_name", lit(record.source)),
            record,
            _RESPONSE_KEY,
        )
        for record in REPORT_RECORDS
    )
    records = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), typed_dfs),
        "answers",
    )
    records = records.withColumn(
        "status", when(col("missing_fields") == "", "ok").otherwise("bad_record")
    )

    unmatched = validate_requests(requests).join(
        records.select("request_id").distinct(), "request_id", "left_anti"
    )
    status_expr = "if(status = 'ok' and report_name != 'top_products', 'not_found', status) as status"
    status_rows = unmatched.selectExpr(
        "request_id", "0 as row_no", "report_name", status_expr
    )
    return status_rows.unionByName(
        records.drop("missing_fields"), allowMissingColumns=True
    )


def _number_rows_by_day(activity: DataFrame) -> DataFrame:
    numbered = running_total(
        activity, ["request_id"], col("channel_username"), col("date_fk"), lit(1)
    )
    return numbered.withColumn("row_no", col("running").cast("int"))


def keyword_alerts(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per saved search and matching message. Row limits do not apply to saved searches."""
    searches = _build_search_patterns(
        requests.withColumn("row_limit", lit(None).cast("int"))
    )
    matches = match_patterns(
        reports.filter_with_channel(messages), "message_text", searches
    )
    alerts = join_skewed(matches, searches, ["pattern"])
    return alerts.select(
        "request_id", "message_id", "channel_username", "message_timestamp"
    )
