"""Test that each predefined query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
import inspect

import pytest

from tests.crosscheck import assert_matches_sql

QUERY_MODULES = "landing loading star detection reports quality products channels steps maintenance".split()
ORDERED_QUERIES = {
    "top_products",
    "channel_activity",
    "search_messages",
    "search_messages_literal",
    "pending_images",
}
# SQL cannot decode images, so these are tested against a brute-force implementation elsewhere.
QUERIES_WITHOUT_SQL = {"detect_objects", "enrich_pending_images", "detection_audit"}
QUERIES_WITHOUT_SQL |= {"catch_up_missed_runs", "relocate_image_lake"}
# These are tested against their error bounds in test_estimates.py.
APPROXIMATE_QUERIES = {"approx_distinct_senders", "approx_view_quantiles"}


def generate_query_cases():
    for module_name in QUERY_MODULES:
        queries, sql = (
            importlib.import_module(f"feedmart.plans.{name}")
            for name in (module_name, f"{module_name}_sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if (
                query.__module__ == queries.__name__
                and name[0] != "_"
                and name not in QUERIES_WITHOUT_SQL | APPROXIMATE_QUERIES
            ):
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(generate_query_cases()))
def test_query_matches_reference_sql(spark, snapshot, query, sql):
    assert_matches_sql(
        query(spark, snapshot), sql, snapshot, ordered=query.__name__ in ORDERED_QUERIES
    )
