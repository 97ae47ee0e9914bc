"""Test every deterministic query against its reference SQL, on dirty and empty tables."""

import inspect

import pytest

from starmart.plans import queries as loads
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.sql_checks import get_sql, statements
from starmart.steps import cleaning, dating, joining, storing, summing
from tests.helpers import assert_same_rows, assert_sorted, running_selected

QUERIES = {
    name: query
    for module in (loads, quality, reports, storing, cleaning, dating, joining, summing)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in statements()
}

SORT_KEYS = {
    "monthly_revenue_yoy": "year month",
    "monthly_revenue_trend": "year month",
    "yearly_revenue_trend": "year",
    "top_sellers_per_state": "seller_state rank_in_state",
    "top_sellers": "seller_rank",
    "top_categories": "category_rank",
    "customer_order_frequency": "orders_count",
    "installment_distribution": "payment_installments",
    "warehouse_refresh": "-row_count table_name",
    "staging_row_counts": "-row_count table_name",
    "payments_by_amount": "-amount order_id payment_type",
}


@pytest.fixture(scope="module")
def folders(rough_export, empty_export):
    return {"rough": rough_export, "empty": empty_export}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    with running_selected(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["rough", "empty"])
def test_query_matches_reference_sql(request, results, folders, name, tables):
    actual = results[request.node.nodeid].result()
    assert_same_rows(actual, folders[tables], get_sql(name))
    if name in SORT_KEYS:
        assert_sorted(actual, SORT_KEYS[name])
