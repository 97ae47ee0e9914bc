"""Test that reports return the same rows from a warehouse with surrogate keys as from staging."""

import pytest

from starmart.cli import REPORTS_BY_NAME, get_report_inputs, run_report
from starmart.plans.refresh import draft_warehouse
from starmart.sources.layer import open_output_layer
from starmart.sources.staging import ParquetExport
from starmart.sql_checks import get_sql, statements
from tests.helpers import assert_same_rows, running_selected

STAR_SCHEMA_REPORTS = [
    name
    for name in REPORTS_BY_NAME
    if name in statements() and "star" in get_report_inputs(name)
]


@pytest.fixture(scope="module")
def results(request, spark, export):
    staging = ParquetExport(spark, export)
    warehouse = draft_warehouse(open_output_layer(spark), staging)

    def collect_report(name):
        return run_report(name, staging, warehouse).toArrow()

    with running_selected(request, collect_report) as futures:
        yield futures


@pytest.mark.parametrize("name", STAR_SCHEMA_REPORTS)
def test_warehouse_report_matches_reference_sql(request, results, export, name):
    assert_same_rows(results[request.node.nodeid].result(), export, get_sql(name))
