"""Plan shape: no Python in the hot path, no cartesian or nested-loop joins, pruned and pushed scans."""

import contextlib
import io

import pytest

from snowmart import jobs
from snowmart.plans import facts
from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP
from snowmart.sources.feeds import read_feed
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_load_uses_hash_joins_only(spark):
    folder = data_dir("sf0.001")
    mart = jobs.mart_for(spark, folder)
    v = facts.validate_sales(read_feed(spark, folder, "crm_sales"), mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP])
    text = plan(facts.fact_rows(v))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert not any(f in text for f in FORBIDDEN)


@pytest.mark.parametrize("name", [
    "delivery_performance", "sales_detail", "profit_lines", "price_history", "sales_summary",
    "order_summary", "sales_cube_category_region_year", "top_products_per_category", "fk_orphans",
    "not_null_report", "period_audit", "customer_cohort_retention", "basket_pair_counts",
])
def test_reports_avoid_cartesian_and_python(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(f in text for f in FORBIDDEN), name


def test_report_scans_read_only_needed_columns(spark):
    text = plan(jobs.delivery_performance(spark, data_dir("sf0.001")))
    fact_scans = [line for line in text.splitlines() if "ReadSchema" in line and "days_to_ship" in line]
    assert fact_scans and all("unit_price" not in line and "sales_amount" not in line for line in fact_scans)


def test_lookups_push_filters_to_the_scan(spark):
    text = plan(jobs.order_lookup(spark, data_dir("sf0.001")))
    assert any("PushedFilters" in line and "order_id" in line for line in text.splitlines())
