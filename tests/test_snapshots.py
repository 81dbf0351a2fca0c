"""Hand-computed cases of the backlog, the revenue drivers, pushed-down lookups and CSV texts."""

from datetime import date
from decimal import Decimal as D

import pytest

from snowmart import jobs
from snowmart.plans import audits, reports
from snowmart.plans.mart import Mart
from snowmart.sources import csv_feeds
from snowmart.sources.feeds import FEED_SCHEMAS, read_feeds
from tests.feeds import CRM_SALES, write_feeds
from tests.conftest import data_dir


def sale(order, ordered, shipped, due, quantity, amount):
    return (order, "TL-DR-P00-000001", "CU000000001", ordered, shipped, due, quantity, D(amount), D("1.00"), CRM_SALES[0][9])


@pytest.fixture(scope="module")
def two_sales(spark, tmp_path_factory):
    lines = [sale("SO1", date(2021, 3, 1), date(2021, 3, 6), date(2021, 3, 3), 10, "100.00"),
             sale("SO2", date(2022, 3, 1), date(2022, 3, 1), date(2022, 3, 3), 12, "132.00")]
    return write_feeds(spark, str(tmp_path_factory.mktemp("two-sales")), crm_sales=lines)


def test_a_line_is_open_until_shipped_and_overdue_after_its_due_date(spark, two_sales):
    days = {r["day"]: (r["open_lines"], r["open_units"], r["overdue_lines"])
            for r in jobs.shipping_backlog_by_day(spark, two_sales).collect()}
    assert [days[date(2021, 3, d)] for d in range(1, 7)] == [(1, 10, 0)] * 3 + [(1, 10, 1)] * 2 + [(0, 0, 0)]
    assert len(days) == 366 and days[date(2022, 3, 1)] == (0, 0, 0)


def test_revenue_change_splits_into_volume_and_price(spark, two_sales):
    row, = jobs.revenue_change_drivers(spark, two_sales).collect()
    assert (row["category"], row["order_year"], row["revenue_change"], row["range_effect"]) == ("Tools", 2022, D(32), D(0))
    assert (row["volume_effect"], row["price_effect"]) == (pytest.approx(20), pytest.approx(12))


def test_lookups_push_their_conditions_down(spark, capsys):
    mart = jobs.mart_for(spark, data_dir("sf0.01"))
    reports.sales_lookup(mart, "CU000000001", date(2020, 1, 1)).explain("formatted")
    pushed = capsys.readouterr().out
    assert "GreaterThanOrEqual(order_date_id,20200101)" in pushed and "EqualTo(customer_id," in pushed
    assert reports.indexed_sales_lookup(mart, product_keys=[]).count() == 0


def test_every_text_survives_csv(spark, tmp_path):
    texts = ["", None, " a ", 'say "x"', '"', "back\\slash\\", "a,b", "one\ntwo", "one\r\ntwo", "\\\"", "é—'"]
    rows = [(i, "AA-BB", t, t, t, None, None) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["product_versions"])
    csv_feeds.write_feed_csv(feed, f"{tmp_path}/p.csv")
    back = csv_feeds.read_feed_csv(spark, f"{tmp_path}/p.csv", "product_versions").collect()
    assert sorted((r["prd_id"], r["prd_nm"], r["prd_line"], r["_corrupt_record"]) for r in back) == [
        (i, t, t, None) for i, t in enumerate(texts)]


def test_reconciliation_shows_a_lost_row(spark, two_sales):
    mart = jobs.mart_for(spark, two_sales)
    short = Mart(spark, mart.path, {**mart.tables, "fact_sales": mart.fact_sales.limit(1)})
    got = {r["feed"]: r["rows_read"] - r["rejected"] - r["collapsed"] - r["loaded"]
           for r in audits.feed_reconciliation(read_feeds(spark, two_sales), short).collect()}
    assert got == {"product_versions": 0, "crm_customers": 0, "crm_sales": 1}
