"""Loads on hand-built feeds: every edge case has a hand-computed answer."""

from datetime import date
from decimal import Decimal as D

import pytest

from snowmart import jobs
from snowmart.plans.sql import available
from tests.feeds import write_feeds
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def feeds_dir(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unit_cost_follows_the_period_in_force(spark, feeds_dir):
    got = rows(jobs.cost_as_of(spark, feeds_dir), "order_id", "order_date", "cost")
    assert ("SO0000000001", date(2019, 12, 31), None) in got
    assert ("SO0000000002", date(2020, 12, 31), D("10.00")) in got
    assert got.count(("SO0000000003", date(2021, 1, 1), D("12.00"))) == 2


def test_rejected_lines_carry_sorted_reasons(spark, feeds_dir):
    got = {r["sls_ord_num"]: r["reasons"] for r in jobs.sales_quarantine(spark, feeds_dir).collect()}
    assert got == {
        "SO0000000004": ["unknown_product"],
        "SO0000000005": ["missing_ship_date", "unknown_customer"],
        "SO000000000000000000006": ["order_id_too_long"],
        "SO0000000009": ["missing_quantity"],
    }


def test_accepted_plus_rejected_equal_the_feed(spark, feeds_dir):
    fact = jobs.fact_sales(spark, feeds_dir).count()
    rejected = jobs.sales_quarantine(spark, feeds_dir).count()
    assert fact == 6 and fact + rejected == 10


def test_periods_are_rebuilt_from_starts(spark, feeds_dir):
    got = rows(jobs.fact_product_price(spark, feeds_dir), "product_key", "start_date_id", "end_date_id",
               "cost", "is_current")
    assert got == [
        ("GD-PL-P00-000002", 20200601, None, D("7.00"), True),
        ("LT-LB-P00-000003", 20190101, None, None, True),
        ("TL-DR-P00-000001", 20200101, 20201231, D("10.00"), False),
        ("TL-DR-P00-000001", 20210101, None, D("12.00"), True),
    ]


def test_product_dimension_takes_latest_version_and_resolves_alias(spark, feeds_dir):
    got = rows(jobs.dim_product(spark, feeds_dir), "product_id", "product_key", "product_name", "product_line")
    assert got == [
        (1, "GD-PL-P00-000002", "Planter XL", None),
        (2, "LT-LB-P00-000003", "Bulb", "T"),
        (3, "TL-DR-P00-000001", "Drill Pro", "M"),
    ]
    status = dict(rows(jobs.category_resolution(spark, feeds_dir), "prd_key", "status"))
    assert status["LT-LB-P00-000003"] == "alias" and status["ZZ-QX-P00-000004"] == "unresolved"


def test_customer_dimension_overwrites_with_nulls_and_falls_back_to_erp(spark, feeds_dir):
    got = {r["customer_key"]: r.asDict() for r in jobs.dim_customer(spark, feeds_dir).collect()}
    ann = got["CU000000001"]
    assert (ann["first_name"], ann["last_name"], ann["gender"], ann["marital_status"], ann["birth_date"]) == (
        "Ann", None, "Female", "Married", date(1990, 5, 20))
    bob = got["CU000000002"]
    assert (bob["gender"], bob["marital_status"], bob["birth_date"]) == ("Female", None, None)
    assert got["CU000000004"]["first_name"] is None and got["CU000000004"]["gender"] == "Unknown"
    assert sorted(r["customer_id"] for r in got.values()) == [1, 2, 3, 4]


def test_locations_standardize_and_default_to_unknown(spark, feeds_dir):
    got = rows(jobs.dim_location(spark, feeds_dir), "country", "region")
    assert got == [("Brasil", "Unknown"), ("Germany", "Europe"), ("United States", "North America"),
                   ("Unknown", "Unknown")]
    locs = dict((k, (c, r)) for k, c, r in rows(jobs.customer_locations(spark, feeds_dir),
                                                  "customer_key", "country", "region"))
    assert locs["CU000000003"] == ("Unknown", "Unknown") and locs["CU000000004"] == ("Unknown", "Unknown")


def test_margin_is_null_without_cost(spark, feeds_dir):
    got = rows(jobs.profit_lines(spark, feeds_dir), "order_id", "gross_margin", "customer_name")
    assert ("SO0000000001", None, "Ann") not in got  # last name NULL makes the full name NULL
    assert ("SO0000000001", None, None) in got
    assert ("SO0000000002", D("70.00"), None) in got


def test_calendar_covers_every_fact_date(spark, feeds_dir):
    orphans = jobs.fk_audit(spark, feeds_dir).collect()
    assert len(orphans) == 10 and all(r["orphan_rows"] == 0 for r in orphans)


@pytest.mark.parametrize("name", available())
def test_every_job_matches_its_sql_on_edge_cases(spark, feeds_dir, name):
    assert_same(getattr(jobs, name)(spark, feeds_dir), feeds_dir, name)


def test_lookups_by_customer_order_and_product(spark, feeds_dir):
    from snowmart.plans import reports
    mart = jobs.mart_for(spark, feeds_dir)
    ann = reports.sales_lookup(mart, "CU000000001", date(2020, 1, 1), date(2021, 12, 31))
    assert rows(ann, "order_id", "order_date") == [("SO0000000002", date(2020, 12, 31))]
    assert reports.sales_lookup(mart, "CU999999999").count() == 0
    got = rows(reports.order_lookup(mart, ["SO0000000003", "SO0000000003", "SO9999999999"]), "order_id", "unit_cost")
    assert got == [("SO0000000003", D("12.00")), ("SO0000000003", D("12.00"))]
    history = [tuple(r) for r in reports.price_lookup(mart, "TL-DR-P00-000001").collect()]
    assert history == [(date(2020, 1, 1), date(2020, 12, 31), D("10.00"), False),
                       (date(2021, 1, 1), None, D("12.00"), True)]
    assert reports.price_lookup(mart, "NO-SUCH-KEY").count() == 0
    assert rows(reports.customer_lookup(mart, ["CU000000003", "CU000000003", "CU000000099"]),
                "customer_key") == [("CU000000003",)]
