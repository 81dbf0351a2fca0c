"""Loading new rows into a stored mart gives what a full build gives, without reading old sale lines again."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.plans import refresh
from snowmart.plans.mart import SALES_QUARANTINE, build_mart
from snowmart.sources.feeds import FEED_SCHEMAS, feed_path, read_feeds
from tests.conftest import data_dir
from tests.feeds import CRM_CUSTOMERS, CRM_SALES, PRODUCT_VERSIONS, write_feeds


def named(mart):
    """The tables that loads change, with business keys in place of surrogate keys."""
    products = mart.dim_product.select("product_id", "product_key")
    sales = (mart.fact_sales.join(products, "product_id").join(mart.dim_customer.select("customer_id", "customer_key"), "customer_id")
             .join(mart.dim_location.select("location_id", "country"), "location_id"))
    return {
        "customers": mart.dim_customer.drop("customer_id"), "products": mart.dim_product.drop("product_id"),
        "prices": mart.fact_product_price.join(products, "product_id").drop("product_id", "product_price_id"),
        "sales": sales.drop("product_id", "customer_id", "location_id"),
        "quarantine": mart[SALES_QUARANTINE], "calendar": mart.dim_time,
    }


def assert_same_mart(got, want):
    want = named(want)
    for name, rows in named(got).items():
        other = want[name].select(rows.columns)
        assert rows.exceptAll(other).isEmpty() and other.exceptAll(rows).isEmpty(), name


def add(spark, folder, name, rows):
    """Deliver ``rows`` of a feed as one more file."""
    spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(feed_path(folder, name))


def test_later_rows_lead_to_the_mart_of_all_rows(spark, monkeypatch):
    seen, summary = {}, refresh.load_summary
    monkeypatch.setattr(refresh, "load_summary", lambda before, after: seen.update(before=before, after=after) or summary(before, after))
    counts = {r["table_name"]: r for r in jobs.mart_incremental_refresh(spark, data_dir("sf0.001")).collect()}
    before, after = seen["before"], seen["after"]
    assert_same_mart(after, jobs.mart_for(spark, data_dir("sf0.001")))
    for table, key in (("dim_customer", "customer"), ("dim_product", "product")):
        ids = [f"{key}_id", f"{key}_key"]
        assert before[table].select(ids).exceptAll(after[table].select(ids)).isEmpty()  # members keep their keys
        assert after[table].select(ids[0]).distinct().count() == counts[table]["rows_after"]
    assert counts["fact_sales"]["rows_before"] < counts["fact_sales"]["rows_after"] == after.fact_sales.count()


@pytest.fixture
def delivered(spark, tmp_path):
    return write_feeds(spark, str(tmp_path / "feeds"))


def test_one_new_line_loads_one_line(spark, delivered):
    first = jobs.mart_for(spark, delivered)
    add(spark, delivered, "crm_sales", [("SO0000000010", *CRM_SALES[1][1:])])
    second = jobs.mart_for(spark, delivered)
    assert second.path == first.path and second.fact_sales.count() == first.fact_sales.count() + 1
    assert spark.read.parquet(f"{second.path}/loads/fact_sales").count() == 1
    assert jobs.mart_for(spark, delivered) is second  # nothing new


def test_a_late_version_and_a_new_customer_reach_stored_lines(spark, delivered):
    first = jobs.mart_for(spark, delivered)
    # Made up: a version that starts before lines already stored, and the customer of a quarantined line.
    add(spark, delivered, "product_versions", [(20, PRODUCT_VERSIONS[0][1], "Drill", "11", "R ", date(2020, 12, 1), None)])
    add(spark, delivered, "crm_customers", [(20, "CU999999999", *CRM_CUSTOMERS[0][2:6], date(2021, 1, 1), 3)])
    second = jobs.mart_for(spark, delivered)
    assert second.path == first.path
    costs = {r["order_id"]: r["unit_cost"] for r in second.fact_sales.collect()}
    assert costs["SO0000000002"] == D("11.00") and costs["SO0000000003"] == D("12.00") and costs["SO0000000001"] is None
    reasons = {r["sls_ord_num"]: r["reasons"] for r in second[SALES_QUARANTINE].collect()}
    assert reasons["SO0000000005"] == ["missing_ship_date"]
    assert_same_mart(second, build_mart(spark, read_feeds(spark, delivered), f"{delivered}-full"))
    # Another load meets the replaced parts.
    add(spark, delivered, "crm_sales", [("SO0000000011", *CRM_SALES[0][1:3], date(2026, 2, 1), date(2026, 2, 2), date(2026, 2, 3), 1,
                                         D("9.00"), D("9.00"), datetime(2026, 2, 1))])
    assert_same_mart(jobs.mart_for(spark, delivered), build_mart(spark, read_feeds(spark, delivered), f"{delivered}-full2"))


def test_a_stopped_load_leaves_the_mart_and_its_rerun_completes_it(spark, delivered, monkeypatch):
    mart = build_mart(spark, read_feeds(spark, delivered), f"{delivered}-mart")
    new = {name: getattr(read_feeds(spark, delivered), name).limit(0) for name in refresh.LOADABLE}
    new["crm_sales"] = spark.createDataFrame([("SO0000000012", *CRM_SALES[1][1:])], FEED_SCHEMAS["crm_sales"])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "record_done", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.load_new_rows(mart, read_feeds(spark, delivered), new, "monday")
    assert refresh.with_loads(mart).fact_sales.count() == mart.fact_sales.count()
    for _ in range(2):  # the second time changes nothing
        loaded = refresh.load_new_rows(mart, read_feeds(spark, delivered), new, "monday")
        assert loaded.fact_sales.filter(F.col("order_id") == "SO0000000012").count() == 1
        assert loaded.fact_sales.count() == mart.fact_sales.count() + 1


def test_a_changed_file_leads_to_a_full_build(spark, delivered):
    first = jobs.mart_for(spark, delivered)
    spark.createDataFrame([("CU000000001", "Germany")], FEED_SCHEMAS["erp_locations"]).write.mode("append").parquet(
        feed_path(delivered, "erp_locations"))
    assert jobs.mart_for(spark, delivered).path != first.path
