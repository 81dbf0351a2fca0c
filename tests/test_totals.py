"""Distinct orders at several levels, counted from sets of groups."""

from decimal import Decimal

from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.plans.analytics import totals_at
from tests.conftest import data_dir
from tests.test_plans import plan


def test_an_order_counts_once_at_every_level(spark):
    rows = [("o1", "a", 1), ("o1", "a", 2), ("o1", "b", 1), ("o2", "a", 1), ("o2", "a", 1), ("o3", None, 1)]
    lines = spark.createDataFrame(rows, "order_id string, k string, y int").withColumn("sales_amount", F.lit(Decimal("2.00")))
    got = {(r["level"], r["k"], r["y"]): (r["revenue"], r["lines"], r["orders"])
           for r in totals_at(lines, ["k", "y"], [["k", "y"], ["k"], []]).collect()}
    assert got == {
        (0, "a", 1): (6, 3, 2), (0, "a", 2): (2, 1, 1), (0, "b", 1): (2, 1, 1), (0, None, 1): (2, 1, 1),
        (1, "a", None): (8, 4, 2), (1, "b", None): (2, 1, 1), (1, None, None): (2, 1, 1), (2, None, None): (12, 6, 3)}
    assert totals_at(lines.limit(0), ["k", "y"], [["k"], []]).count() == 0


def test_orders_are_not_repeated_for_each_grouping(spark):
    text = plan(jobs.sales_cube_category_region_year(spark, data_dir("sf0.001")))
    assert "Expand" not in text
