"""Expression semantics that differ from the obvious Spark spelling."""

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.plans.dimensions import build_dim_time


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (2, None), (3, None)], "g int, x int")
    got = dict(df.groupBy("g").agg(X.int_mean("x").alias("m")).collect())
    assert got == {1: 1, 2: -1, 3: None}


def test_percent_rounds_half_up_from_counts(spark):
    df = spark.createDataFrame([(1, 800), (2, 3), (1, 8), (0, 0)], "k long, n long")
    got = [r["p"] for r in df.select(X.percent_of_counts("k", "n").alias("p")).collect()]
    assert got == [D("0.13"), D("66.67"), D("12.50"), None]


def test_on_time_rate_counts_null_lines_in_denominator(spark):
    df = spark.createDataFrame([(5, 10), (10, 10), (11, 10), (None, 10)], "s int, d int")
    on = F.count_if(F.coalesce(F.col("s") <= F.col("d"), F.lit(False)))
    got = df.agg(on.alias("k"), F.count(F.lit(1)).alias("n")).select(X.percent_of_counts("k", "n")).first()[0]
    assert got == D("50.00")


def test_week_numbers_start_on_sunday_with_week_one_holding_january_first(spark):
    days = [date(2003, 1, 4), date(2003, 1, 5), date(2005, 1, 1), date(2012, 12, 31), date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(X.week_of_year("d")).collect()] == [1, 2, 1, 53, 54]


def test_calendar_row_for_a_leap_day(spark):
    row = build_dim_time(spark, date(2012, 2, 29), date(2012, 2, 29)).first()
    assert (row.date_id, row.quarter, row.day_of_week, row.day_name, row.month_name, row.week_of_year) == (
        20120229, 1, 4, "Wednesday", "February", 9)


def test_default_calendar_has_8401_days(spark):
    assert build_dim_time(spark).count() == 8401


def test_margin_is_exact_and_null_without_cost(spark):
    df = spark.createDataFrame([(D("100.00"), D("12.50"), 3), (D("100.00"), None, 3)],
                               "a decimal(18,2), c decimal(18,2), q int")
    out = df.select(X.gross_margin("a", "c", "q").alias("m"))
    assert [r.m for r in out.collect()] == [D("62.50"), None]
    assert out.schema["m"].dataType.simpleString() == "decimal(30,2)"


def test_cost_text_parsing(spark):
    raw = ["10", "12.5", " 40", "12.50", "12,50", "1e3", "n/a", "-", "12.", None]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [(r.v, r.p) for r in df.select(X.cost_is_valid("c").alias("v"), X.parse_cost("c").alias("p")).collect()]
    assert got == [(True, D("10.00")), (True, D("12.50")), (True, D("40.00")), (True, D("12.50")),
                   (False, None), (False, None), (False, None), (False, None), (False, None), (True, None)]


def test_declared_default_fills_only_an_omitted_column(spark):
    from snowmart import model
    omitted = spark.createDataFrame([(1, 2)], "product_price_id int, product_id int")
    explicit = spark.createDataFrame([(1, None)], "product_price_id int, is_current boolean")
    assert model.apply_defaults(omitted, model.FACT_PRODUCT_PRICE).first()["is_current"] is False
    assert model.apply_defaults(explicit, model.FACT_PRODUCT_PRICE).first()["is_current"] is None


def test_summaries_refuse_non_additive_measures(spark):
    import pytest
    from snowmart import jobs
    from snowmart.plans import analytics
    from tests.conftest import data_dir
    mart = jobs.mart_for(spark, data_dir("sf0.001"))
    assert analytics.summarize_sales(mart, ["product_id"], ["quantity", "sales_amount"]).count() > 0
    with pytest.raises(ValueError):
        analytics.summarize_sales(mart, ["product_id"], ["unit_price"])


def test_percent_change_rounds_once(spark):
    rows = [("1234499.95", "10000000.00", "12.34"), ("-1.00", "8.00", "-12.50"), ("1.00", "-16.00", "-6.25"),
            ("0.01", "0.03", "33.33"), ("5.00", "0.00", None), (None, "1.00", None)]
    df = spark.createDataFrame(rows, "n string, d string, want string")
    got = df.select(X.percent_change(F.col("n").cast("decimal(18,2)"), F.col("d").cast("decimal(18,2)")).alias("p"), "want")
    assert [None if r.p is None else str(r.p) for r in got.collect()] == [r[2] for r in rows]
