"""Jobs without a fixed answer: invariants, rank bounds and comparisons with simple baselines."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.plans import approx
from tests.conftest import data_dir


def test_order_value_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    mart = jobs.mart_for(spark, folder)
    got = {r.region: r for r in approx.approx_order_value_quantiles_by_region(mart).collect()}
    from snowmart.plans.analytics import order_summary
    from snowmart.plans.mart import CUSTOMER_LOOKUP
    orders = order_summary(mart).join(mart[CUSTOMER_LOOKUP], "customer_key").join(mart.dim_location, "location_id")
    by_region = {}
    for r in orders.select("region", "amount").collect():
        by_region.setdefault(r.region, []).append(r.amount)
    for region, values in by_region.items():
        n = len(values)
        assert got[region].orders == n
        for q, v in ((0.5, got[region].p50), (0.95, got[region].p95)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_segments_cover_every_buying_customer_once(spark):
    folder = data_dir("sf0.01")
    seg = jobs.customer_kmeans_segments(spark, folder)
    buyers = jobs.fact_sales(spark, folder).select("customer_id").distinct().count()
    assert seg.count() == buyers == seg.select("customer_key").distinct().count()
    profile = seg.groupBy("segment").agg(F.avg("recency_days").alias("r"), F.avg("frequency").alias("f")).collect()
    assert len(profile) == 5 and len({round(p.r) for p in profile}) > 1


def test_forecast_rows_and_values(spark):
    folder = data_dir("sf0.01")
    fc = jobs.demand_forecast(spark, folder)
    sold = jobs.fact_sales(spark, folder).select("product_id").distinct().count()
    assert fc.count() == 3 * sold
    assert fc.filter(F.col("units_forecast") < 0).count() == 0
    assert fc.select("forecast_month").distinct().count() == 3


def test_lifetime_value_beats_a_zero_guess_on_recent_buyers(spark):
    folder = data_dir("sf0.01")
    clv = jobs.customer_lifetime_value(spark, folder)
    assert clv.filter(F.col("predicted_revenue_12m") < 0).count() == 0
    assert clv.count() == clv.select("customer_key").distinct().count()
    top = clv.orderBy(F.desc("revenue_to_date")).limit(20).agg(F.avg("predicted_revenue_12m")).first()[0]
    low = clv.orderBy("revenue_to_date").limit(20).agg(F.avg("predicted_revenue_12m")).first()[0]
    assert top > low


def test_churn_scores_after_an_observed_query(spark):
    folder = data_dir("sf0.001")
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = jobs.churn_propensity(spark, folder).collect()
    assert rows and all(0 <= r.score <= 1 for r in rows)


def test_recommendations_read_the_sale_lines_for_the_model_alone(spark, sf0001):
    offers = jobs.product_recommendations(spark, sf0001)
    assert not any("/fact_sales/" in f for f in offers.inputFiles())
