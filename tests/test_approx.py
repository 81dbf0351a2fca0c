"""Approximate jobs stay within their stated error; samples and itemsets are checked by brute force."""

import itertools
import math
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.functions import expressions as X
from snowmart.plans import approx, baskets
from snowmart.plans.mart import Mart
from snowmart.sources.feeds import read_feed
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    got = dict(jobs.approx_distinct_customers_by_month(spark, folder).collect())
    fact = jobs.fact_sales(spark, folder)
    exact = dict(fact.groupBy(X.month_start(X.key_to_date("order_date_id"))).agg(
        F.count_distinct("customer_id")).collect())
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert got[month] == n if n <= 100 else abs(got[month] - n) <= 0.05 * n


def _within_rank(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_lead_time_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    mart = jobs.mart_for(spark, folder)
    got = {r.category: r for r in approx.approx_lead_time_quantiles(mart).collect()}
    from snowmart.plans.analytics import with_category
    rows = with_category(mart, mart.fact_sales.filter("days_to_ship is not null")
                         .select("product_id", "days_to_ship")).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r.days_to_ship)
    for cat, values in by_cat.items():
        assert got[cat].lines == len(values)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert _within_rank(values, v, q)


def test_top_products_are_exact_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    keys = [r[0] for r in read_feed(spark, folder, "crm_sales").select("sls_prd_key").collect()]
    counts, n = Counter(keys), len(keys)
    got = {r.sls_prd_key: r.lines_est for r in jobs.approx_top_products(spark, folder).collect()}
    assert got == {k: c for k, c in counts.items() if c >= 0.01 * n}


def test_sample_rate_per_category_and_reproducibility(spark, tmp_path):
    folder = data_dir("sf0.01")
    mart = jobs.mart_for(spark, folder)
    other_files = Mart(spark, mart.path, {**mart.tables, "fact_sales": mart.fact_sales.repartition(7)})
    a = approx.stratified_sales_sample(mart, fraction=0.05, seed=3)
    b = approx.stratified_sales_sample(other_files, fraction=0.05, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    from snowmart.plans.analytics import with_category
    totals = dict(with_category(mart, mart.fact_sales.select("product_id")).groupBy("category").count().collect())
    kept = dict(a.groupBy("category").count().collect())
    for cat, n in totals.items():
        f = 0.05
        assert abs(kept.get(cat, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_frequent_itemsets_match_brute_force(spark):
    folder = data_dir("sf0.001")
    mart = jobs.mart_for(spark, folder)
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(mart, min_support=0.002).collect()}
    orders = {}
    for r in baskets.baskets(mart).collect():
        orders.setdefault(r.order_id, set()).add(r.product_key)
    need = baskets.min_count(0.002, len(orders))
    want, size = {}, 1
    while True:
        counts = Counter(c for items in orders.values() for c in itertools.combinations(sorted(items), size))
        level = {c: n for c, n in counts.items() if n >= need}
        if not level:
            break
        want.update(level)
        size += 1
    assert got == want and any(len(k) >= 2 for k in want)


def test_churn_model_separates_the_held_out_customers(spark):
    folder = data_dir("sf0.01")
    scored = jobs.churn_propensity(spark, folder)
    held = scored.filter(F.pmod(F.xxhash64("customer_key"), F.lit(5)) == 0).select(
        "score", F.col("label").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
