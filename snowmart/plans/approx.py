"""Approximate analytics with mergeable sketches and a reproducible sample.

* Distinct customers per month: DataSketches HLL (``hll_sketch_agg``), which
  counts exactly while a sketch holds few values and keeps a fixed-size
  register array beyond that; partial sketches merge before the shuffle.
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``) with rank error
  at most n / accuracy.
* Heavy hitters: one pass of the Misra-Gries frequent-items summary
  (``DataFrame.stat.freqItems``) bounds the candidates to 1 / support keys;
  a second pass counts only those candidates exactly.
* Stratified sample: each line's fate is a hash of the seed, its values and its
  number among equal lines, so the same lines give the same sample however they
  are stored, and copies of a line are sampled independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.plans.analytics import with_category
from snowmart.plans.mart import CUSTOMER_LOOKUP, Mart

HLL_LG_K = 16          # 65,536 registers: relative standard error about 0.4%
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct_customers_by_month(mart: Mart, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per order month."""
    f = mart.fact_sales.select("customer_id", X.month_start(X.key_to_date("order_date_id")).alias("order_month"))
    return f.groupBy("order_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long").alias("customers_est"))


def approx_lead_time_quantiles(mart: Mart, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of days to ship per category."""
    f = with_category(mart, mart.fact_sales.filter(F.col("days_to_ship").isNotNull())
                      .select("product_id", "days_to_ship"))
    q = F.percentile_approx("days_to_ship", [0.5, 0.9, 0.99], accuracy)
    g = f.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return g.select("category", "lines", *[F.col("_q")[i].cast("int").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def approx_order_value_quantiles_by_region(mart: Mart, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 95th percentile of order value per region of the order's customer."""
    bought = mart.fact_sales.groupBy("order_id", "customer_id").agg(F.sum("sales_amount").alias("_amount"))
    located = lookup_join(bought, mart[CUSTOMER_LOOKUP].select("customer_id", "customer_key", "location_id"), "customer_id", "inner",
                          dim_rows=mart.count(CUSTOMER_LOOKUP))
    # An order of several customers counts where the first of them by key lives.
    orders = located.groupBy("order_id").agg(F.min_by("location_id", "customer_key").alias("location_id"),
                                             F.sum("_amount").cast("decimal(28,2)").alias("amount"))
    j = lookup_join(orders, mart.dim_location.select("location_id", "region"), "location_id", "inner",
                    dim_rows=mart.count("dim_location"))
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    g = j.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("region", "orders", F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(28,2)").alias("p95"))


def approx_top_products(crm_sales: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, with their line counts.

    The frequent-items pass runs at support share - slack, so every key at or
    above ``share`` is a candidate; the candidate counts are then exact.
    """
    keys = crm_sales.select("sls_prd_key")
    found = keys.stat.freqItems(["sls_prd_key"], support=share - slack).first()[0]
    candidates = sorted(k for k in found if k is not None)
    counts = keys.groupBy(F.when(F.col("sls_prd_key").isin(candidates), F.col("sls_prd_key")).alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    # The grouped counts hold at most 1 / support + 1 rows, so one window partition is small.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    ranked = counts.select("k", F.col("n"), total.alias("_total"))
    return ranked.filter(F.col("k").isNotNull() & (F.col("n") >= F.col("_total") * share)).select(
        F.col("k").alias("sls_prd_key"), F.col("n").alias("lines_est"),
        (F.col("n") / F.col("_total")).alias("share_est"))


SAMPLE_COLUMNS = ["order_id", "product_id", "customer_id", "order_date_id", "quantity", "sales_amount"]


def stratified_sales_sample(mart: Mart, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact line kept independently with probability ``fraction``, reproducibly, with its category."""
    def drawn(copy) -> F.Column:
        u = F.xxhash64(F.lit(seed), *SAMPLE_COLUMNS, copy).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
        return u / float(1 << 53) < fraction

    copies = mart.fact_sales.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    kept = copies.select(*SAMPLE_COLUMNS, F.explode(F.filter(F.sequence(F.lit(1).cast("long"), "_copies"), drawn)))
    return with_category(mart, kept).select("category", *SAMPLE_COLUMNS)
