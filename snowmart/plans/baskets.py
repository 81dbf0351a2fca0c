"""Market-basket analysis over the orders of the sales fact.

A basket is the set of distinct product keys of one order. Both jobs first
prune products that are in too few baskets to take part in any qualifying set
(the Apriori property), so the per-order work and the arrays built per order
are bounded by the number of frequent products.

Pairs come from a self join of the pruned (order, product) rows on the order
id with product_a < product_b; the pair rows are counted with a partial
aggregate before the shuffle. An order holding many frequent products lands
in one join partition, which adaptive execution splits across tasks.
Itemsets of any size come from Spark ML's parallel FP-growth, which is exact.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.operators.joins import lookup_join
from snowmart.plans.mart import Mart


def baskets(mart: Mart) -> DataFrame:
    """Distinct (order_id, product_key) rows of the fact."""
    f = mart.fact_sales.select("order_id", "product_id").distinct()
    return lookup_join(f, mart.dim_product.select("product_id", "product_key"), "product_id", "inner",
                       dim_rows=mart.count("dim_product")).select(
        "order_id", "product_key")


def basket_pair_counts(mart: Mart, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence."""
    b = baskets(mart)
    n_baskets = b.agg(F.count_distinct("order_id").alias("n")).first()["n"]
    items = b.groupBy("product_key").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = items.filter(F.col("n_item") >= min_orders).select("product_key")
    pruned = lookup_join(b, frequent, "product_key", "left_semi")
    left = pruned.select("order_id", F.col("product_key").alias("product_a"))
    right = pruned.select("order_id", F.col("product_key").alias("product_b"))
    pairs = left.join(right, "order_id").filter(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")).filter(
        F.col("together") >= min_orders)
    na = items.select(F.col("product_key").alias("product_a"), F.col("n_item").alias("_na"))
    nb = items.select(F.col("product_key").alias("product_b"), F.col("n_item").alias("_nb"))
    j = lookup_join(lookup_join(together, na, "product_a", "inner"), nb, "product_b", "inner")
    return j.select(
        "product_a", "product_b", "together",
        (F.col("together") / F.lit(max(n_baskets, 1))).alias("support"),
        (F.col("together") / F.col("_na")).alias("confidence_a_b"),
        (F.col("together") / F.col("_nb")).alias("confidence_b_a"),
    )


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest basket count reaching ``min_support`` of ``n_baskets``, in exact decimal arithmetic."""
    return max(1, math.ceil(Decimal(str(min_support)) * n_baskets))


def frequent_itemsets(mart: Mart, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all baskets, of any size."""
    spark = mart.spark
    b = baskets(mart)
    n_baskets = b.agg(F.count_distinct("order_id").alias("n")).first()["n"]
    need = min_count(min_support, n_baskets)
    items = b.groupBy("product_key").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = items.filter(F.col("n_item") >= need).select("product_key")
    pruned = lookup_join(b, frequent, "product_key", "left_semi")
    # After pruning a basket holds at most n_baskets / need keys (each frequent key fills `need` baskets).
    transactions = pruned.groupBy("order_id").agg(F.collect_list("product_key").alias("items"))
    n_tx = transactions.count()
    empty = spark.createDataFrame([], "items array<string>, size int, freq bigint")
    if n_tx < need:
        return empty
    # FP-growth keeps sets with freq >= ceil(minSupport * n_tx); this support makes that exactly `need`.
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n_tx, minConfidence=1.0).fit(transactions)
    sets = model.freqItemsets.filter(F.col("freq") >= need)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("freq"))
