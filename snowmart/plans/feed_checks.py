"""Checks and staging views computed straight from the raw feeds.

These jobs need no built mart: they profile and stage the CRM and ERP feeds
the loads consume. Every group-by here is an aggregate with a partial stage
before the shuffle, so a heavily repeated line or key is collapsed map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.keys import assign_keys
from snowmart.operators.versions import effective_periods as rebuild_periods
from snowmart.plans import dimensions as dims
from snowmart.plans.facts import SALES_COLUMNS
from snowmart.sources.feeds import Feeds

LATE_AFTER_DAYS = 31  # a line is late from midnight starting order date + 31 days


def duplicate_sale_lines(crm_sales: DataFrame) -> DataFrame:
    """Sale lines occurring more than once (all ten columns equal, NULLs equal); kept in the fact."""
    g = crm_sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    return g.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "loaded_at", "copies")


def unmatched_erp_records(feeds: Feeds) -> DataFrame:
    """ERP customer and location rows whose key has no CRM customer."""
    crm = feeds.crm_customers.select(F.col("cst_key").alias("cid"))
    cust = feeds.erp_customers.select("cid").join(crm, "cid", "left_anti")
    locs = feeds.erp_locations.select("cid").join(crm, "cid", "left_anti")
    return cust.select(F.lit("erp_customers").alias("feed"), "cid").unionByName(
        locs.select(F.lit("erp_locations").alias("feed"), "cid"))


def attribute_decode(feeds: Feeds) -> DataFrame:
    """Every raw gender and marital-status spelling with its standard value and row count."""
    parts = [
        ("crm_gender", feeds.crm_customers, "cst_gndr", X.decode_crm_gender),
        ("crm_marital", feeds.crm_customers, "cst_marital_status", X.decode_marital_status),
        ("erp_gender", feeds.erp_customers, "gen", X.decode_erp_gender),
    ]
    frames = [
        df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(domain).alias("domain"), "raw_value", decode("raw_value").alias("decoded"), "rows")
        for domain, df, col, decode in parts
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def effective_periods(product_versions: DataFrame) -> DataFrame:
    """Validity period of every product version, rebuilt from start dates (raw ends ignored)."""
    p = rebuild_periods(product_versions, "prd_key", "prd_start_dt", "prd_id")
    return p.select("prd_key", "prd_id", F.col("prd_start_dt").alias("start_date"), "end_date",
                    "is_latest")


def surrogate_keys(product_versions: DataFrame) -> DataFrame:
    """Dense integer keys for the product business keys, in code-point order."""
    keys = product_versions.select("prd_key").distinct()
    return assign_keys(keys, ["prd_key"], "surrogate_id").select("prd_key", "surrogate_id")


def customer_feeds_ingest(crm_customers: DataFrame) -> DataFrame:
    """CRM extract rows once per cst_id, with their repeat count and whether they win for their key."""
    cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
            "cst_create_date", "batch_id"]
    staged = crm_customers.groupBy("cst_id").agg(
        F.max(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("repeats"))
    staged = staged.select("cst_id", *[F.col(f"_r.{c}").alias(c) for c in cols], "repeats")
    winners = dims.crm_winners(crm_customers).select("cst_key", F.col("cst_id").alias("_win"))
    j = staged.join(winners, "cst_key", "left")
    return j.select("cst_id", *cols, (F.col("cst_id") == F.col("_win")).alias("wins"), "repeats")


def sales_amount_mismatch(crm_sales: DataFrame) -> DataFrame:
    """Lines whose amount differs from quantity times price, or with a non-positive price or quantity."""
    expected = F.col("sls_quantity") * F.col("sls_price")
    complete = (F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
                & F.col("sls_price").isNotNull())
    issue = (F.when(F.col("sls_sales") != expected, "amount_mismatch")
             .when(F.col("sls_quantity") <= 0, "non_positive_quantity")
             .when(F.col("sls_price") <= 0, "non_positive_price"))
    return crm_sales.filter(complete).select(
        "sls_ord_num", "sls_prd_key", "sls_quantity", "sls_price", "sls_sales",
        expected.alias("expected"), issue.alias("issue")).filter(F.col("issue").isNotNull())


def late_cutoff(order_date) -> F.Column:
    """Midnight starting order date + 31 days, as a timestamp without zone."""
    return F.date_add(order_date, LATE_AFTER_DAYS).cast("timestamp_ntz")


def late_arrivals(crm_sales: DataFrame) -> DataFrame:
    """Lines that reached the feed at or after midnight starting order date + 31 days.

    lateness_days counts whole days from midnight of the order date: the
    calendar days between the order date and the arrival date, which needs
    no time zone because loaded_at carries none.
    """
    lateness = F.datediff(F.to_date("loaded_at"), "sls_order_dt")
    return crm_sales.filter(F.col("loaded_at") >= late_cutoff("sls_order_dt")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_key", "sls_order_dt", "loaded_at",
        lateness.cast("int").alias("lateness_days"))
