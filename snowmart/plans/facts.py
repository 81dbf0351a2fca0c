"""Fact loads: the effective-dated cost history and the sales transaction fact.

The sales load is two lookups per line and no aggregation:

* customer key -> (customer_id, location_id), a customer-sized table;
* (product key, order date) -> (product_id, unit cost), an as-of lookup into
  the cost periods.

Each sale line is checked against the quarantine rules in the same pass, so
accepted and rejected lines come from one scan of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import broadcast_limit, fits_broadcast, lookup_join, salted_lookup_join
from snowmart.operators.keys import assign_keys
from snowmart.operators.versions import effective_periods
from snowmart.session import stored

ORDER_ID_MAX_LENGTH = 20

# Quarantine rules, each with the name recorded in a rejected line's reasons.
def quarantine_rules(order_id_max_length: int = ORDER_ID_MAX_LENGTH) -> list[tuple[str, object]]:
    return [
        ("order_id_too_long", F.length("sls_ord_num") > order_id_max_length),
        ("unknown_customer", F.col("customer_id").isNull()),
        ("unknown_product", F.col("product_id").isNull()),
        ("missing_ship_date", F.col("sls_ship_dt").isNull()),
        ("missing_due_date", F.col("sls_due_dt").isNull()),
        ("missing_quantity", F.col("sls_quantity").isNull()),
        ("missing_sales", F.col("sls_sales").isNull()),
        ("missing_price", F.col("sls_price").isNull()),
    ]


SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_quantity", "sls_sales", "sls_price", "loaded_at",
]

# Lower bound of the period a product has before its first version: sales
# dated before the first version resolve the product but carry no cost.
BEFORE_FIRST_VERSION = "0001-01-01"


# ---------------------------------------------------------------- price history

def price_periods(valid_versions: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Cost periods of the products in the dimension, with rebuilt end dates.

    Columns: product_id, product_key, start_date, end_date, cost, is_current.
    """
    in_dim = valid_versions.join(dim_product.select(F.col("product_key").alias("prd_key")),
                                 "prd_key", "left_semi")
    periods = effective_periods(in_dim, "prd_key", "prd_start_dt", "prd_id", ["cost"])
    keys = dim_product.select(F.col("product_key").alias("prd_key"), "product_id")
    return lookup_join(periods, keys, "prd_key", "inner").select(
        "product_id",
        F.col("prd_key").alias("product_key"),
        F.col("prd_start_dt").alias("start_date"),
        "end_date",
        "cost",
        F.col("is_latest").alias("is_current"),
    )


def build_fact_product_price(periods: DataFrame) -> DataFrame:
    """The price history table, keyed in (product key, start) order; product_key is carried."""
    keyed = periods.select(
        "product_id", "product_key",
        X.date_key("start_date").alias("start_date_id"),
        X.date_key("end_date").alias("end_date_id"),
        "cost", "is_current",
    )
    return assign_keys(keyed, ["product_key", "start_date_id"], "product_price_id").select(
        "product_price_id", "product_id", "product_key", "start_date_id", "end_date_id", "cost",
        "is_current",
    )


def product_cost_lookup(periods: DataFrame) -> DataFrame:
    """Cost periods keyed by (product, year), plus an open-start period before each first version.

    Every date of a known product falls in exactly one period, so a single
    as-of lookup yields both the product_id and the cost in force. Each
    period is repeated for every year it overlaps, with years clamped to
    those in which versions start (a later date maps to the last of them), so the lookup can be an
    equi-join on (product, year): a line compares only the periods of its own
    year, and a product's lines spread over as many join keys as it has years.
    """
    years = periods.agg(F.min(F.year("start_date")).alias("lo"), F.max(F.year("start_date")).alias("hi")).first()
    first_year, last_year = years["lo"] or 1, years["hi"] or 1
    first = periods.groupBy("product_key", "product_id").agg(F.min("start_date").alias("_first"))
    before = first.select(
        "product_key", "product_id",
        F.lit(BEFORE_FIRST_VERSION).cast("date").alias("_from"),
        F.date_sub("_first", 1).alias("_to"),
        F.lit(None).cast("decimal(18,2)").alias("_cost"),
        F.lit(None).cast("date").alias("_period_start"),
    )
    within = periods.select(
        "product_key", "product_id",
        F.col("start_date").alias("_from"),
        F.col("end_date").alias("_to"),
        F.col("cost").alias("_cost"),
        F.col("start_date").alias("_period_start"),
    )
    lo = clamp_year(F.year("_from"), first_year, last_year)
    hi = clamp_year(F.coalesce(F.year("_to"), F.lit(last_year)), first_year, last_year)
    return before.unionByName(within).withColumn("_year", F.explode(F.sequence(lo, hi)))


def clamp_year(year, first_year: int, last_year: int):
    return F.least(F.greatest(year, F.lit(first_year)), F.lit(last_year))


def lookup_years(lookup: DataFrame) -> tuple[int, int]:
    """The clamping span a cost lookup was built with (one small aggregate)."""
    row = lookup.agg(F.min("_year").alias("lo"), F.max("_year").alias("hi")).first()
    return (row["lo"], row["hi"]) if row["lo"] is not None else (1, 9999)


def attach_cost(lines: DataFrame, lookup: DataFrame, key_col: str, date_col: str,
                lookup_rows: int | None = None) -> DataFrame:
    """As-of join: the lookup row of ``key_col`` whose [_from, _to] holds ``date_col``.

    An equi-join on (product key, clamped year) with the range check as a
    residual condition, planned as a hash join: broadcast when the lookup
    fits, else shuffled on both keys with adaptive skew splitting.
    """
    first_year, last_year = lookup_years(lookup)
    lk = lookup.withColumnRenamed("product_key", "_pkey").withColumnRenamed("_year", "_pyear")
    keyed = lines.withColumn("_lyear", clamp_year(F.year(date_col), first_year, last_year))
    cond = (
        (F.col(key_col) == F.col("_pkey"))
        & (F.col("_lyear") == F.col("_pyear"))
        & (F.col("_from") <= F.col(date_col))
        & (F.col("_to").isNull() | (F.col(date_col) <= F.col("_to")))
    )
    return lookup_join(keyed, lk, cond, "left", lookup_rows).drop("_pkey", "_from", "_to", "_lyear", "_pyear")


#: Up to so many periods, a product's periods are searched one by one for each line.
MOST_PERIODS = 64


def periods_by_product(lookup: DataFrame) -> DataFrame | None:
    """One row per product with its cost periods in start order, or None if these rows are too large to broadcast.

    A cost lookup repeats each period for every year, so this is several times smaller.
    """
    products = stored(lookup.groupBy("product_key", "product_id").agg(
        F.array_sort(F.collect_set(F.struct("_from", "_cost"))).alias("_periods")), "product_periods")
    size = products.agg(F.count(F.lit(1)).alias("products"), F.sum(F.size("_periods")).alias("periods"),
                        F.max(F.size("_periods")).alias("most")).first()
    fits = size["products"] * 64 + (size["periods"] or 0) * 32 <= broadcast_limit(lookup.sparkSession)
    return products if fits and (size["most"] or 0) <= MOST_PERIODS else None


def attach_product(lines: DataFrame, lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Sale lines with the product_id of their product and the ``_cost`` in force on the order date."""
    products = None if fits_broadcast(lookup, lookup_rows) else periods_by_product(lookup)
    if products is None:
        return attach_cost(lines, lookup, "sls_prd_key", "sls_order_dt", lookup_rows).drop("_period_start")
    found = lines.join(F.broadcast(products), F.col("sls_prd_key") == F.col("product_key"), "left")
    begun = F.filter("_periods", lambda p: p["_from"] <= F.col("sls_order_dt"))
    return found.withColumn("_period", F.get(begun, F.size(begun) - 1)).select(
        *lines.columns, F.when(F.col("_period").isNotNull(), F.col("product_id")).alias("product_id"),
        F.col("_period._cost").alias("_cost"))


# ---------------------------------------------------------------- sales

def customer_lookup_table(dim_customer: DataFrame, cust_locations: DataFrame,
                          dim_location: DataFrame) -> DataFrame:
    """customer_key -> customer_id, location_id."""
    loc = cust_locations.select("customer_key", "country")
    with_loc = dim_customer.select("customer_key", "customer_id").join(loc, "customer_key", "left")
    return lookup_join(with_loc, dim_location.select("country", "location_id"), "country", "left").select(
        "customer_key", "customer_id", "location_id"
    )


def validate_sales(crm_sales: DataFrame, customers: DataFrame, cost_lookup: DataFrame,
                   customer_rows: int | None = None, lookup_rows: int | None = None) -> DataFrame:
    """Sale lines with their surrogate keys, cost and ``_ok`` (no quarantine rule broken)."""
    cust = customers.select(F.col("customer_key").alias("_ckey"), "customer_id", "location_id")
    # The product first: its id is shorter than its key, should the customer lookup shuffle the lines.
    lines = attach_product(crm_sales, cost_lookup, lookup_rows)
    lines = salted_lookup_join(lines, cust, "sls_cust_key", "_ckey", "left", customer_rows, keys=crm_sales).drop("_ckey")
    broken = None
    for _, cond in quarantine_rules():
        c = F.coalesce(cond, F.lit(False))
        broken = c if broken is None else (broken | c)
    return lines.withColumn("_ok", ~broken)


def doubtful_lines(crm_sales: DataFrame, customers: DataFrame, cost_lookup: DataFrame,
                   customer_rows: int | None = None) -> DataFrame:
    """The sale lines that can break a quarantine rule; all of them where the lookups need no shuffle.

    Only these need the lookups again to tell the reasons. They have a gap
    themselves, or a key that the distinct keys of the feed show to be unknown.
    """
    if fits_broadcast(customers, customer_rows):
        return crm_sales
    marked, doubt = crm_sales, F.lit(False)
    for key, known in (("sls_cust_key", customers.select(F.col("customer_key").alias("sls_cust_key"))),
                       ("sls_prd_key", cost_lookup.select(F.col("product_key").alias("sls_prd_key")))):
        flag = f"_unknown_{key}"
        unknown = stored(crm_sales.select(key).distinct().join(known, key, "left_anti"), "unknown_keys")
        marked = lookup_join(marked, unknown.withColumn(flag, F.lit(True)), key, "left")
        doubt = doubt | F.col(key).isNull() | F.col(flag).isNotNull()
    for name, broken in quarantine_rules():
        if not name.startswith("unknown_"):
            doubt = doubt | F.coalesce(broken, F.lit(False))
    return marked.filter(doubt | F.col("sls_order_dt").isNull()).select(*crm_sales.columns)


def rejection_reasons():
    """Sorted names of the rules a line breaks.

    The names are sorted once here and concatenated conditionally, so the
    expression needs no sort or filter lambda and stays in generated code.
    """
    parts = [
        F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
        for name, cond in sorted(quarantine_rules(), key=lambda r: r[0])
    ]
    return F.concat(*parts)


def fact_rows(validated: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Accepted lines in the fact layout (13 columns, plus ``extra`` raw columns)."""
    return validated.filter(F.col("_ok")).select(
        F.col("sls_ord_num").alias("order_id"),
        "customer_id",
        "product_id",
        X.date_key("sls_order_dt").alias("order_date_id"),
        X.date_key("sls_ship_dt").alias("ship_date_id"),
        X.date_key("sls_due_dt").alias("due_date_id"),
        "location_id",
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_price").alias("unit_price"),
        F.col("_cost").alias("unit_cost"),
        X.days_between("sls_order_dt", "sls_ship_dt").alias("days_to_ship"),
        X.days_between("sls_order_dt", "sls_due_dt").alias("days_to_due"),
        *extra,
    )


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected lines: all raw columns and their reasons."""
    return validated.filter(~F.col("_ok")).select(*SALES_COLUMNS, rejection_reasons().alias("reasons"))
