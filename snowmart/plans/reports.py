"""Star-join reports over a built mart.

Dimension-to-dimension hops (product -> category) are joined before they meet
the fact, so the fact takes one join per dimension. Small dimensions are
broadcast behind a size check (:func:`snowmart.operators.joins.lookup_join`).
Aggregations with a distinct order count first collapse lines to one row per
(group, order) - a partial aggregate that runs before any shuffle - and then
count those rows, instead of expanding every line for a distinct aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join, role
from snowmart.plans import facts
from snowmart.plans.mart import COST_LOOKUP, Mart

def product_categories(mart: Mart, product_cols=("product_key",), category_cols=("category",)) -> DataFrame:
    """product_id with the requested product and category columns (the snowflake hop)."""
    prod = mart.dim_product.select("product_id", "category_id", *product_cols)
    cats = mart.dim_category.select("category_id", *category_cols)
    return lookup_join(prod, cats, "category_id", "inner",
                       dim_rows=mart.count("dim_category")).drop("category_id")


def calendar_role(mart: Mart, prefix: str, cols=("full_date",)) -> DataFrame:
    return role(mart.dim_time, prefix, "date_id", list(cols))


def with_order_year(mart: Mart, fact: DataFrame) -> DataFrame:
    cal = mart.dim_time.select(F.col("date_id").alias("order_date_id"), F.col("year").alias("order_year"))
    return lookup_join(fact, cal, "order_date_id", "inner", dim_rows=mart.count("dim_time"))


# ---------------------------------------------------------------- the four mart queries

def sales_detail(mart: Mart) -> DataFrame:
    """Every sale line with all its dimensions and its gross margin."""
    # Where the lookups shuffle the lines, day counts and category texts don't travel: both follow afterwards.
    f = mart.fact_sales.drop("days_to_ship", "days_to_due")
    j = lookup_join(f, mart.dim_customer, "customer_id", "inner", dim_rows=mart.count("dim_customer"))
    j = lookup_join(j, mart.dim_product, "product_id", "inner", dim_rows=mart.count("dim_product"), keys=f)
    j = lookup_join(j, mart.dim_category, "category_id", "inner", dim_rows=mart.count("dim_category"))
    j = lookup_join(j, calendar_role(mart, "o_", ("full_date", "year", "quarter", "month_name", "day_name")),
                    F.col("order_date_id") == F.col("o_date_id"), "inner", dim_rows=mart.count("dim_time"))
    j = lookup_join(j, calendar_role(mart, "s_"), F.col("ship_date_id") == F.col("s_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    j = lookup_join(j, calendar_role(mart, "d_"), F.col("due_date_id") == F.col("d_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    j = lookup_join(j, mart.dim_location, "location_id", "inner", dim_rows=mart.count("dim_location"))
    return j.select(
        "order_id", "customer_key", "first_name", "last_name", "gender", "marital_status",
        "birth_date", "product_key", "product_name", "product_line", "category", "subcategory",
        "maintenance_flag",
        F.col("o_full_date").alias("order_date"),
        F.col("o_year").alias("order_year"),
        F.col("o_quarter").alias("order_quarter"),
        F.col("o_month_name").alias("order_month"),
        F.col("o_day_name").alias("order_day_name"),
        F.col("s_full_date").alias("ship_date"),
        F.col("d_full_date").alias("due_date"),
        "country", "region", "quantity", "sales_amount", "unit_price", "unit_cost",
        X.gross_margin("sales_amount", "unit_cost", "quantity").alias("gross_margin"),
        X.days_between("o_full_date", "s_full_date").alias("days_to_ship"),
        X.days_between("o_full_date", "d_full_date").alias("days_to_due"),
    )


def price_history(mart: Mart) -> DataFrame:
    """Every cost period with product, category and dates; open periods kept."""
    p = mart.fact_product_price
    j = lookup_join(p, product_categories(mart, ("product_key", "product_name", "product_line"),
                                          ("category", "subcategory")), "product_id", "inner",
                                              dim_rows=mart.count("dim_product"))
    j = lookup_join(j, calendar_role(mart, "s_"), F.col("start_date_id") == F.col("s_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    j = lookup_join(j, calendar_role(mart, "e_"), F.col("end_date_id") == F.col("e_date_id"), "left",
                    dim_rows=mart.count("dim_time"))
    return j.select(
        "product_key", "product_name", "product_line", "category", "subcategory", "cost",
        "is_current",
        F.col("s_full_date").alias("price_start_date"),
        F.col("e_full_date").alias("price_end_date"),
    )


def profit_lines(mart: Mart) -> DataFrame:
    """Margin per line from the cost stored on the fact; the price history is not read."""
    f = mart.fact_sales.select("order_id", "product_id", "customer_id", "order_date_id", "location_id",
                               "quantity", "unit_price", "sales_amount", "unit_cost")
    j = lookup_join(f, product_categories(mart, ("product_name",), ("category",)), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = lookup_join(j, mart.dim_customer.select("customer_id", "first_name", "last_name"),
                    "customer_id", "inner", dim_rows=mart.count("dim_customer"))
    j = lookup_join(j, calendar_role(mart, "o_"), F.col("order_date_id") == F.col("o_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    j = lookup_join(j, mart.dim_location, "location_id", "inner", dim_rows=mart.count("dim_location"))
    return j.select(
        "order_id", "product_name", "category",
        F.col("o_full_date").alias("order_date"),
        # NULL when either part is NULL, like string '+' in the mart's SQL.
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "country", "region", "quantity", "unit_price", "sales_amount", "unit_cost",
        X.gross_margin("sales_amount", "unit_cost", "quantity").alias("gross_margin"),
    )


def delivery_performance(mart: Mart) -> DataFrame:
    """Orders, integer mean lead times and on-time rate by category, region and order year."""
    f = mart.fact_sales.select("order_id", "product_id", "order_date_id", "location_id",
                               "days_to_ship", "days_to_due")
    # By category id, as products with their category's text would sooner be too large to broadcast.
    j = lookup_join(f, mart.dim_product.select("product_id", "category_id"), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = lookup_join(j, mart.dim_category.select("category_id", "category"), "category_id", "inner",
                    dim_rows=mart.count("dim_category"))
    j = lookup_join(j, mart.dim_time.select(F.col("date_id").alias("order_date_id"), "year"),
                    "order_date_id", "inner", dim_rows=mart.count("dim_time"))
    j = lookup_join(j, mart.dim_location.select("location_id", "region"), "location_id", "inner",
                    dim_rows=mart.count("dim_location"))
    keys = ["category", "region", "year"]
    on_time = F.col("days_to_ship") <= F.col("days_to_due")
    per_order = j.groupBy(*keys, "order_id").agg(
        F.sum("days_to_ship").alias("_ship_sum"), F.count("days_to_ship").alias("_ship_n"),
        F.sum("days_to_due").alias("_due_sum"), F.count("days_to_due").alias("_due_n"),
        F.count_if(F.coalesce(on_time, F.lit(False))).alias("_on"), F.count(F.lit(1)).alias("_lines"),
    )
    g = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_ship_sum").alias("_ss"), F.sum("_ship_n").alias("_sn"),
        F.sum("_due_sum").alias("_ds"), F.sum("_due_n").alias("_dn"),
        F.sum("_on").alias("_on"), F.sum("_lines").alias("_lines"),
    )
    return g.select(
        "category", "region", "year", "total_orders",
        X.truncated_mean("_ss", "_sn").alias("avg_days_to_ship"),
        X.truncated_mean("_ds", "_dn").alias("avg_days_to_due"),
        X.percent_of_counts("_on", "_lines").alias("on_time_pct"),
    ).orderBy("year", "category", "region")


# ---------------------------------------------------------------- summaries and lookups

def sales_summary(mart: Mart) -> DataFrame:
    """Additive totals by category and order year; unit price is never summed."""
    f = mart.fact_sales.select("product_id", "order_date_id", "quantity", "sales_amount", "unit_cost")
    j = lookup_join(f, product_categories(mart, (), ("category",)), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = with_order_year(mart, j)
    margin = X.gross_margin("sales_amount", "unit_cost", "quantity")
    return j.groupBy("category", "order_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum(margin).cast("decimal(38,2)").alias("costed_margin"),
        F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"),
    )


def current_prices(mart: Mart) -> DataFrame:
    """The cost in force for each product (the rows a filtered index on is_current serves)."""
    p = mart.fact_product_price.filter(F.col("is_current"))
    j = lookup_join(p, mart.dim_product.select("product_id", "product_key"), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = lookup_join(j, calendar_role(mart, "s_"), F.col("start_date_id") == F.col("s_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    return j.select("product_key", "cost", F.col("s_full_date").alias("price_start_date"))


def sales_lookup(mart: Mart, customer_key: str = "CU000000000", date_from: date | None = None,
                 date_to: date | None = None) -> DataFrame:
    """Sale lines of one customer, optionally within an inclusive order-date range.

    The customer key resolves to its surrogate key first, so the scan of the
    fact gets both conditions as plain values.
    """
    f = fact_between(mart, date_from, date_to).filter(
        F.col("customer_id").isin(ids_of(mart.dim_customer, "customer_id", "customer_key", [customer_key])))
    j = lookup_join(f, mart.dim_product.select("product_id", "product_key"), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = lookup_join(j, calendar_role(mart, "o_"), F.col("order_date_id") == F.col("o_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    return j.select("order_id", F.col("o_full_date").alias("order_date"), "product_key", "quantity",
                    "sales_amount")


def fact_between(mart: Mart, date_from: date | None, date_to: date | None) -> DataFrame:
    """Fact lines within inclusive order dates; row groups without such dates are skipped."""
    f = mart.fact_sales
    if date_from is not None:
        f = f.filter(F.col("order_date_id") >= int(date_from.strftime("%Y%m%d")))
    if date_to is not None:
        f = f.filter(F.col("order_date_id") <= int(date_to.strftime("%Y%m%d")))
    return f


def ids_of(dim: DataFrame, id_col: str, key_col: str, keys: list[str]) -> list[int]:
    """Surrogate keys of the members with one of the given values."""
    return sorted(r[0] for r in dim.filter(F.col(key_col).isin(sorted(set(keys)))).select(id_col).collect())


def indexed_sales_lookup(mart: Mart, product_keys: list[str] | None = None, countries: list[str] | None = None,
                         date_from: date | None = None, date_to: date | None = None) -> DataFrame:
    """Sale lines that meet every given condition on product, country and inclusive order dates.

    Names resolve to surrogate keys first, so the scan gets plain values to
    skip row groups by. A condition left as None restricts nothing; an empty
    list matches no line.
    """
    f = fact_between(mart, date_from, date_to)
    if product_keys is not None:
        f = f.filter(F.col("product_id").isin(ids_of(mart.dim_product, "product_id", "product_key", product_keys)))
    if countries is not None:
        f = f.filter(F.col("location_id").isin(ids_of(mart.dim_location, "location_id", "country", countries)))
    f = lookup_join(f, mart.dim_location.select("location_id", "country"), "location_id",
                    dim_rows=mart.count("dim_location"))
    f = lookup_join(f, mart.dim_product.select("product_id", "product_key"), "product_id",
                    dim_rows=mart.count("dim_product"))
    f = lookup_join(f, mart.dim_customer.select("customer_id", "customer_key"), "customer_id",
                    dim_rows=mart.count("dim_customer"))
    return f.select("order_id", X.key_to_date("order_date_id").alias("order_date"), "customer_key", "product_key",
                    "country", "quantity", "sales_amount")


def region_quarter_review(mart: Mart, region: str = "Europe", year: int = 2024, quarter: int = 4) -> DataFrame:
    """Each product's sales in one region and quarter beside those of the same quarter a year earlier.

    The region resolves to its locations and the quarters to date keys first,
    so the scan of the fact skips the row groups of other years and places. A
    product sold in one of the two quarters has zeros for the other.
    """
    first, last = 3 * quarter - 2, 3 * quarter
    now, prior = (F.col("order_date_id").between(y * 10000 + first * 100 + 1, y * 10000 + last * 100 + 31) for y in (year, year - 1))
    f = mart.fact_sales.filter(now | prior).filter(
        F.col("location_id").isin(ids_of(mart.dim_location, "location_id", "region", [region])))
    per_order = f.groupBy("product_id", now.alias("_now"), "order_id").agg(
        F.sum("sales_amount").alias("_revenue"), F.sum("quantity").alias("_units"))

    def total(column: str, current: bool, kind: str):
        return F.coalesce(F.sum(F.when(F.col("_now") == current, F.col(column))), F.lit(0)).cast(kind)

    g = per_order.groupBy("product_id").agg(*[c for current, prefix in ((True, ""), (False, "prior_")) for c in (
        total("_revenue", current, "decimal(28,2)").alias(f"{prefix}revenue"),
        total("_units", current, "long").alias(f"{prefix}units"),
        F.count_if(F.col("_now") == current).alias(f"{prefix}orders"))])
    named = lookup_join(g, product_categories(mart, ("product_key", "product_name")), "product_id", dim_rows=mart.count("dim_product"))
    return named.select("product_key", "product_name", "category", "revenue", "units", "orders",
                        "prior_revenue", "prior_units", "prior_orders")


def order_lookup(mart: Mart, order_ids: list[str]) -> DataFrame:
    """All fact lines of a set of order numbers (an id listed twice counts once)."""
    ids = mart.spark.createDataFrame([(o,) for o in sorted(set(order_ids))], "order_id string")
    f = mart.fact_sales.filter(F.col("order_id").isin(sorted(set(order_ids))))
    f = f.join(F.broadcast(ids), "order_id", "left_semi")
    j = lookup_join(f, mart.dim_customer.select("customer_id", "customer_key"), "customer_id", "inner",
                    dim_rows=mart.count("dim_customer"))
    j = lookup_join(j, mart.dim_product.select("product_id", "product_key"), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    j = lookup_join(j, calendar_role(mart, "o_"), F.col("order_date_id") == F.col("o_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    return j.select("order_id", "customer_key", "product_key", F.col("o_full_date").alias("order_date"),
                    "quantity", "sales_amount", "unit_cost")


def customer_lookup(mart: Mart, customer_keys: list[str]) -> DataFrame:
    """Dimension members by a set of business keys; unknown keys give no row."""
    keys = sorted(set(customer_keys))
    return mart.dim_customer.filter(F.col("customer_key").isin(keys)).select(
        "customer_key", "first_name", "last_name", "gender", "marital_status", "birth_date"
    )


def price_lookup(mart: Mart, product_key: str) -> DataFrame:
    """Cost history of one product in start order; an unknown key gives no rows."""
    prod = mart.dim_product.filter(F.col("product_key") == product_key).select("product_id")
    p = mart.fact_product_price.join(F.broadcast(prod), "product_id", "left_semi")
    j = lookup_join(p, calendar_role(mart, "s_"), F.col("start_date_id") == F.col("s_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    j = lookup_join(j, calendar_role(mart, "e_"), F.col("end_date_id") == F.col("e_date_id"), "left",
                    dim_rows=mart.count("dim_time"))
    return j.select(
        F.col("s_full_date").alias("price_start_date"), F.col("e_full_date").alias("price_end_date"),
        "cost", "is_current",
    ).orderBy("price_start_date")


def lines_per_customer(mart: Mart) -> DataFrame:
    """Sale lines per customer, 0 for customers without sales (a correlated count, decorrelated)."""
    counts = mart.fact_sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("line_count"))
    j = mart.dim_customer.select("customer_id", "customer_key").join(counts, "customer_id", "left")
    return j.select("customer_key", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))


def cost_as_of(mart: Mart) -> DataFrame:
    """Each accepted line with the cost period in force on its order date (NULL before the first).

    Uses the build's (product, year) cost lookup, the same as-of join that
    gives the fact its unit cost.
    """
    f = mart.fact_sales.select("order_id", "product_id", "order_date_id")
    j = lookup_join(f, calendar_role(mart, "o_"), F.col("order_date_id") == F.col("o_date_id"), "inner",
                    dim_rows=mart.count("dim_time"))
    keys = mart.dim_product.select("product_id", F.col("product_key").alias("_key"))
    j = lookup_join(j, keys, "product_id", "inner", dim_rows=mart.count("dim_product"))
    lookup = mart[COST_LOOKUP].drop("product_id")
    j = facts.attach_cost(j, lookup, "_key", "o_full_date", mart.count(COST_LOOKUP))
    return j.select("order_id", F.col("_key").alias("product_key"), F.col("o_full_date").alias("order_date"),
                    F.col("_cost").alias("cost"), F.col("_period_start").alias("price_start_date"))
