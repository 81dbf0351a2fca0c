"""Sales analytics over a built mart.

All work is DataFrame aggregation and windows over the fact. Conventions:

* Order dates come from the yyyymmdd key arithmetically; the load guarantees
  every stored date key is a calendar day.
* A distinct order or customer count is computed in two steps: lines first
  collapse to one row per (group, order), which Spark does with a partial
  aggregate before the shuffle, and the second step counts those rows. A hot
  product or customer is therefore combined map-side instead of landing in
  one task.
* Windows run over data already reduced to one row per day, month or
  product, whose size is bounded by the calendar or the dimension, never
  over raw lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.operators.keys import assign_keys
from snowmart.plans.mart import Mart
from snowmart.plans.reports import product_categories
from snowmart.session import stored


def lines(mart: Mart, *cols: str) -> DataFrame:
    """Fact lines with ``order_date`` added, restricted to the named fact columns."""
    return mart.fact_sales.select(*cols, X.key_to_date("order_date_id").alias("order_date"))


def with_customer_key(mart: Mart, df: DataFrame) -> DataFrame:
    return lookup_join(df, mart.dim_customer.select("customer_id", "customer_key"), "customer_id", "inner",
                       dim_rows=mart.count("dim_customer"))


def with_category(mart: Mart, df: DataFrame, category_cols=("category",)) -> DataFrame:
    return lookup_join(df, product_categories(mart, (), category_cols), "product_id", "inner",
                       dim_rows=mart.count("dim_product"))


def with_region(mart: Mart, df: DataFrame, cols=("region",)) -> DataFrame:
    return lookup_join(df, mart.dim_location.select("location_id", *cols), "location_id", "inner",
                       dim_rows=mart.count("dim_location"))


def summarize_sales(mart: Mart, by: list[str], measures: list[str]) -> DataFrame:
    """Sum fact measures by fact columns; refuses measures declared non-additive.

    Summing a unit price or unit cost across lines gives a number with no
    meaning, so asking for one is an error rather than a silent total.
    """
    from snowmart import model

    declared = {c.name: c for c in model.FACT_SALES.columns}
    refused = [m for m in measures if declared.get(m) is None or declared[m].additive is not True]
    if refused:
        raise ValueError(f"not additive measures of fact_sales: {refused}")
    return mart.fact_sales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(m).alias(m) for m in measures])


# ---------------------------------------------------------------- calendar views

def sales_by_weekday(mart: Mart) -> DataFrame:
    """Lines, orders and revenue by day of week (1 = Sunday) of the order date."""
    f = mart.fact_sales.select("order_id", "order_date_id", "sales_amount")
    cal = mart.dim_time.select(F.col("date_id").alias("order_date_id"), "day_of_week", "day_name")
    j = lookup_join(f, cal, "order_date_id", "inner", dim_rows=mart.count("dim_time"))
    per_order = j.groupBy("day_of_week", "day_name", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_rev"))
    return per_order.groupBy("day_of_week", "day_name").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
    ).orderBy("day_of_week")


def weekly_sales(mart: Mart) -> DataFrame:
    """Lines and revenue per calendar week (Sunday weeks, week 1 holds 1 January)."""
    f = mart.fact_sales.select("order_date_id", "sales_amount")
    cal = mart.dim_time.select(F.col("date_id").alias("order_date_id"), "year", "week_of_year")
    agg = lookup_join(f, cal, "order_date_id", "inner",
                      dim_rows=mart.count("dim_time")).groupBy("year", "week_of_year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"))
    first_days = mart.dim_time.groupBy("year", "week_of_year").agg(F.min("full_date").alias("first_day"))
    return lookup_join(agg, first_days, ["year", "week_of_year"], "inner",
                       dim_rows=mart.count("dim_time")).select(
        "year", "week_of_year", "first_day", "lines", "revenue")


def sales_by_category_month(mart: Mart) -> DataFrame:
    """Revenue, units and orders by category and order month; an order counts once in each of its categories."""
    f = with_category(mart, mart.fact_sales.select("product_id", "order_id", "order_date_id", "quantity", "sales_amount"))
    per_order = f.groupBy("category", X.month_start(X.key_to_date("order_date_id")).alias("order_month"), "order_id").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("quantity").alias("_units"))
    return per_order.groupBy("category", "order_month").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"), F.sum("_units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def monthly_sales_trend(mart: Mart) -> DataFrame:
    """Monthly revenue and orders with year-to-date totals and growth on the prior year."""
    f = lines(mart, "order_id", "sales_amount")
    per_order = f.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                          "order_id").agg(F.sum("sales_amount").alias("_rev"))
    m = per_order.groupBy("year", "month").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    # One row per month with sales: a few hundred rows, so the windows are tiny.
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("month")
                                .rowsBetween(Window.unboundedPreceding, 0))
    prior = m.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_year_revenue"))
    return m.withColumn("ytd_revenue", ytd.cast("decimal(38,2)")).join(prior, ["year", "month"], "left").select(
        "year", "month", "revenue", "orders", "ytd_revenue", "prior_year_revenue",
        F.when(F.col("prior_year_revenue").isNotNull(),
               X.percent_change(F.col("revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"))
               ).alias("yoy_pct"),
    )


def late_shipment_trend(mart: Mart) -> DataFrame:
    """Lines shipped after their due date, per order month."""
    f = lines(mart, "days_to_ship", "days_to_due")
    late = F.col("days_to_ship") > F.col("days_to_due")
    unknown = F.col("days_to_ship").isNull() | F.col("days_to_due").isNull()
    g = f.groupBy(X.month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        F.count_if(unknown).alias("unknown_lines"),
    )
    return g.withColumn("late_pct", X.percent_of_counts("late_lines", "lines"))


def daily_revenue_anomalies(mart: Mart, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue departs from the trailing four weeks by more than ``threshold`` deviations.

    Days without lines between the first and last order date count as 0.
    The window runs over one row per day (bounded by the calendar span).
    """
    daily = mart.fact_sales.groupBy("order_date_id").agg(F.sum("sales_amount").alias("revenue"))
    daily = daily.select(X.key_to_date("order_date_id").alias("order_date"), "revenue")
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = days.join(daily, "order_date", "left").select(
        "order_date", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"))
    w = Window.orderBy("order_date").rowsBetween(-window_days, -1)
    rev = F.col("revenue").cast("double")
    stats = filled.select(
        "order_date", "revenue",
        F.count(rev).over(w).alias("_n"),
        F.avg(rev).over(w).alias("trailing_mean"),
        F.stddev_samp(rev).over(w).alias("trailing_std"),
    ).filter((F.col("_n") == window_days) & (F.col("trailing_std") > 0))
    z = (F.col("revenue").cast("double") - F.col("trailing_mean")) / F.col("trailing_std")
    return stats.withColumn("z", z).filter(F.abs("z") > threshold).select(
        "order_date", "revenue", "trailing_mean", "trailing_std", "z")


# ---------------------------------------------------------------- rankings

def top_customers_by_revenue(mart: Mart, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue; ties by customer key."""
    per_order = mart.fact_sales.groupBy("customer_id", "order_id").agg(F.sum("sales_amount").alias("_rev"))
    per_cust = per_order.groupBy("customer_id").agg(
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    ranked = with_customer_key(mart, per_cust)
    # orderBy + limit plans as a distributed top-k: each task keeps k rows.
    top = ranked.orderBy(F.desc("revenue"), "customer_key").limit(k)
    w = Window.orderBy(F.desc("revenue"), "customer_key")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_key", "revenue", "orders")


def top_products_per_category(mart: Mart, k: int = 10) -> DataFrame:
    """The k best-selling products of each category by revenue; ties by product key.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so a category with many products sends only its local top k.
    """
    per_prod = mart.fact_sales.groupBy("product_id").agg(
        F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    j = lookup_join(per_prod, product_categories(mart, ("product_key",), ("category",)), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_key")
    return j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "category", "rank", "product_key", "revenue", "units")


def products_without_sales(mart: Mart, days: int = 365) -> DataFrame:
    """Products with no line in the last ``days`` days of data, or none at all."""
    last_sale = mart.fact_sales.groupBy("product_id").agg(F.max("order_date_id").alias("_last"))
    last = mart.fact_sales.agg(F.max("order_date_id").alias("_max")).first()["_max"]
    prods = product_categories(mart, ("product_key",), ("category",))
    j = prods.join(last_sale, "product_id", "left").withColumn("last_sale_date", X.key_to_date("_last"))
    if last is not None:
        cutoff = F.date_sub(X.key_to_date(F.lit(last)), days)
        j = j.filter(F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= cutoff))
    return j.select(
        "product_key", "category", "last_sale_date", F.col("last_sale_date").isNull().alias("never_sold"))


# ---------------------------------------------------------------- grouping sets

def totals_at(lines_: DataFrame, keys: list[str], levels: list[list[str]]) -> DataFrame:
    """Revenue, lines and distinct orders for every group of each level, a level being the keys that it keeps.

    Distinct counts don't add up from fine groups to coarse ones. But orders
    whose lines fall in the same fine groups count alike at every level, so
    they are counted together once; what is then repeated for each level is
    one row for each such set of groups, not every order. ``level`` is the
    level's place in ``levels``; keys that it leaves out are NULL.
    """
    group = F.struct(*keys)
    sums = lines_.groupBy(*keys).agg(F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")).select(
        F.array(group).alias("groups"), F.col("revenue").cast("decimal(28,2)").alias("revenue"), "lines", F.lit(0).cast("long").alias("orders"))
    alike = lines_.groupBy("order_id").agg(F.array_sort(F.collect_set(group)).alias("groups")).groupBy("groups").agg(
        F.count(F.lit(1)).alias("orders")).select(
        "groups", F.lit(0).cast("decimal(28,2)").alias("revenue"), F.lit(0).cast("long").alias("lines"), "orders")
    types = dict(lines_.dtypes)

    def at_levels(g):
        return F.array(*[F.struct(F.lit(i).alias("level"), *[(g[k] if k in kept else F.lit(None).cast(types[k])).alias(k) for k in keys])
                         for i, kept in enumerate(levels)])

    coarse = F.array_distinct(F.flatten(F.transform("groups", at_levels)))
    spread = sums.unionByName(alike).withColumn("_group", F.explode(coarse)).select("_group.*", "revenue", "lines", "orders")
    return spread.groupBy("level", *keys).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("lines").alias("lines"), F.sum("orders").alias("orders"))


def sales_rollup_region_country(mart: Mart) -> DataFrame:
    """Revenue, lines and distinct orders by country, region subtotal and grand total."""
    f = with_region(mart, mart.fact_sales.select("order_id", "location_id", "sales_amount"), ("region", "country"))
    g = totals_at(f, ["region", "country"], [["region", "country"], ["region"], []])
    level = F.when(F.col("level") == 0, "country").when(F.col("level") == 1, "region").otherwise("total")
    return g.select(level.alias("level"), "region", "country", "revenue", "lines", "orders")


def sales_cube_category_region_year(mart: Mart) -> DataFrame:
    """Revenue and distinct orders for every grouping set of (category, region, year).

    ``grouping_id`` adds 4, 2 and 1 for a category, region and year that are summed over.
    """
    f = mart.fact_sales.select("order_id", "product_id", "location_id", "order_date_id", "sales_amount")
    f = with_region(mart, with_category(mart, f)).withColumn("year", (F.col("order_date_id") / 10000).cast("int"))
    keys = ["category", "region", "year"]
    levels = [[k for k, bit in zip(keys, (4, 2, 1)) if not summed & bit] for summed in range(8)]
    return totals_at(f, keys, levels).select(F.col("level").alias("grouping_id"), *keys, "revenue", "orders")


def active_customers_by_day(mart: Mart, windows: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Distinct customers with an order in the last 30, 90 and 365 days, for every day, by category and overall.

    A customer becomes active on an order day and stops being so a window's
    length later, unless the next order comes first. Summing these changes by
    day gives exact distinct counts as running totals over the calendar,
    without comparing any day with the orders before it.
    """
    f = with_category(mart, mart.fact_sales.select("customer_id", "product_id", "order_date_id"))
    bought = f.select("customer_id", "category", "order_date_id").distinct()
    days = bought.withColumn("overall", F.lit(False)).unionByName(
        bought.select("customer_id", "order_date_id").distinct().select(
            "customer_id", F.lit(None).cast("string").alias("category"), "order_date_id", F.lit(True).alias("overall")))
    days = days.withColumn("day", X.key_to_date("order_date_id"))
    following = F.lead("day").over(Window.partitionBy("overall", "category", "customer_id").orderBy("day"))
    gaps = days.select("overall", "category", "day", F.datediff(following, "day").alias("gap"))
    # With at most one row for each gap up to the longest window, what follows is bounded by the calendar.
    gaps = gaps.groupBy("overall", "category", "day", F.least("gap", F.lit(max(windows) + 1)).alias("gap")).agg(
        F.count(F.lit(1)).alias("n"))
    names = [f"active_{w}" for w in windows]
    zero = F.lit(0).cast("long")
    changes = F.array(
        F.struct("day", *[F.col("n").alias(name) for name in names]),
        *[F.struct(F.date_add("day", F.least(F.coalesce("gap", F.lit(w)), F.lit(w))).alias("day"),
                   *[(-F.col("n") if v == w else zero).alias(name) for v, name in zip(windows, names)]) for w in windows])
    by_day = gaps.select("overall", "category", F.explode(changes).alias("c")).groupBy("overall", "category", "c.day").agg(
        *[F.sum(f"c.{name}").alias(name) for name in names])

    first, last = mart.fact_sales.agg(F.min("order_date_id"), F.max("order_date_id")).first()
    calendar = F.explode(F.sequence(X.key_to_date(F.lit(first).cast("int")), X.key_to_date(F.lit(last).cast("int"))))
    every_day = by_day.select("overall", "category").distinct().select("overall", "category", calendar.alias("day"), *[
        zero.alias(name) for name in names])
    running = Window.partitionBy("overall", "category").orderBy("day")
    counts = every_day.unionByName(by_day).groupBy("overall", "category", "day").agg(*[F.sum(n).alias(n) for n in names])
    return counts.select("day", "category", *[F.sum(n).over(running).alias(n) for n in names]).filter(
        F.col("day") <= X.key_to_date(F.lit(last).cast("int")))


# ---------------------------------------------------------------- orders and customers

def order_summary(mart: Mart) -> DataFrame:
    """One row per order: customer, date, lines, units, amount, margin, longest lead time."""
    margin = X.gross_margin("sales_amount", "unit_cost", "quantity")
    per_cust = mart.fact_sales.groupBy("order_id", "customer_id").agg(
        F.min("order_date_id").alias("_date"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("sales_amount").alias("_amount"),
        F.sum(margin).alias("_margin"),
        F.count_if(F.col("unit_cost").isNull()).alias("_uncosted"),
        F.max("days_to_ship").alias("_ship"),
    )
    j = with_customer_key(mart, per_cust)
    g = j.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min("_date").alias("_date"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_amount").cast("decimal(28,2)").alias("amount"),
        F.sum("_margin").cast("decimal(38,2)").alias("_margin"),
        F.sum("_uncosted").alias("_uncosted"),
        F.max("_ship").alias("max_days_to_ship"),
    )
    return g.select(
        "order_id", "customer_key", X.key_to_date("_date").alias("order_date"), "lines", "units", "amount",
        F.when(F.col("_uncosted") == 0, F.col("_margin")).alias("margin"), "max_days_to_ship")


def _customer_orders(mart: Mart) -> DataFrame:
    """One row per (customer, order): the dates of its first and last line, lines and revenue."""
    return mart.fact_sales.groupBy("customer_id", "order_id").agg(
        F.min("order_date_id").alias("_date_id"),
        F.max("order_date_id").alias("_last_id"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales_amount").alias("_rev"),
    ).withColumn("order_date", X.key_to_date("_date_id")).withColumn("last_line_date", X.key_to_date("_last_id"))


def customer_order_history(mart: Mart) -> DataFrame:
    """First and last order, counts, revenue and mean gap between orders per customer."""
    g = _customer_orders(mart).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("last_line_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"),
    )
    gap = F.when(F.col("orders") > 1, X.days_between("first_order_date", "last_order_date").cast("double")
                 / (F.col("orders") - 1))
    return with_customer_key(mart, g).select(
        "customer_key", "first_order_date", "last_order_date", "orders", "lines", "revenue",
        gap.alias("avg_days_between_orders"))


def repeat_purchase_rate(mart: Mart) -> DataFrame:
    """Share of customers with two or more orders, by year of their first order."""
    per_cust = _customer_orders(mart).groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.count(F.lit(1)).alias("_orders"))
    g = per_cust.groupBy(F.year("_first").alias("first_order_year")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return g.withColumn("repeat_pct", X.percent_of_counts("repeat_customers", "customers"))


def customer_cohort_retention(mart: Mart) -> DataFrame:
    """Cohorts by month of first order and how many of each order again in later months."""
    active = mart.fact_sales.select(
        "customer_id", X.month_start(X.key_to_date("order_date_id")).alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(first, "customer_id")
    j = j.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers")


def rfm_scores(mart: Mart, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores (5 is best).

    Each score places the customer in a total order (worst first, ties by
    key); the positions come from the distributed dense numbering, not from
    one global window.
    """
    per_cust = _customer_orders(mart).groupBy("customer_id").agg(
        F.max("last_line_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("_rev").cast("decimal(28,2)").alias("monetary"))
    base = with_customer_key(mart, per_cust).select(
        "customer_key", F.datediff(F.lit(as_of), "_last").alias("recency_days"), "frequency", "monetary")
    base = stored(base.withColumn("_neg_recency", -F.col("recency_days")), "rfm")
    n = base.count()
    r = assign_keys(base.select("customer_key", "_neg_recency"), ["_neg_recency", "customer_key"], "_r")
    f_ = assign_keys(base.select("customer_key", "frequency"), ["frequency", "customer_key"], "_f")
    m = assign_keys(base.select("customer_key", "monetary"), ["monetary", "customer_key"], "_m")
    j = (base.join(r.select("customer_key", "_r"), "customer_key")
         .join(f_.select("customer_key", "_f"), "customer_key")
         .join(m.select("customer_key", "_m"), "customer_key"))

    def score(pos: str):
        # 1 + floor(5 (position - 1) / n), in exact integer arithmetic.
        return (F.floor((F.col(pos).cast("long") - 1) * 5 / F.lit(max(n, 1))) + 1).cast("int")

    return j.select("customer_key", "recency_days", "frequency", "monetary",
                    score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))


# ---------------------------------------------------------------- margins and segments

def cost_change_log(mart: Mart) -> DataFrame:
    """Each change of a product's cost between consecutive periods, in percent."""
    p = mart.price_periods.select("product_key", "start_date", "cost")
    w = Window.partitionBy("product_key").orderBy("start_date")
    j = p.withColumn("old_cost", F.lag("cost").over(w)).withColumn("_has_prev", F.lag("start_date").over(w).isNotNull())
    return j.filter("_has_prev").select(
        "product_key", F.col("start_date").alias("change_date"), "old_cost", F.col("cost").alias("new_cost"),
        X.percent_change(F.col("cost") - F.col("old_cost"), F.col("old_cost")).alias("change_pct"))


def cost_coverage_by_category(mart: Mart) -> DataFrame:
    """Lines without a cost snapshot by category and year: before the first version, or a NULL-cost period."""
    first = mart.price_periods.groupBy("product_id").agg(F.min("start_date").alias("_first"))
    f = lines(mart, "product_id", "unit_cost")
    f = lookup_join(with_category(mart, f), first, "product_id", "left", dim_rows=mart.count("price_periods"))
    before = F.col("_first").isNull() | (F.col("order_date") < F.col("_first"))
    g = f.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(before).alias("before_first_version"),
        F.count_if(~before & F.col("unit_cost").isNull()).alias("null_cost_period"),
        F.count_if(F.col("unit_cost").isNotNull()).alias("_costed"),
    )
    return g.select("category", "order_year", "lines", "before_first_version", "null_cost_period",
                    X.percent_of_counts("_costed", "lines").alias("costed_pct"))


def margin_by_subcategory(mart: Mart) -> DataFrame:
    """Revenue, cost, margin and margin rate per subcategory over costed lines."""
    f = mart.fact_sales.filter(F.col("unit_cost").isNotNull()).select(
        "product_id", "sales_amount", (F.col("unit_cost") * F.col("quantity")).alias("_cost"))
    g = with_category(mart, f, ("category", "subcategory")).groupBy("category", "subcategory").agg(
        F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"),
        F.sum("_cost").cast("decimal(38,2)").alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,2)")
    return g.select("category", "subcategory", "revenue", "cost", margin.alias("margin"),
                    X.percent_change(margin, F.col("revenue")).alias("margin_pct"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band_sales(mart: Mart) -> DataFrame:
    """Lines, distinct customers and revenue by customer age band at the time of order."""
    f = lines(mart, "customer_id", "sales_amount")
    f = lookup_join(f, mart.dim_customer.select("customer_id", "birth_date"), "customer_id", "inner",
                    dim_rows=mart.count("dim_customer"))
    o, b = F.col("order_date"), F.col("birth_date")
    not_yet = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    age = F.year(o) - F.year(b) - F.when(not_yet, 1).otherwise(0)
    band = F.when(b.isNull() | (age < 0) | (age > 120), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("65+")
    per_cust = f.groupBy(band.alias("age_band"), "customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_rev"))
    return per_cust.groupBy("age_band").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("customers"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"))


def customer_segment_revenue(mart: Mart) -> DataFrame:
    """Customers, orders and revenue by gender, marital status and region.

    Lines are dealt by order, in as many parts as the session has shuffle
    partitions, which bounds the memory of one task. Nearly all orders have one
    customer and one place; these are only counted, so what meets the customers
    is one row for each of them. Other orders keep their id until they are counted.
    """
    parts = int(mart.spark.conf.get("spark.sql.shuffle.partitions"))
    f = mart.fact_sales.select("order_id", "customer_id", "location_id", "sales_amount").repartition(parts, "order_id")
    per_order = f.groupBy("order_id", "customer_id", "location_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_rev"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("order_id")) == 1
    per_customer = per_order.withColumn("_alone", alone).groupBy(
        "customer_id", "location_id", F.when(~F.col("_alone"), F.col("order_id")).alias("_shared")).agg(
        F.count_if("_alone").alias("_orders"), F.sum("_lines").alias("_lines"), F.sum("_rev").alias("_rev"))
    # Customers hardly repeat by now, so a list of keys is given: it is not searched for hot ones.
    j = lookup_join(with_region(mart, per_customer), mart.dim_customer.select("customer_id", "gender", "marital_status"),
                    ["customer_id"], "inner", dim_rows=mart.count("dim_customer"))
    keys = ["gender", "marital_status", "region"]
    g = j.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("customers"),
        (F.sum("_orders") + F.count_distinct("_shared")).alias("orders"),
        F.sum("_rev").cast("decimal(28,2)").alias("revenue"), F.sum("_lines").alias("_lines"))
    return g.select(*keys, "customers", "orders", "revenue",
                    (F.col("revenue").cast("double") / F.col("_lines")).alias("avg_line_amount"))


def below_cost_sales(mart: Mart) -> DataFrame:
    """Lines sold at a unit price below the cost in force on the order date."""
    f = mart.fact_sales.filter(F.col("unit_cost").isNotNull() & (F.col("unit_price") < F.col("unit_cost")))
    f = lookup_join(f, mart.dim_product.select("product_id", "product_key"), "product_id", "inner",
                    dim_rows=mart.count("dim_product"))
    return f.select("order_id", "product_key", X.key_to_date("order_date_id").alias("order_date"),
                    "unit_price", "unit_cost",
                    ((F.col("unit_cost") - F.col("unit_price")) * F.col("quantity")).alias("loss"))
