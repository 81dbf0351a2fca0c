"""Views of the mart over time: monthly snapshots, the open backlog, and what moved revenue.

Sale lines are summed by product, customer or day before anything else
happens to them, so later steps handle rows bounded by the dimensions and the
calendar, and a busy product or customer is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.plans import facts
from snowmart.plans.analytics import with_category, with_customer_key
from snowmart.plans.dimensions import UNKNOWN
from snowmart.plans.mart import COST_LOOKUP, Mart


def product_month_snapshot(mart: Mart) -> DataFrame:
    """Every product in every month since it appeared: its sales, and the cost in force on the last day.

    Months run to the latest order month of the fact. Without sales they count 0.
    """
    month = X.month_start(X.key_to_date("order_date_id"))
    sold = mart.fact_sales.groupBy("product_id", month.alias("snapshot_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"))
    starts = mart.price_periods.select("product_id", X.month_start("start_date").alias("_month")).unionByName(
        sold.select("product_id", F.col("snapshot_month").alias("_month")))
    first = starts.groupBy("product_id").agg(F.min("_month").alias("_first"))
    last = X.month_start(X.key_to_date(F.lit(mart.fact_sales.agg(F.max("order_date_id")).first()[0]).cast("int")))
    months = F.when(F.col("_first") <= last, F.sequence("_first", last, F.expr("interval 1 month")))
    grid = mart.dim_product.select("product_id", F.col("product_key").alias("_key")).join(first, "product_id").select(
        "product_id", "_key", F.explode(months).alias("snapshot_month"))
    filled = grid.join(sold, ["product_id", "snapshot_month"], "left").withColumn("_end", F.last_day("snapshot_month"))
    costed = facts.attach_cost(filled.drop("product_id"), mart[COST_LOOKUP].drop("product_id"), "_key", "_end",
                               mart.count(COST_LOOKUP))
    return costed.select(
        F.col("_key").alias("product_key"), "snapshot_month", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), F.col("_cost").alias("cost"))


def shipping_backlog_by_day(mart: Mart) -> DataFrame:
    """Lines, units and amount ordered but not yet shipped on each day, and the lines overdue by then.

    A line adds to the backlog on its order date and leaves it on its ship
    date. Only these changes are summed by day; running totals over the days
    give the backlog.
    """
    order, ship, due = (X.key_to_date(c) for c in ("order_date_id", "ship_date_id", "due_date_id"))
    f = mart.fact_sales.select(order.alias("o"), ship.alias("s"), F.greatest(order, F.date_add(due, 1)).alias("late"),
                               F.col("quantity").cast("long").alias("q"), "sales_amount")
    names = ["lines", "units", "amount", "overdue"]

    def change(day: str, *values) -> F.Column:
        kinds = ["long", "long", "decimal(28,2)", "long"]
        return F.struct(F.col(day).alias("day"), *[v.cast(t).alias(n) for v, t, n in zip(values, kinds, names)])

    zero, one = F.lit(0), F.lit(1)
    opened = F.array(change("o", one, F.col("q"), F.col("sales_amount"), zero),
                     change("s", -one, -F.col("q"), -F.col("sales_amount"), zero))
    overdue = F.array(change("late", zero, zero, zero, one), change("s", zero, zero, zero, -one))
    changes = f.where("o < s").select(
        F.explode(F.when(F.col("late") < F.col("s"), F.concat(opened, overdue)).otherwise(opened)).alias("c"))
    daily = changes.select("c.*").groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    span = f.agg(F.min("o").alias("lo"), F.max(F.greatest("o", "s")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day, so a single window task stays small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str, kind: str = "long") -> F.Column:
        return F.coalesce(F.sum(name).over(w), F.lit(0)).cast(kind)

    return days.join(daily, "day", "left").select(
        "day", total("lines").alias("open_lines"), total("units").alias("open_units"),
        total("amount", "decimal(28,2)").alias("open_amount"), total("overdue").alias("overdue_lines"))


def revenue_change_drivers(mart: Mart) -> DataFrame:
    """How much of a category's yearly revenue change comes from volume, price and product range.

    A product sold in both years changes revenue by its volume, at the earlier
    mean price, and by its price, at the later volume. A product sold in one
    of them changes the range.
    """
    year = (F.col("order_date_id") / 10000).cast("int")
    sums = mart.fact_sales.groupBy("product_id", year.alias("order_year")).agg(
        F.sum("quantity").alias("q"), F.sum("sales_amount").alias("r"))
    none = F.lit(None)
    both = sums.select("product_id", "order_year", F.col("q").alias("q1"), F.col("r").alias("r1"),
                       none.cast("long").alias("q0"), none.cast("decimal(28,2)").alias("r0")).unionByName(
        sums.select("product_id", (F.col("order_year") + 1).alias("order_year"), none.cast("long").alias("q1"),
                    none.cast("decimal(28,2)").alias("r1"), F.col("q").alias("q0"), F.col("r").alias("r0")))
    pairs = both.groupBy("product_id", "order_year").agg(*[F.sum(c).alias(c) for c in ("q1", "r1", "q0", "r0")])
    kept = F.coalesce((F.col("q0") > 0) & (F.col("q1") > 0), F.lit(False))
    change = F.coalesce("r1", F.lit(0)) - F.coalesce("r0", F.lit(0))
    earlier_price = F.col("r0").cast("double") / F.col("q0")

    def effect(value) -> F.Column:
        return F.coalesce(F.sum(F.when(kept, value)), F.lit(0.0))

    g = with_category(mart, pairs).groupBy("category", "order_year").agg(
        F.sum(change).cast("decimal(38,2)").alias("revenue_change"),
        effect((F.col("q1") - F.col("q0")) * earlier_price).alias("volume_effect"),
        effect(F.col("r1").cast("double") - F.col("q1") * earlier_price).alias("price_effect"),
        F.coalesce(F.sum(F.when(~kept, change)), F.lit(0)).cast("decimal(38,2)").alias("range_effect"),
        F.count("r1").alias("_now"), F.count("r0").alias("_before"))
    return g.where("_now > 0 and _before > 0").drop("_now", "_before")


def revenue_by_location_at_order(mart: Mart, history: DataFrame) -> DataFrame:
    """Revenue by region and year, by where customers lived when they ordered and by where they live now.

    ``history`` is the type 2 location history. Orders before a customer's
    first period count for that period.
    """
    own = Window.partitionBy("customer_key")
    places = history.select(
        F.col("customer_key").alias("_key"), F.col("region").alias("_then"),
        F.when(F.col("valid_from") > F.min("valid_from").over(own), F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"), F.max(F.when(F.col("is_current"), F.col("region"))).over(own).alias("_now"))
    daily = mart.fact_sales.groupBy("customer_id", "order_date_id").agg(F.sum("sales_amount").alias("revenue"))
    daily = with_customer_key(mart, daily).withColumn("day", X.key_to_date("order_date_id"))
    at_order = ((F.col("customer_key") == F.col("_key"))
                & (F.col("_from").isNull() | (F.col("_from") <= F.col("day")))
                & (F.col("_to").isNull() | (F.col("day") <= F.col("_to"))))
    placed = lookup_join(daily, places, at_order, "left")
    sides = F.array(*[F.struct(F.coalesce(region, F.lit(UNKNOWN)).alias("region"), then.alias("then"), now.alias("now"))
                      for region, then, now in (("_then", F.col("revenue"), F.lit(0).cast("decimal(28,2)")),
                                                ("_now", F.lit(0).cast("decimal(28,2)"), F.col("revenue")))])
    return placed.select(F.year("day").alias("order_year"), F.explode(sides).alias("s")).groupBy(
        F.col("s.region").alias("region"), "order_year").agg(
        F.sum("s.then").cast("decimal(28,2)").alias("revenue_at_order"),
        F.sum("s.now").cast("decimal(28,2)").alias("revenue_current"))
