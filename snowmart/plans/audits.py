"""Constraint checks and audits of the feeds and the built mart.

The mart's storage enforces no constraint, so every declared one is checked
here as a distributed job that returns the offending values with counts:
required columns, primary and business keys, foreign keys, documented value
lists, declared text lengths and numeric types, and validity periods.

Each check reads a table once: one aggregate computes the NULL counts of all
its required columns; the foreign-key check reduces the fact to its distinct
key values (a partial aggregate) before the anti joins against the parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowmart import model
from snowmart.functions import expressions as X
from snowmart.plans import dimensions as dims
from snowmart.plans.mart import SALES_QUARANTINE, Mart
from snowmart.sources.feeds import Feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- required columns

def not_null_report(mart: Mart) -> DataFrame:
    """NULL count of every required column of the seven tables (37 rows)."""
    frames = []
    for spec in model.TABLES.values():
        required = spec.required
        counts = mart[spec.name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in required
        ])).alias("_r"))
        frames.append(stacked.select(F.lit(spec.name).alias("table_name"), "_r.column_name", "_r.null_count"))
    return _union(frames).withColumn("ok", F.col("null_count") == 0)


# ---------------------------------------------------------------- keys

KEY_CHECKS: list[tuple[str, tuple[str, ...]]] = (
    [(t.name, t.primary_key) for t in model.TABLES.values() if t.primary_key]
    + [(t.name, t.business_key) for t in model.TABLES.values() if t.business_key]
)


def unique_key_report(mart: Mart) -> DataFrame:
    """Repeated values of the six primary keys and the four business keys."""
    frames = []
    for table, cols in KEY_CHECKS:
        dup = mart[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        frames.append(dup.agg(
            F.count(F.lit(1)).alias("duplicate_values"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("duplicate_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(", ".join(cols)).alias("key_columns"),
                 "duplicate_values", "duplicate_rows"))
    return _union(frames).withColumn(
        "ok", (F.col("duplicate_values") == 0) & (F.col("duplicate_rows") == 0))


def fk_orphans(mart: Mart) -> DataFrame:
    """Distinct orphan values of each declared foreign key, with their child row counts.

    Per child table, all its foreign-key values are stacked into
    (fk_name, value) rows and counted - a partial aggregate that shrinks the
    fact to its distinct key values - and then anti-joined with the union of
    the parents' keys. NULL keys are never orphans.
    """
    parents = _union([
        mart[parent].select(F.lit(f"{child}.{fk.column}").alias("fk_name"),
                            F.col(fk.parent_column).cast("long").alias("value"))
        for child, fk in model.FOREIGN_KEYS
        for parent in [fk.parent]
    ])
    frames = []
    by_child: dict[str, list] = {}
    for child, fk in model.FOREIGN_KEYS:
        by_child.setdefault(child, []).append(fk)
    for child, fks in by_child.items():
        stacked = mart[child].select(F.explode(F.array(*[
            F.struct(F.lit(f"{child}.{fk.column}").alias("fk_name"), F.col(fk.column).cast("long").alias("value"))
            for fk in fks
        ])).alias("_k")).select("_k.fk_name", "_k.value").filter(F.col("value").isNotNull())
        frames.append(stacked.groupBy("fk_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    counted = _union(frames)
    return counted.join(parents, ["fk_name", "value"], "left_anti")


def fk_audit(mart: Mart) -> DataFrame:
    """The ten declared foreign keys with their columns and orphan row counts."""
    orphans = fk_orphans(mart).groupBy("fk_name").agg(F.sum("rows").alias("orphan_rows"))
    decl = _rows(mart.spark, [
        (fk.name, child, fk.column, fk.parent, fk.parent_column, f"{child}.{fk.column}")
        for child, fk in model.FOREIGN_KEYS
    ], "fk_name string, from_table string, from_column string, to_table string, to_column string, _key string")
    out = decl.join(orphans.withColumnRenamed("fk_name", "_key"), "_key", "left")
    return out.select("fk_name", "from_table", "from_column", "to_table", "to_column",
                      F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows")
                      ).orderBy("from_table", "fk_name")


# ---------------------------------------------------------------- value lists and types

def domain_report(mart: Mart) -> DataFrame:
    """Values outside the documented lists (NULL allowed only in nullable columns)."""
    frames = []
    for (table, column), allowed in model.DOMAINS.items():
        spec = model.TABLES[table]
        nullable = next(c.nullable for c in spec.columns if c.name == column)
        nullable_ok = nullable and (table, column) in model.NULL_ALLOWED_DOMAINS
        bad = ~F.coalesce(F.col(column).isin(*allowed), F.lit(nullable_ok))
        frames.append(mart[table].filter(bad).groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"), "rows"))
    return _union(frames)


# Declared text limits of the mart applied to the raw feed values that fill them.
ORDER_ID_LENGTH = 20
PRODUCT_NAME_LENGTH = 200
PERSON_NAME_LENGTH = 100


def type_length_report(feeds: Feeds) -> DataFrame:
    """Raw feed values that would not fit the mart's declared lengths or numeric types."""
    checks = [
        (feeds.crm_sales, "crm_sales.sls_ord_num", "sls_ord_num", "too_long",
         F.length("sls_ord_num") > ORDER_ID_LENGTH),
        (feeds.product_versions, "product_versions.prd_nm", "prd_nm", "too_long",
         F.length(F.trim("prd_nm")) > PRODUCT_NAME_LENGTH),
        (feeds.product_versions, "product_versions.prd_cost", "prd_cost", "not_decimal",
         ~X.cost_is_valid("prd_cost")),
        (feeds.crm_customers, "crm_customers.cst_firstname", "cst_firstname", "too_long",
         F.length(F.trim("cst_firstname")) > PERSON_NAME_LENGTH),
        (feeds.crm_customers, "crm_customers.cst_lastname", "cst_lastname", "too_long",
         F.length(F.trim("cst_lastname")) > PERSON_NAME_LENGTH),
    ]
    frames = [
        df.filter(F.coalesce(cond, F.lit(False))).agg(
            F.count(F.lit(1)).alias("rows"), F.min(col).alias("example")
        ).select(F.lit(name).alias("feed_column"), F.lit(problem).alias("problem"), "rows", "example")
        for df, name, col, problem, cond in checks
    ]
    return _union(frames).filter(F.col("rows") > 0)


# ---------------------------------------------------------------- validity periods

def _period_problems(rows: DataFrame, source: str) -> DataFrame:
    """Problems of (key, start, end) rows: reversed, overlap, open_count, same_start.

    Overlapping pairs are counted without pairing rows: per key and distinct
    start date s, with A rows starting before s, E rows ending before s and B
    rows starting on s, the new pairs are (A - E) * B + B (B - 1) / 2. Only
    per-(key, date) counts are windowed, so a key's window holds at most one
    row per calendar day however many rows the key has.
    """
    reversed_ = rows.filter(F.col("end") < F.col("start")).groupBy("key").agg(
        F.count(F.lit(1)).alias("detail")).withColumn("problem", F.lit("reversed"))
    open_count = rows.groupBy("key").agg(F.count_if(F.col("end").isNull()).alias("detail")).filter(
        F.col("detail") != 1).withColumn("problem", F.lit("open_count"))
    per_start = rows.groupBy("key", "start").agg(F.count(F.lit(1)).alias("_n"))
    same_start = per_start.filter("_n > 1").groupBy("key").agg(F.sum("_n").alias("detail")).withColumn(
        "problem", F.lit("same_start"))

    usable = rows.filter(F.col("end").isNull() | (F.col("end") >= F.col("start")))
    starts = usable.groupBy("key", F.col("start").alias("d")).agg(F.count(F.lit(1)).alias("_b")).withColumn("_e", F.lit(0))
    # An interval ending on day e stops overlapping starts from e + 1 on.
    ends = usable.filter(F.col("end").isNotNull()).groupBy("key", F.date_add("end", 1).alias("d")).agg(
        F.count(F.lit(1)).alias("_e")).withColumn("_b", F.lit(0))
    events = starts.unionByName(ends).groupBy("key", "d").agg(F.sum("_b").alias("_b"), F.sum("_e").alias("_e"))
    w = Window.partitionBy("key").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("_a", F.coalesce(F.sum("_b").over(w), F.lit(0))) \
                   .withColumn("_ended", F.coalesce(F.sum("_e").over(w), F.lit(0)) + F.col("_e"))
    pairs = events.filter("_b > 0").select(
        "key", ((F.col("_a") - F.col("_ended")) * F.col("_b") + F.col("_b") * (F.col("_b") - 1) / 2).alias("_p"))
    overlap = pairs.groupBy("key").agg(F.sum("_p").cast("long").alias("detail")).filter("detail > 0").withColumn(
        "problem", F.lit("overlap"))

    out = _union([reversed_, open_count, same_start, overlap])
    return out.select(F.lit(source).alias("source"), F.col("key").alias("prd_key"), "problem",
                      F.col("detail").cast("long").alias("detail"))


def period_audit(feeds: Feeds, mart: Mart) -> DataFrame:
    """Reversed, overlapping and doubly-open periods in the raw feed and the built history."""
    feed_rows = feeds.product_versions.select(
        F.col("prd_key").alias("key"), F.col("prd_start_dt").alias("start"), F.col("prd_end_dt").alias("end"))
    hist = mart.fact_product_price.join(mart.dim_product.select("product_id", "product_key"), "product_id")
    hist_rows = hist.select(F.col("product_key").alias("key"), X.key_to_date("start_date_id").alias("start"),
                            X.key_to_date("end_date_id").alias("end"))
    return _period_problems(feed_rows, "feed").unionByName(_period_problems(hist_rows, "history"))


# ---------------------------------------------------------------- catalog listings

def table_profile(mart: Mart) -> DataFrame:
    """The mart's tables with kind, stored column count and row count, dimensions first."""
    rows = []
    for name in model.TABLES:
        kind = "Dimension" if name.startswith("dim_") else "Fact"
        rows.append((model.SCHEMA_NAME, name, kind, len(mart.spark.read.parquet(f"{mart.path}/{name}").columns)))
    listing = _rows(mart.spark, rows,
                    "schema_name string, table_name string, table_type string, column_count int")
    counts = _union([mart[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in model.TABLES])
    order = F.when(F.col("table_name").startswith("dim_"), 0).otherwise(1)
    return listing.join(counts, "table_name").select(
        "schema_name", "table_name", "table_type", "column_count", "row_count").orderBy(order, "table_name")


def feed_reconciliation(feeds: Feeds, mart: Mart) -> DataFrame:
    """Rows read from each feed against rows rejected, collapsed and loaded.

    Each count is taken on its own, so a row lost on the way shows as a
    difference between rows_read and the sum of the other three. No step
    pairs rows of different tables.
    """
    ingest = dims.product_feed_ingest(feeds.product_versions)
    keys = feeds.product_versions.select("prd_key").distinct()
    unresolved = dims.resolve_categories(keys, feeds.category_codes, feeds.category_alias).filter(
        F.col("status") == "unresolved").select("prd_key").withColumn("_unres", F.lit(True))
    flagged = ingest.join(unresolved, "prd_key", "left")
    rejected_product = ~F.col("valid") | F.coalesce("_unres", F.lit(False))

    def metric(df: DataFrame, feed: str, column: str, value) -> DataFrame:
        return df.agg(value.cast("long").alias("_v")).select(
            F.lit(feed).alias("feed"), F.lit(column).alias("_m"), "_v")

    def repeats(df: DataFrame, key: str) -> DataFrame:
        """One row per key with the number of rows that give way to its winner."""
        return df.groupBy(key).agg((F.count(F.lit(1)) - 1).alias("_others"))

    one = F.count(F.lit(1))
    parts = [
        metric(flagged, "product_versions", "rows_read", one),
        metric(flagged, "product_versions", "rejected", F.count_if(rejected_product)),
        metric(repeats(flagged.filter(~rejected_product), "prd_key"), "product_versions", "collapsed", F.sum("_others")),
        metric(mart.dim_product, "product_versions", "loaded", one),
        metric(feeds.crm_customers, "crm_customers", "rows_read", one),
        metric(repeats(feeds.crm_customers, "cst_key"), "crm_customers", "collapsed", F.sum("_others")),
        metric(mart.dim_customer, "crm_customers", "loaded", one),
        metric(feeds.crm_sales, "crm_sales", "rows_read", one),
        metric(mart[SALES_QUARANTINE], "crm_sales", "rejected", one),
        metric(mart.fact_sales, "crm_sales", "loaded", one),
    ]

    def pick(m: str):
        return F.coalesce(F.sum(F.when(F.col("_m") == m, F.col("_v"))), F.lit(0)).cast("long")

    return _union(parts).groupBy("feed").agg(
        *[pick(m).alias(m) for m in ("rows_read", "rejected", "collapsed", "loaded")])
