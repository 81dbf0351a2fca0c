"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

A job returns a DataFrame; nothing is collected. Jobs that report on the mart
share one build per session and feed folder (written under the session's
shared checkpoint folder), the way a data team refreshes the mart once and
then runs its reports against the stored tables.
"""

from __future__ import annotations

import hashlib
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.plans import analytics
from snowmart.plans import approx
from snowmart.plans import audits
from snowmart.plans import baskets
from snowmart.plans import customer_snapshots as by_batch
from snowmart.plans import dimensions as dims
from snowmart.plans import feed_checks
from snowmart.plans import incremental
from snowmart.plans import models
from snowmart.plans import refresh
from snowmart.plans import reports
from snowmart.plans import scd
from snowmart.plans import snapshots
from snowmart.plans import summaries
from snowmart.plans import warehouse
from snowmart.plans.mart import CATEGORY_KEY_MAP, SALES_QUARANTINE, Mart, build_mart
from snowmart.plans.refresh import files_state, mart_of_folder
from snowmart.session import checkpoint_root, work_path
from snowmart.sources import csv_feeds
from snowmart.sources.feeds import FEED_SCHEMAS, feed_files, read_feed, read_feeds
from snowmart.streaming import sales as stream_sales

_MARTS: dict[tuple[str, str], tuple[str, Mart]] = {}
_LOCK = threading.Lock()


def mart_for(spark: SparkSession, feeds_dir: str, refresh: bool = False) -> Mart:
    """The stored mart of ``feeds_dir``, with feed files added since loaded into it; built anew with ``refresh``."""
    key = (spark.sparkContext.applicationId, feeds_dir.rstrip("/"))
    with _LOCK:
        state = files_state(feed_files(spark, feeds_dir))
        if refresh or _MARTS.get(key, ("",))[0] != state:
            _MARTS[key] = state, mart_of_folder(spark, feeds_dir, _warehouse_location(spark, feeds_dir), refresh)
        return _MARTS[key][1]


# ---------------------------------------------------------------- mart queries

def sales_detail(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every sale line with all its dimensions and its gross margin."""
    return reports.sales_detail(mart_for(spark, feeds_dir))


def price_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every cost period with product, category and dates; open periods kept."""
    return reports.price_history(mart_for(spark, feeds_dir))


def profit_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Margin per line from the cost stored on the fact; the price history is not read."""
    return reports.profit_lines(mart_for(spark, feeds_dir))


def delivery_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, integer mean lead times and on-time rate by category, region and order year."""
    return reports.delivery_performance(mart_for(spark, feeds_dir))


def sales_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Additive totals by category and order year; unit price is never summed."""
    return reports.sales_summary(mart_for(spark, feeds_dir))


def sales_summary_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Choose and store the sales summaries that save most reading, and tell which one answers each grouping."""
    return summaries.store_summaries(mart_for(spark, feeds_dir), work_path(spark, "sales_summaries")).overview()


def current_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The cost in force for each product (the rows a filtered index on is_current serves)."""
    return reports.current_prices(mart_for(spark, feeds_dir))


def sales_lookup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale lines of one customer, optionally within an inclusive order-date range."""
    return reports.sales_lookup(mart_for(spark, feeds_dir))


def lines_per_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale lines per customer, 0 for customers without sales (a correlated count, decorrelated)."""
    return reports.lines_per_customer(mart_for(spark, feeds_dir))


def cost_as_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each accepted line with the cost period in force on its order date (NULL before the first)."""
    return reports.cost_as_of(mart_for(spark, feeds_dir))


# Sample parameters of the lookup jobs: known-format keys, one listed twice, one unknown.
LOOKUP_CUSTOMER_KEYS = ["CU000000001", "CU000000002", "CU000000002", "CU999999999"]
LOOKUP_ORDER_IDS = ["SO0000000001", "SO0000000002", "SO0000000002", "SO9999999999"]


def customer_lookup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dimension members by a set of business keys; unknown keys give no row."""
    return reports.customer_lookup(mart_for(spark, feeds_dir), LOOKUP_CUSTOMER_KEYS)


def order_lookup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All fact lines of a set of order numbers (an id listed twice counts once)."""
    return reports.order_lookup(mart_for(spark, feeds_dir), LOOKUP_ORDER_IDS)


def price_lookup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cost history of the busiest product (most versions, then smallest key)."""
    mart = mart_for(spark, feeds_dir)
    row = (mart.price_periods.groupBy("product_key").count()
           .orderBy(F.desc("count"), "product_key").select("product_key").first())
    return reports.price_lookup(mart, row["product_key"] if row else "")


def indexed_sales_lookup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale lines of German customers in 2024, read only from the row groups that can hold them."""
    return reports.indexed_sales_lookup(mart_for(spark, feeds_dir), countries=["Germany"],
                                        date_from=date(2024, 1, 1), date_to=date(2024, 12, 31))


def region_quarter_review(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each product's European sales in the last quarter of 2024 beside those of a year earlier."""
    return reports.region_quarter_review(mart_for(spark, feeds_dir))


# ---------------------------------------------------------------- dimension and fact loads

def dim_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The category dimension with its business code (the code-to-key map)."""
    return mart_for(spark, feeds_dir)[CATEGORY_KEY_MAP].select(
        "category_id", "category_code", "category", "subcategory", "maintenance_flag")


def dim_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The type 1 customer dimension of the session's mart build."""
    return mart_for(spark, feeds_dir).dim_customer


def dim_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The location dimension: one row per standardized country with its region."""
    return mart_for(spark, feeds_dir).dim_location


def dim_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The type 1 product dimension: latest version per product key with its category."""
    return mart_for(spark, feeds_dir).dim_product


def dim_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The calendar dimension: one row per day with its yyyymmdd key, names and week number."""
    return mart_for(spark, feeds_dir).dim_time


def fact_product_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The cost history: one period per product version, with the product key carried."""
    mart = mart_for(spark, feeds_dir)
    keys = mart.dim_product.select("product_id", "product_key")
    return mart.fact_product_price.join(keys, "product_id", "inner").select(
        "product_price_id", "product_id", "product_key", "start_date_id", "end_date_id", "cost",
        "is_current")


def fact_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The sales fact: one accepted sale line with six surrogate keys, cost snapshot and lead times."""
    return mart_for(spark, feeds_dir).fact_sales


def sales_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale lines that cannot enter the fact, with the sorted rules they break."""
    return mart_for(spark, feeds_dir)[SALES_QUARANTINE]


# ---------------------------------------------------------------- feed staging

def product_feed_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type the product feed; accepted and rejected versions are written apart, then read back together."""
    typed = dims.product_feed_ingest(read_feed(spark, feeds_dir, "product_versions"))
    return _write_apart(spark, typed, "valid", "product_ingest")


def category_feed_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Check each category row's shape; valid rows and quarantined rows are written apart."""
    checked = dims.category_feed_check(read_feed(spark, feeds_dir, "category_codes"))
    return _write_apart(spark, checked, "valid", "category_ingest")


def _write_apart(spark: SparkSession, df: DataFrame, flag: str, job: str) -> DataFrame:
    """Write the rows with ``flag`` true and false to separate folders; read both back."""
    work = work_path(spark, job)
    df.filter(F.col(flag)).write.mode("errorifexists").parquet(f"{work}/accepted")
    df.filter(~F.col(flag)).write.mode("errorifexists").parquet(f"{work}/rejected")
    accepted = spark.read.schema(df.schema).parquet(f"{work}/accepted")
    return accepted.unionByName(spark.read.schema(df.schema).parquet(f"{work}/rejected"))


def latest_product_version(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Latest version per product key: greatest start date, ties to the higher prd_id."""
    latest = dims.latest_versions(read_feed(spark, feeds_dir, "product_versions"))
    return latest.select("prd_key", "prd_id", "prd_start_dt", "versions")


def category_resolution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """raw_code, resolved_code and status (direct, alias, unresolved) for each product key."""
    keys = read_feed(spark, feeds_dir, "product_versions").select("prd_key").distinct()
    return dims.resolve_categories(keys, read_feed(spark, feeds_dir, "category_codes"),
                                   read_feed(spark, feeds_dir, "category_alias"))


def customer_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How CRM and ERP combine per customer: each side's decoded gender and the result."""
    return dims.customer_merge(read_feed(spark, feeds_dir, "crm_customers"),
                               read_feed(spark, feeds_dir, "erp_customers"))


def country_standardize(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each ERP location row with its standardized country and region."""
    return dims.standardize_countries(read_feed(spark, feeds_dir, "erp_locations"),
                                      read_feed(spark, feeds_dir, "country_map"))


def customer_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each customer key's standardized country and region, Unknown without a location row."""
    keys = dims.crm_winners(read_feed(spark, feeds_dir, "crm_customers")).select(
        F.col("cst_key").alias("customer_key"))
    return dims.customer_locations(keys, read_feed(spark, feeds_dir, "erp_locations"),
                                   read_feed(spark, feeds_dir, "country_map"))


# ---------------------------------------------------------------- sales analytics


def sales_by_weekday(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, orders and revenue by day of week (1 = Sunday) of the order date."""
    return analytics.sales_by_weekday(mart_for(spark, feeds_dir))


def weekly_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines and revenue per calendar week (Sunday weeks, week 1 holds 1 January)."""
    return analytics.weekly_sales(mart_for(spark, feeds_dir))


def sales_by_category_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, units and orders by category and order month."""
    return analytics.sales_by_category_month(mart_for(spark, feeds_dir))


def monthly_sales_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly revenue and orders with year-to-date totals and growth on the prior year."""
    return analytics.monthly_sales_trend(mart_for(spark, feeds_dir))


def late_shipment_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines shipped after their due date, per order month."""
    return analytics.late_shipment_trend(mart_for(spark, feeds_dir))


def daily_revenue_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days whose revenue departs from the trailing four weeks by more than ``threshold`` deviations."""
    return analytics.daily_revenue_anomalies(mart_for(spark, feeds_dir))


def top_customers_by_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The k customers with the highest revenue; ties by customer key."""
    return analytics.top_customers_by_revenue(mart_for(spark, feeds_dir))


def top_products_per_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The k best-selling products of each category by revenue; ties by product key."""
    return analytics.top_products_per_category(mart_for(spark, feeds_dir))


def products_without_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products with no line in the last ``days`` days of data, or none at all."""
    return analytics.products_without_sales(mart_for(spark, feeds_dir))


def sales_rollup_region_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders by country, region subtotal and grand total."""
    return analytics.sales_rollup_region_country(mart_for(spark, feeds_dir))


def sales_cube_category_region_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue and distinct orders for every grouping set of (category, region, year)."""
    return analytics.sales_cube_category_region_year(mart_for(spark, feeds_dir))


def active_customers_by_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct customers who ordered within the last 30, 90 and 365 days, for every day, by category and overall."""
    return analytics.active_customers_by_day(mart_for(spark, feeds_dir))


def order_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per order: customer, date, lines, units, amount, margin, longest lead time."""
    return analytics.order_summary(mart_for(spark, feeds_dir))


def customer_order_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First and last order, counts, revenue and mean gap between orders per customer."""
    return analytics.customer_order_history(mart_for(spark, feeds_dir))


def repeat_purchase_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of customers with two or more orders, by year of their first order."""
    return analytics.repeat_purchase_rate(mart_for(spark, feeds_dir))


def customer_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cohorts by month of first order and how many of each order again in later months."""
    return analytics.customer_cohort_retention(mart_for(spark, feeds_dir))


def rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores (5 is best)."""
    return analytics.rfm_scores(mart_for(spark, feeds_dir))


def cost_change_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each change of a product's cost between consecutive periods, in percent."""
    return analytics.cost_change_log(mart_for(spark, feeds_dir))


def cost_coverage_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines without a cost snapshot by category and year: before the first version, or a NULL-cost period."""
    return analytics.cost_coverage_by_category(mart_for(spark, feeds_dir))


def margin_by_subcategory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, cost, margin and margin rate per subcategory over costed lines."""
    return analytics.margin_by_subcategory(mart_for(spark, feeds_dir))


def age_band_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, distinct customers and revenue by customer age band at the time of order."""
    return analytics.age_band_sales(mart_for(spark, feeds_dir))


def customer_segment_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers, orders and revenue by gender, marital status and region."""
    return analytics.customer_segment_revenue(mart_for(spark, feeds_dir))


def below_cost_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines sold at a unit price below the cost in force on the order date."""
    return analytics.below_cost_sales(mart_for(spark, feeds_dir))


def product_month_snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the monthly snapshot of every product's sales and cost, and read it back."""
    snapshot = snapshots.product_month_snapshot(mart_for(spark, feeds_dir))
    path = work_path(spark, "product_month_snapshot")
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.schema(snapshot.schema).parquet(path)


def shipping_backlog_by_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines ordered but not yet shipped on each calendar day, and how many are overdue."""
    return snapshots.shipping_backlog_by_day(mart_for(spark, feeds_dir))


def revenue_change_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each category's yearly revenue change split into volume, price and range effects."""
    return snapshots.revenue_change_drivers(mart_for(spark, feeds_dir))


def revenue_by_location_at_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per region by where customers lived when they ordered, and by where they live now."""
    return snapshots.revenue_by_location_at_order(mart_for(spark, feeds_dir), customer_location_history(spark, feeds_dir))


# ---------------------------------------------------------------- audits of the built mart

def not_null_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL count of every required column of the seven tables (37 rows)."""
    return audits.not_null_report(mart_for(spark, feeds_dir))


def unique_key_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeated values of the six primary keys and the four business keys."""
    return audits.unique_key_report(mart_for(spark, feeds_dir))


def fk_orphans(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct orphan values of each declared foreign key, with their child row counts."""
    return audits.fk_orphans(mart_for(spark, feeds_dir))


def fk_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten declared foreign keys with their columns and orphan row counts."""
    return audits.fk_audit(mart_for(spark, feeds_dir))


def domain_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Values outside the documented lists (NULL allowed only in nullable columns)."""
    return audits.domain_report(mart_for(spark, feeds_dir))


def table_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The mart's tables with kind, stored column count and row count, dimensions first."""
    return audits.table_profile(mart_for(spark, feeds_dir))


def period_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reversed, overlapping and doubly-open periods in the raw feed and the built history."""
    return audits.period_audit(read_feeds(spark, feeds_dir), mart_for(spark, feeds_dir))


def feed_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows read from each feed against rows rejected, collapsed and loaded."""
    return audits.feed_reconciliation(read_feeds(spark, feeds_dir), mart_for(spark, feeds_dir))


def type_length_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw feed values that would not fit the mart's declared lengths or numeric types."""
    return audits.type_length_report(read_feeds(spark, feeds_dir))


# ---------------------------------------------------------------- feed checks

def duplicate_sale_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale lines occurring more than once (all ten columns equal, NULLs equal); kept in the fact."""
    return feed_checks.duplicate_sale_lines(read_feed(spark, feeds_dir, "crm_sales"))


def unmatched_erp_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """ERP customer and location rows whose key has no CRM customer."""
    return feed_checks.unmatched_erp_records(read_feeds(spark, feeds_dir))


def attribute_decode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every raw gender and marital-status spelling with its standard value and row count."""
    return feed_checks.attribute_decode(read_feeds(spark, feeds_dir))


def effective_periods(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validity period of every product version, rebuilt from start dates (raw ends ignored)."""
    return feed_checks.effective_periods(read_feed(spark, feeds_dir, "product_versions"))


def surrogate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dense integer keys for the product business keys, in code-point order."""
    return feed_checks.surrogate_keys(read_feed(spark, feeds_dir, "product_versions"))


def customer_feeds_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stage the three customer feeds and read the CRM extracts back (one row per record, winner marked)."""
    staged = feed_checks.customer_feeds_ingest(read_feed(spark, feeds_dir, "crm_customers"))
    folder = work_path(spark, "customer_ingest")
    for name in ("erp_customers", "erp_locations"):
        read_feed(spark, feeds_dir, name).write.mode("errorifexists").parquet(f"{folder}/{name}_staged")
    path = f"{folder}/crm_customers_staged"
    staged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def sales_amount_mismatch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines whose amount differs from quantity times price, or with a non-positive price or quantity."""
    return feed_checks.sales_amount_mismatch(read_feed(spark, feeds_dir, "crm_sales"))


# ---------------------------------------------------------------- storage

def _warehouse_location(spark: SparkSession, feeds_dir: str) -> str:
    """A stable warehouse folder per feed folder, so a refresh replaces the previous build."""
    digest = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/snowmart/warehouse/{digest}"


def mart_full_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rebuild all seven tables; later reports in this session read the new build."""
    return warehouse.mart_summary(spark, mart_for(spark, feeds_dir, refresh=True))


def mart_incremental_refresh(spark: SparkSession, feeds_dir: str, cutoff: date = date(2020, 1, 1)) -> DataFrame:
    """Build a mart from the rows that came before ``cutoff``, load the others into it, and count what changed."""
    feeds = read_feeds(spark, feeds_dir)
    came = {"product_versions": "prd_start_dt", "crm_customers": "cst_create_date", "crm_sales": "loaded_at"}
    early, late = {}, {}
    for name, column in came.items():
        is_early = F.coalesce(F.col(column) < F.lit(cutoff.isoformat()).cast(FEED_SCHEMAS[name][column].dataType), F.lit(False))
        early[name], late[name] = getattr(feeds, name).filter(is_early), getattr(feeds, name).filter(~is_early)
    before = build_mart(spark, feeds.replace(**early), work_path(spark, "incremental_mart"))
    return refresh.load_summary(before, refresh.load_new_rows(before, feeds, late, f"since {cutoff}"))


def warehouse_roundtrip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build from lines loaded before ``split``, read back, then append the later lines by name."""
    return warehouse.warehouse_roundtrip(spark, read_feeds(spark, feeds_dir), work_path(spark, "roundtrip"))


def fact_sales_partitioned_write(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the year-partitioned layout, read it back, and count lines per order year."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return warehouse.partitioned_write_summary(
        spark, mart_for(spark, feeds_dir).fact_sales, work_path(spark, "fact_by_year"), partitions)


def price_history_partitioned_write(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the cost history with current rows apart from past ones, and count both parts."""
    return warehouse.price_history_write_summary(
        spark, mart_for(spark, feeds_dir).fact_product_price, work_path(spark, "price_history"))


# ---------------------------------------------------------------- type 1 maintenance

def customer_scd1_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Apply the CRM extract batches not yet applied, in order, to the customer dimension of this feed folder."""
    return scd.apply_customer_batches(spark, read_feed(spark, feeds_dir, "crm_customers"),
                                      read_feed(spark, feeds_dir, "erp_customers"),
                                      f"{_warehouse_location(spark, feeds_dir)}/customer_scd1")


def customer_snapshots(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the customer dimension after every CRM batch, and return it as it was after batch 3."""
    location = work_path(spark, "customer_snapshots")
    by_batch.store_snapshots(spark, read_feed(spark, feeds_dir, "crm_customers"), read_feed(spark, feeds_dir, "erp_customers"), location)
    return by_batch.snapshot_as_of(spark, location, 3)


def customer_location_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the type 2 location history built from the dated ERP location extracts, and read it back."""
    history = dims.customer_location_history(read_feed(spark, feeds_dir, "erp_location_extracts"),
                                             read_feed(spark, feeds_dir, "country_map"))
    path = work_path(spark, "customer_location_history")
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def customer_location_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers who moved between ERP location extracts, with old and new location."""
    return dims.customer_location_changes(customer_location_history(spark, feeds_dir))


def customer_change_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Which attributes each CRM batch changed, as the overwrite applies them."""
    return scd.customer_change_log(read_feed(spark, feeds_dir, "crm_customers"),
                                   read_feed(spark, feeds_dir, "erp_customers"))


def product_scd1_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the product dimension from versions before ``cutoff``, then upsert from all versions."""
    feeds = read_feeds(spark, feeds_dir)
    cat_map = mart_for(spark, feeds_dir)[CATEGORY_KEY_MAP]
    return scd.product_upsert(spark, feeds.product_versions, cat_map, feeds.category_codes,
                              feeds.category_alias, work_path(spark, "product_scd1"))


# ---------------------------------------------------------------- incremental and streaming loads

def sales_incremental_append(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append every pending load month to the fact kept beside the current mart build, and return it.

    Its surrogate keys are those of that build, so a new build starts anew.
    """
    mart = mart_for(spark, feeds_dir)
    location = f"{mart.path}/incremental"
    incremental.append_months(spark, read_feed(spark, feeds_dir, "crm_sales"), mart, location)
    return incremental.appended_fact(spark, location)


def sales_stream_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the sale lines not yet ingested into a fact and quarantine kept beside the current mart build."""
    mart = mart_for(spark, feeds_dir)
    fact, _ = stream_sales.ingest_sales(spark, stream_sales.read_sales_stream(spark, feeds_dir), mart,
                                        f"{mart.path}/stream_ingest")
    return fact


def stream_daily_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily totals by order date of accepted lines arriving within thirty days; later lines dropped."""
    mart = mart_for(spark, feeds_dir)
    return stream_sales.daily_revenue_stream(spark, stream_sales.read_sales_stream(spark, feeds_dir), mart,
                                             f"{mart.path}/stream_daily")


def stream_late_arrivals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the late lines into ``location``/late_arrivals and read the result back."""
    return stream_sales.late_arrivals_stream(spark, stream_sales.read_sales_stream(spark, feeds_dir),
                                             work_path(spark, "stream_late"))


# ---------------------------------------------------------------- approximate analytics and baskets

def approx_distinct_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return approx.approx_distinct_customers_by_month(mart_for(spark, feeds_dir))


def approx_lead_time_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of days to ship per category."""
    return approx.approx_lead_time_quantiles(mart_for(spark, feeds_dir))


def approx_order_value_quantiles_by_region(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of order value per region of the order's customer."""
    return approx.approx_order_value_quantiles_by_region(mart_for(spark, feeds_dir))


def approx_top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, with their line counts."""
    return approx.approx_top_products(read_feed(spark, feeds_dir, "crm_sales"))


def stratified_sales_sample(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fact line kept independently with probability ``fraction``, reproducibly, with its category."""
    return approx.stratified_sales_sample(mart_for(spark, feeds_dir))


def basket_pair_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence."""
    return baskets.basket_pair_counts(mart_for(spark, feeds_dir))


def frequent_itemsets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all baskets, of any size."""
    return baskets.frequent_itemsets(mart_for(spark, feeds_dir))


# ---------------------------------------------------------------- models

def customer_kmeans_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Behaviour segments from recency, frequency and spend (standardized, k-means)."""
    return models.customer_kmeans_segments(mart_for(spark, feeds_dir))


def churn_propensity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability that a customer with orders before ``cutoff`` orders again in the following year."""
    return models.churn_propensity(mart_for(spark, feeds_dir))


def customer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Predicted revenue of each customer over the next twelve months."""
    return models.customer_lifetime_value(mart_for(spark, feeds_dir))


def demand_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly units per product for the ``horizon`` months after the data ends."""
    return models.demand_forecast(mart_for(spark, feeds_dir))


def product_recommendations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Up to ``k`` products per customer, taken from what similar customers buy."""
    return models.product_recommendations(mart_for(spark, feeds_dir))


# ---------------------------------------------------------------- CSV feeds

def _csv_round_trip(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Export one feed as headered CSV, then parse it back with its declared schema."""
    work = work_path(spark, f"csv_{name}")
    csv_feeds.write_feed_csv(read_feed(spark, feeds_dir, name), csv_feeds.csv_path(f"{work}/csv", name))
    return csv_feeds.stage_feed_csv(spark, csv_feeds.csv_path(f"{work}/csv", name), name,
                                    f"{work}/staged/{name}.parquet")


def csv_product_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The product feed exported as CSV and parsed back; malformed lines keep their raw text."""
    return _csv_round_trip(spark, feeds_dir, "product_versions")


def csv_category_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The category lookup exported as CSV and parsed back with its declared schema."""
    return _csv_round_trip(spark, feeds_dir, "category_codes")


def csv_sales_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The sale lines exported as CSV and parsed back with their declared schema."""
    return _csv_round_trip(spark, feeds_dir, "crm_sales")


def mart_from_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export every feed as CSV, build a mart from these extracts alone, and return its sale lines with names."""
    work = work_path(spark, "mart_from_csv")
    for name in FEED_SCHEMAS:
        csv_feeds.write_feed_csv(read_feed(spark, feeds_dir, name), csv_feeds.csv_path(f"{work}/csv", name))
    feeds, _ = csv_feeds.stage_feeds_csv(spark, f"{work}/csv", f"{work}/staged")
    return reports.sales_detail(build_mart(spark, feeds, f"{work}/warehouse")).select(
        "order_id", "customer_key", "first_name", "last_name", "product_key", "product_name", "category", "country",
        "order_date", "ship_date", "due_date", "quantity", "sales_amount", "unit_price", "unit_cost")
