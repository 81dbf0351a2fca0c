"""Dimension loads: calendar, category, customer, location and product.

Each builder takes feed DataFrames and returns a DataFrame; nothing is
collected. Surrogate keys are dense integers in business-key order
(:func:`snowmart.operators.keys.assign_keys`), so a rebuild from the same feeds
gives the same keys on any cluster size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.operators.keys import assign_keys
from snowmart.operators.versions import latest_per_key
from snowmart.session import stored

# Calendar range of the mart when the feeds need no wider one.
DEFAULT_CALENDAR = (date(2003, 1, 1), date(2025, 12, 31))

UNKNOWN = "Unknown"


# ---------------------------------------------------------------- calendar

def date_series(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from start to end, both included (column ``full_date``)."""
    days = (end - start).days
    if days < 0:
        raise ValueError("calendar end precedes its start")
    return spark.range(days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def build_dim_time(spark: SparkSession, start: date = DEFAULT_CALENDAR[0],
                   end: date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """The 10-column calendar; one Project over a Range, no shuffle."""
    d = F.col("full_date")
    return date_series(spark, start, end).select(
        X.date_key(d).alias("date_id"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        X.day_of_week(d).alias("day_of_week"),
        X.day_name(d).alias("day_name"),
        X.month_name(d).alias("month_name"),
        X.week_of_year(d).alias("week_of_year"),
    )


def calendar_bounds(price_periods: DataFrame, fact_sales: DataFrame,
                    default: tuple[date, date] = DEFAULT_CALENDAR) -> tuple[date, date]:
    """The default range, widened to whole years covering every date key of the stored facts.

    Reads only their date columns. Rejected lines have no part in it.
    """
    sales = fact_sales.select(
        X.key_to_date(F.least("order_date_id", "ship_date_id", "due_date_id")).alias("lo"),
        X.key_to_date(F.greatest("order_date_id", "ship_date_id", "due_date_id")).alias("hi"))
    periods = price_periods.select(F.col("start_date").alias("lo"), F.greatest("start_date", "end_date").alias("hi"))
    row = sales.unionByName(periods).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    lo = min(v for v in (default[0], row["lo"]) if v is not None)
    hi = max(v for v in (default[1], row["hi"]) if v is not None)
    return date(lo.year, 1, 1), date(hi.year, 12, 31)


# ---------------------------------------------------------------- category

def category_feed_check(category_codes: DataFrame) -> DataFrame:
    """Category rows with ``valid``: code shape AA_BB, non-blank names, flag Yes or No."""
    valid = (
        F.coalesce(F.col("id").rlike(r"^[A-Z]{2}_[A-Z]{2}\z"), F.lit(False))
        & F.coalesce(F.trim("cat") != "", F.lit(False))
        & F.coalesce(F.trim("subcat") != "", F.lit(False))
        & F.coalesce(F.col("maintenance").isin("Yes", "No"), F.lit(False))
    )
    return category_codes.select("id", "cat", "subcat", "maintenance", valid.alias("valid"))


def build_dim_category(category_codes: DataFrame) -> DataFrame:
    """Category dimension plus its business code (the code-to-key map)."""
    cats = category_codes.select(
        F.col("id").alias("category_code"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance").alias("maintenance_flag"),
    )
    return assign_keys(cats, ["category_code"], "category_id").select(
        "category_id", "category_code", "category", "subcategory", "maintenance_flag"
    )


# ---------------------------------------------------------------- customer

WINNER_ORDER = ["batch_id", "cst_create_date", "cst_id"]
CRM_ATTRS = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def crm_winners(crm_customers: DataFrame) -> DataFrame:
    """The record that wins for each cst_key: highest batch, latest create date, highest id."""
    return latest_per_key(crm_customers, ["cst_key"], WINNER_ORDER, CRM_ATTRS)


def erp_attributes(erp_customers: DataFrame) -> DataFrame:
    return erp_customers.select(
        F.col("cid"), F.col("bdate").alias("birth_date"),
        X.decode_erp_gender("gen").alias("erp_gender"),
    )


def customer_attributes(winners: DataFrame, erp_customers: DataFrame, carry=()) -> DataFrame:
    """Cleaned, decoded attributes per customer key (no surrogate key yet).

    CRM wins; the ERP master fills gender when the CRM value does not decode,
    and supplies the birth date. ERP keys without a CRM record add nothing.
    """
    erp = erp_attributes(erp_customers)
    joined = winners.join(erp, winners["cst_key"] == erp["cid"], "left")
    return joined.select(
        F.col("cst_key").alias("customer_key"),
        X.clean_text("cst_firstname").alias("first_name"),
        X.clean_text("cst_lastname").alias("last_name"),
        F.coalesce(X.decode_crm_gender("cst_gndr"), F.col("erp_gender"), F.lit(UNKNOWN)).alias("gender"),
        X.decode_marital_status("cst_marital_status").alias("marital_status"),
        F.col("birth_date"),
        *carry,
    )


def build_dim_customer(crm_customers: DataFrame, erp_customers: DataFrame) -> DataFrame:
    attrs = stored(customer_attributes(crm_winners(crm_customers), erp_customers), "customers")
    return assign_keys(attrs, ["customer_key"], "customer_id").select(
        "customer_id", "customer_key", "first_name", "last_name", "gender", "marital_status",
        "birth_date",
    )


def customer_merge(crm_customers: DataFrame, erp_customers: DataFrame) -> DataFrame:
    """How CRM and ERP combine per customer: each side's decoded gender and the result."""
    winners = crm_winners(crm_customers)
    erp = erp_attributes(erp_customers).withColumn("_erp", F.lit(True))
    joined = winners.join(erp, winners["cst_key"] == erp["cid"], "left")
    crm_gender = X.decode_crm_gender("cst_gndr")
    return joined.select(
        F.col("cst_key").alias("customer_key"),
        crm_gender.alias("crm_gender"),
        F.col("erp_gender"),
        F.coalesce(crm_gender, F.col("erp_gender"), F.lit(UNKNOWN)).alias("gender"),
        F.col("birth_date"),
        F.coalesce(F.col("_erp"), F.lit(False)).alias("erp_matched"),
    )


# ---------------------------------------------------------------- location

def standardize_countries(erp_locations: DataFrame, country_map: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each ERP location row with its standardized country and region, and the columns in ``carry``.

    A trimmed, case-insensitive match on a spelling gives that spelling's
    country and region; other non-blank text is kept trimmed with region
    Unknown; NULL or blank gives Unknown, Unknown.
    """
    spellings = (
        country_map.select(F.lower(F.trim("spelling")).alias("_sp"), "country", "region")
        .groupBy("_sp").agg(F.min(F.struct("country", "region")).alias("_m"))
        .select("_sp", F.col("_m.country").alias("_country"), F.col("_m.region").alias("_region"))
    )
    loc = erp_locations.select(*carry, "cid", F.col("cntry").alias("raw_country"),
                               F.trim("cntry").alias("_t"))
    loc = lookup_join(loc.withColumn("_sp", F.lower("_t")), spellings, "_sp", "left")
    matched = F.col("_country").isNotNull()
    blank = F.col("_t").isNull() | (F.col("_t") == "")
    return loc.select(
        *carry,
        "cid",
        "raw_country",
        F.when(matched, F.col("_country")).when(blank, F.lit(UNKNOWN)).otherwise(F.col("_t")).alias("country"),
        F.when(matched, F.col("_region")).otherwise(F.lit(UNKNOWN)).alias("region"),
        matched.alias("matched"),
    )


def customer_location_history(extracts: DataFrame, country_map: DataFrame) -> DataFrame:
    """Type 2 location history: one row per unbroken run of a customer's extracts at one location.

    Of several records in one extract the highest ``loc_id`` counts. A
    customer missing from an extract has not moved. Windows span one customer's
    extracts only.
    """
    records = latest_per_key(extracts, ["cid", "extract_date"], ["loc_id"], ["cntry"])
    placed = standardize_countries(records, country_map, carry=("extract_date",))
    w = Window.partitionBy("cid").orderBy("extract_date")
    place = F.struct("country", "region")
    moved = placed.withColumn("_moved", ~F.lag(place).over(w).eqNullSafe(place)).filter("_moved")
    following = F.lead("extract_date").over(w)
    periods = moved.select(
        F.col("cid").alias("customer_key"), "country", "region", F.col("extract_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))
    return assign_keys(stored(periods, "location_periods"), ["customer_key", "valid_from"], "customer_location_id").select(
        "customer_location_id", "customer_key", "country", "region", "valid_from", "valid_to", "is_current")


def customer_location_changes(history: DataFrame) -> DataFrame:
    """Each move of a customer: old and new location, dated by the extract that first showed it."""
    w = Window.partitionBy("customer_key").orderBy("valid_from")
    return history.select(
        "customer_key", F.col("valid_from").alias("changed_on"),
        F.lag("country").over(w).alias("old_country"), F.lag("region").over(w).alias("old_region"),
        F.col("country").alias("new_country"), F.col("region").alias("new_region"),
    ).filter(F.col("old_country").isNotNull())


def build_dim_location(erp_locations: DataFrame, country_map: DataFrame) -> DataFrame:
    """One row per standardized country; the (Unknown, Unknown) row is always present.

    A country seen with a known region and as unmatched text keeps the known region.
    """
    std = standardize_countries(erp_locations, country_map).select("country", "region")
    unknown = std.sparkSession.createDataFrame([(UNKNOWN, UNKNOWN)], "country string, region string")
    countries = (
        std.unionByName(unknown)
        .groupBy("country")
        .agg(F.coalesce(F.min(F.when(F.col("region") != UNKNOWN, F.col("region"))), F.lit(UNKNOWN)).alias("region"))
    )
    return assign_keys(stored(countries, "locations"), ["country"], "location_id").select("location_id", "country", "region")


def customer_locations(customer_keys: DataFrame, erp_locations: DataFrame,
                       country_map: DataFrame) -> DataFrame:
    """Each customer key's standardized country and region, Unknown without a location row."""
    std = standardize_countries(erp_locations, country_map).withColumn("_has", F.lit(True))
    joined = customer_keys.join(std, customer_keys["customer_key"] == std["cid"], "left")
    return joined.select(
        "customer_key",
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.when(F.col("_has"), F.col("region")).otherwise(F.lit(UNKNOWN)).alias("region"),
        F.coalesce("_has", F.lit(False)).alias("has_location_row"),
    )


# ---------------------------------------------------------------- product

def product_feed_ingest(product_versions: DataFrame) -> DataFrame:
    """Typed product versions; rows whose cost text does not parse are kept but not valid."""
    valid = X.cost_is_valid("prd_cost")
    return product_versions.select(
        "prd_id", "prd_key", "prd_nm",
        X.parse_cost("prd_cost").alias("cost"),
        "prd_line", "prd_start_dt", "prd_end_dt",
        valid.alias("valid"),
        F.when(~valid, F.col("prd_cost")).alias("bad_cost"),
    )


def resolve_categories(keys: DataFrame, category_codes: DataFrame,
                       category_alias: DataFrame, key_col: str = "prd_key", alias_first: bool = False) -> DataFrame:
    """raw_code, resolved_code and status (direct, alias, unresolved) for each product key.

    ``alias_first`` decides for a code that is both a category and an alias.
    """
    ids = category_codes.select(F.col("id").alias("_id"))
    aliases = category_alias.join(ids, category_alias["canonical_code"] == ids["_id"], "inner").select(
        F.col("code").alias("_alias"), F.col("canonical_code").alias("_canonical")
    )
    k = keys.withColumn("raw_code", X.category_code(key_col))
    k = lookup_join(k, ids, F.col("raw_code") == F.col("_id"), "left")
    k = lookup_join(k, aliases, F.col("raw_code") == F.col("_alias"), "left")
    via_alias = F.col("_canonical").isNotNull()
    direct = F.col("_id").isNotNull() & ~(via_alias & F.lit(alias_first))
    return k.select(
        *keys.columns,
        "raw_code",
        F.when(direct, F.col("raw_code")).when(via_alias, F.col("_canonical")).alias("resolved_code"),
        F.when(direct, F.lit("direct")).when(via_alias, F.lit("alias")).otherwise(F.lit("unresolved")).alias("status"),
    )


def latest_versions(valid_versions: DataFrame) -> DataFrame:
    """Latest version per product key: greatest start date, ties to the higher prd_id."""
    return latest_per_key(valid_versions, ["prd_key"], ["prd_start_dt", "prd_id"],
                          ["prd_nm", "prd_line"], count_as="versions")


def product_attributes(valid_versions: DataFrame, dim_category: DataFrame,
                       category_codes: DataFrame, category_alias: DataFrame) -> DataFrame:
    """Product attributes of the latest version of each key whose category resolves."""
    latest = latest_versions(valid_versions)
    resolved = resolve_categories(latest, category_codes, category_alias, alias_first=True).filter(
        F.col("resolved_code").isNotNull()
    )
    cat_map = dim_category.select(F.col("category_code").alias("resolved_code"), "category_id")
    joined = lookup_join(resolved, cat_map, "resolved_code", "inner")
    return joined.select(
        F.col("prd_key").alias("product_key"),
        F.trim("prd_nm").alias("product_name"),
        X.clean_text("prd_line").alias("product_line"),
        "category_id",
    )


def build_dim_product(product_versions: DataFrame, dim_category: DataFrame,
                      category_codes: DataFrame, category_alias: DataFrame) -> DataFrame:
    valid = product_feed_ingest(product_versions).filter("valid")
    attrs = stored(product_attributes(valid, dim_category, category_codes, category_alias), "products")
    return assign_keys(attrs, ["product_key"], "product_id").select(
        "product_id", "product_key", "product_name", "product_line", "category_id"
    )
