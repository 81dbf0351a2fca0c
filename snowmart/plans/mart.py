"""Full refresh of the mart: calendar, four dimensions, price history and sales fact.

Tables are written in dependency order, each read back before the next load
uses it, so every stored foreign key resolves against a stored parent and each
later stage starts from short lineage. A build goes to a new snapshot folder;
the ledger row that makes it current is appended only after the last table is
written, so a stopped build is never visible and a rerun starts clean.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snowmart import model
from snowmart.functions import expressions as X
from snowmart.operators.layout import along_curve
from snowmart.plans import dimensions as dims
from snowmart.plans import facts
from snowmart.session import new_run_id
from snowmart.sources.feeds import Feeds
from snowmart.sources.tables import content_digest, latest_run, read_table, record_done, write_table

# Side tables a build keeps next to the seven mart tables.
CATEGORY_KEY_MAP = "category_key_map"
CUSTOMER_LOOKUP = "customer_lookup"
PRICE_PERIODS = "price_periods"
COST_LOOKUP = "product_cost_lookup"
SALES_QUARANTINE = "sales_quarantine"


@dataclass
class Mart:
    """One finished build: its folder, its tables (read from storage) and counted row totals."""

    spark: SparkSession
    path: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    compare: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    @property
    def mart_tables(self) -> dict[str, DataFrame]:
        return {name: self.tables[name] for name in model.TABLES}

    def count(self, name: str) -> int:
        """Row count of a stored table, counted once (Parquet answers it from file footers)."""
        if name not in self.rows:
            self.rows[name] = self.tables[name].count()
        return self.rows[name]


def _store(mart: Mart, name: str, df: DataFrame, spec: model.TableSpec | None = None) -> DataFrame:
    """Write a table and read it back; with ``mart.compare``, its values must equal those written."""
    path = f"{mart.path}/{name}"
    if mart.compare:
        df, written = model.conform(df, spec) if spec else df, Observation()
        df = df.observe(written, *content_digest(df))  # gathered while the rows are written
    write_table(df, path, spec)
    back = read_table(mart.spark, path, spec)
    if mart.compare and written.get != back.agg(*content_digest(back)).first().asDict():
        raise ValueError(f"{name} reads back with other values than were written")
    mart.tables[name] = back
    return back


def together(*steps):
    """Run independent load steps as concurrent Spark jobs; return their results in order.

    Jobs submitted from separate driver threads share the cluster, so small
    dimension loads overlap instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def order_days(dates: DataFrame) -> tuple[int, int]:
    """The days since 1970 between which nearly all of the dates lie, so that a few odd ones don't stretch the slices."""
    column = F.unix_date(dates.columns[0])
    low, high = dates.agg(F.percentile_approx(column, [0.005, 0.995], 1000)).first()[0] or (0, 0)
    return low, high


def for_lookups(mart: Mart, sales: DataFrame, days: tuple[int, int]) -> DataFrame:
    """Fact lines in the order in which they are stored: one for lookups by date, customer, product and location.

    Surrogate keys are dense, so their slices hold equally many members. The
    order id splits a position that very many lines share. Ranges are drawn
    after the lookups, which may shuffle the lines.
    """
    keys = {c: (F.col(c), 1, mart.count(dim)) for c, dim in (
        ("customer_id", "dim_customer"), ("product_id", "dim_product"), ("location_id", "dim_location"))}
    # Day counts follow from the dates, so they are worked out again instead of being shuffled.
    laid = along_curve(sales.drop("days_to_ship", "days_to_due"),
                       {"day": (F.unix_date(X.key_to_date("order_date_id")), *days)} | keys, ["order_date_id", "order_id"])
    order, ship, due = (X.key_to_date(c) for c in ("order_date_id", "ship_date_id", "due_date_id"))
    return laid.withColumns({"days_to_ship": X.days_between(order, ship), "days_to_due": X.days_between(order, due)}).select(*sales.columns)


def build_mart(spark: SparkSession, feeds: Feeds, location: str,
               calendar: tuple[date, date] | None = None, compare: bool = False) -> Mart:
    """Rebuild every mart table from the feeds into a new snapshot under ``location``.

    Steps without a dependency between them run together; every table is
    stored and read back before a later step uses it. With ``compare``, the
    values read back are checked against those written.
    """
    run_id = new_run_id()
    mart = Mart(spark, f"{location}/builds/{run_id}", compare=compare)

    def category():
        cat_map = _store(mart, CATEGORY_KEY_MAP, dims.build_dim_category(feeds.category_codes))
        _store(mart, "dim_category", cat_map, model.DIM_CATEGORY)
        return cat_map

    # Dimensions first: category, customer and location are independent.
    cat_map, dim_customer, dim_location = together(
        category,
        lambda: _store(mart, "dim_customer", dims.build_dim_customer(feeds.crm_customers, feeds.erp_customers),
                       model.DIM_CUSTOMER),
        lambda: _store(mart, "dim_location", dims.build_dim_location(feeds.erp_locations, feeds.country_map),
                       model.DIM_LOCATION),
    )
    cust_loc = dims.customer_locations(dim_customer.select("customer_key"), feeds.erp_locations,
                                       feeds.country_map)
    customers, dim_product = together(
        lambda: _store(mart, CUSTOMER_LOOKUP, facts.customer_lookup_table(dim_customer, cust_loc, dim_location)),
        lambda: _store(mart, "dim_product",
                       dims.build_dim_product(feeds.product_versions, cat_map, feeds.category_codes,
                                              feeds.category_alias),
                       model.DIM_PRODUCT),
    )

    # Facts: the price history, then the sales fact and its quarantine.
    valid_versions = dims.product_feed_ingest(feeds.product_versions).filter("valid")
    periods = _store(mart, PRICE_PERIODS, facts.price_periods(valid_versions, dim_product))
    _, lookup = together(
        lambda: _store(mart, "fact_product_price", facts.build_fact_product_price(periods),
                       model.FACT_PRODUCT_PRICE),
        lambda: _store(mart, COST_LOOKUP, facts.product_cost_lookup(periods)),
    )

    def validated(lines: DataFrame) -> DataFrame:
        return facts.validate_sales(lines, customers, lookup, mart.count(CUSTOMER_LOOKUP), mart.count(COST_LOOKUP))

    days = order_days(feeds.crm_sales.select("sls_order_dt"))
    # Two scans of the feed, one per output, rather than caching every
    # validated line: a second columnar read with broadcast lookups costs less
    # than writing and re-reading the whole fact from executor storage. Where
    # the lookups shuffle, only lines in doubt go through them again.
    together(
        lambda: _store(mart, "fact_sales", for_lookups(mart, facts.fact_rows(validated(feeds.crm_sales)), days), model.FACT_SALES),
        lambda: _store(mart, SALES_QUARANTINE, facts.quarantine_rows(validated(facts.doubtful_lines(
            feeds.crm_sales, customers, lookup, mart.count(CUSTOMER_LOOKUP))))),
    )

    # The calendar covers the dates that the stored facts hold.
    lo, hi = calendar or dims.calendar_bounds(periods, mart.fact_sales)
    _store(mart, "dim_time", dims.build_dim_time(spark, lo, hi), model.DIM_TIME)

    record_done(spark, f"{location}/_builds", run_id, mart.path)
    return mart


def open_mart(spark: SparkSession, location: str, run_id: str | None = None) -> Mart:
    """A finished build under ``location``, the newest unless ``run_id`` names another."""
    run_id = run_id or latest_run(spark, f"{location}/_builds")
    if run_id is None:
        raise FileNotFoundError(f"no finished mart build under {location}")
    mart = Mart(spark, f"{location}/builds/{run_id}")
    for name, spec in model.TABLES.items():
        mart.tables[name] = read_table(spark, f"{mart.path}/{name}", spec)
    for name in (CATEGORY_KEY_MAP, CUSTOMER_LOOKUP, PRICE_PERIODS, COST_LOOKUP, SALES_QUARANTINE):
        mart.tables[name] = read_table(spark, f"{mart.path}/{name}")
    return mart
