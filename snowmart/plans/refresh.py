"""Loading newly arrived feed rows into a stored mart, without building it again.

A load works out what the new rows can change and touches nothing else:

* new CRM records overwrite or add the customers they name;
* new product versions overwrite or add their products, close the cost periods
  that they end, and correct the cost of sale lines already stored if a version
  arrives after lines that it covers;
* new sale lines are checked and appended, together with quarantined lines
  whose customer or product has become known.

Members keep their surrogate keys, new ones are numbered above them. A table is
a sum of parts: hash buckets of members, order years of facts. A load writes
whole new parts, or more rows for a part, to a run folder of its own. One ledger
row for each replaced part and one for the load itself, written last and
together, make them visible. A stopped load therefore leaves the mart as it was,
and running it again completes it; a finished load is never applied twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart import model
from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.operators.keys import assign_keys
from snowmart.plans import dimensions as dims
from snowmart.plans import facts
from snowmart.plans.mart import (
    CATEGORY_KEY_MAP, COST_LOOKUP, CUSTOMER_LOOKUP, PRICE_PERIODS, SALES_QUARANTINE, Mart, build_mart, for_lookups, open_mart, order_days, together,
)
from snowmart.plans.scd import CUSTOMER_ATTRS, PRODUCT_ATTRS, scd1_upsert
from snowmart.session import new_run_id, stored
from snowmart.sources.feeds import FEED_SCHEMAS, Feeds, feed_files, read_feeds
from snowmart.sources.tables import content_digest, done_items, record_done

BUCKETS = 64
#: Feeds whose new rows can be loaded. A change in another feed calls for a full refresh.
LOADABLE = ("product_versions", "crm_customers", "crm_sales")


def _bucket(key: str) -> str:
    return f"CAST(pmod(xxhash64({key}), {BUCKETS}) AS int)"


#: The part of its table that a row belongs to, as an expression over its columns.
PARTS: dict[str, str] = {
    "dim_customer": _bucket("customer_key"),
    CUSTOMER_LOOKUP: _bucket("customer_key"),
    "dim_product": _bucket("product_key"),
    PRICE_PERIODS: _bucket("product_key"),
    "fact_product_price": _bucket("product_id"),
    COST_LOOKUP: "0",
    "dim_time": "0",
    "fact_sales": "order_date_id DIV 10000",
    SALES_QUARANTINE: "year(sls_order_dt)",
}


def part_of(name: str) -> Column:
    return F.expr(PARTS[name]).cast("int")


def _ledger(mart: Mart) -> str:
    return f"{mart.path}/_loads"


def with_loads(mart: Mart) -> Mart:
    """``mart`` as its finished loads have left it: rows of replaced parts come from the last run that wrote them.

    What comes to the driver is one row for each load since the full build and one for each part.
    """
    done = done_items(mart.spark, _ledger(mart)).groupBy("item").agg(F.max("run_id").alias("run")).collect()
    if not done:
        return mart
    last = {r["item"]: r["run"] for r in done}
    runs = sorted({run for item, run in last.items() if item.startswith("load:")})
    now = Mart(mart.spark, mart.path, dict(mart.tables))
    for name in PARTS:
        part = part_of(name)
        replaced = {int(item.split(":")[1]): run for item, run in last.items() if item.startswith(f"{name}:")}
        base = mart[name]
        added = mart.spark.read.schema(base.schema.add("run", "string")).parquet(f"{mart.path}/loads/{name}").filter(
            F.col("run").isin(runs))
        if replaced:
            base = base.filter(~F.coalesce(part.isin(list(replaced)), F.lit(False)))
            since = F.create_map(*[F.lit(x) for pair in replaced.items() for x in pair])
            added = added.filter(F.col("run") >= F.coalesce(since[part], F.lit("")))
        now.tables[name] = base.unionByName(added.drop("run"))
    return now


def open_current(spark: SparkSession, location: str, run_id: str | None = None) -> Mart:
    """The newest full build under ``location`` (or build ``run_id``) with everything loaded since."""
    return with_loads(open_mart(spark, location, run_id))


@dataclass
class _Load:
    """What one load has written so far."""

    mart: Mart
    run_id: str
    items: list[str]

    def write(self, name: str, rows: DataFrame, replaces: list[int] = ()) -> DataFrame:
        """Write ``rows`` of a table; all earlier rows of the parts in ``replaces`` are void once the load is recorded."""
        path, schema = f"{self.mart.path}/loads/{name}/run={self.run_id}", self.mart[name].schema
        rows.select([F.col(f.name).cast(f.dataType) for f in schema]).write.mode("errorifexists").parquet(path)
        self.items += [f"{name}:{part}" for part in replaces]
        return self.mart.spark.read.schema(schema).parquet(path)


def _parts_of(rows: DataFrame, name: str) -> list[int]:
    """The parts that ``rows`` fall in: at most as many as buckets or years."""
    return sorted(r[0] for r in rows.select(part_of(name)).distinct().collect())


def _load_customers(load: _Load, feeds: Feeds, keys: DataFrame) -> None:
    mart = load.mart
    touched = _parts_of(keys, "dim_customer")
    records = feeds.crm_customers.join(keys, F.col("cst_key") == F.col("customer_key"), "left_semi")
    incoming = stored(dims.customer_attributes(dims.crm_winners(records), feeds.erp_customers), "new_customers")
    kept = mart.dim_customer.filter(part_of("dim_customer").isin(touched))
    top = mart.dim_customer.agg(F.max("customer_id")).first()[0] or 0
    members = load.write("dim_customer", scd1_upsert(kept, incoming, "customer_key", "customer_id", CUSTOMER_ATTRS, top), touched)
    places = dims.customer_locations(members.select("customer_key"), feeds.erp_locations, feeds.country_map)
    load.write(CUSTOMER_LOOKUP, facts.customer_lookup_table(members, places, mart.dim_location), touched)


def _load_products(load: _Load, feeds: Feeds, keys: DataFrame) -> DataFrame:
    """Load the products in ``keys``; gives product_id and the first day on which a cost changed (``since``)."""
    mart = load.mart
    touched = _parts_of(keys, "dim_product")
    versions = feeds.product_versions.join(keys, F.col("prd_key") == F.col("product_key"), "left_semi")
    valid = dims.product_feed_ingest(versions).filter("valid")
    incoming = stored(dims.product_attributes(valid, mart[CATEGORY_KEY_MAP], feeds.category_codes, feeds.category_alias),
                      "new_products")
    kept = mart.dim_product.filter(part_of("dim_product").isin(touched))
    top = mart.dim_product.agg(F.max("product_id")).first()[0] or 0
    members = load.write("dim_product", scd1_upsert(kept, incoming, "product_key", "product_id", PRODUCT_ATTRS, top), touched)

    old = mart[PRICE_PERIODS].join(keys, "product_key", "left_semi")
    new = stored(facts.price_periods(valid, members), "new_periods")
    others = mart[PRICE_PERIODS].filter(part_of(PRICE_PERIODS).isin(touched)).join(keys, "product_key", "left_anti")
    load.write(PRICE_PERIODS, others.unionByName(new), touched)

    # Periods keep their key; those with a new start are numbered above all others.
    stored_prices = mart.fact_product_price
    top = stored_prices.agg(F.max("product_price_id")).first()[0] or 0
    rows = new.select("product_id", "product_key", X.date_key("start_date").alias("start_date_id"),
                      X.date_key("end_date").alias("end_date_id"), "cost", "is_current")
    numbered = rows.join(stored_prices.select("product_id", "start_date_id", "product_price_id"), ["product_id", "start_date_id"], "left")
    first_seen = stored(numbered.filter("product_price_id IS NULL").drop("product_price_id"), "first_seen_periods")
    prices = numbered.filter("product_price_id IS NOT NULL").unionByName(
        assign_keys(first_seen, ["product_key", "start_date_id"], "product_price_id", start=top + 1)).drop("product_key")
    years = _parts_of(prices, "fact_product_price")
    untouched = stored_prices.filter(part_of("fact_product_price").isin(years)).join(
        members.join(keys, "product_key", "left_semi").select("product_id"), "product_id", "left_anti")
    load.write("fact_product_price", untouched.unionByName(prices), years)

    # The years that the lookup spans depend on all periods, so it is written anew.
    periods = mart[PRICE_PERIODS].join(keys, "product_key", "left_anti").unionByName(new)
    load.write(COST_LOOKUP, facts.product_cost_lookup(periods), [0])
    start_cost = ["product_id", "start_date", "cost"]
    sides = old.select(*start_cost, F.lit(1).alias("side")).unionByName(new.select(*start_cost, F.lit(-1).alias("side")))
    return stored(sides.groupBy(*start_cost).agg(F.sum("side").alias("side")).filter("side != 0").groupBy("product_id").agg(
        F.min(X.date_key("start_date")).alias("since")), "changed_costs")


def _recosted(mart: Mart, costs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, list[int]]:
    """Stored lines of the years in which some line's cost changed, with their cost looked up again, and these years."""
    first = costs.agg(F.min("since")).first()[0]
    if first is None:
        return mart.fact_sales.limit(0), []
    changed = lookup_join(mart.fact_sales.filter(F.col("order_date_id") >= first), costs, "product_id").filter("order_date_id >= since")
    years = _parts_of(changed, "fact_sales")
    lines = mart.fact_sales.filter(part_of("fact_sales").isin(years)).withColumn("_date", X.key_to_date("order_date_id"))
    by_id = lookup.select(F.col("product_id").alias("product_key"), "_year", "_from", "_to", "_cost")
    costed = facts.attach_cost(lines, by_id, "product_id", "_date")
    return costed.withColumn("unit_cost", F.col("_cost")).select(mart.fact_sales.columns), years


def _load_sales(load: _Load, new_lines: DataFrame, customers: DataFrame, products: DataFrame, costs: DataFrame, now: Mart) -> DataFrame:
    """Check new lines and those that may have become valid; gives the accepted ones."""
    quarantine = load.mart[SALES_QUARANTINE]
    for keys, column, reason in ((customers, "sls_cust_key", "unknown_customer"), (products, "sls_prd_key", "unknown_product")):
        known = keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias(f"_{reason}"))
        quarantine = lookup_join(quarantine, known, column, "left").withColumn(
            f"_{reason}", F.coalesce(f"_{reason}", F.lit(False)) & F.array_contains("reasons", reason))
    quarantine = stored(quarantine.withColumn("_again", F.col("_unknown_customer") | F.col("_unknown_product")), "quarantine")
    again = quarantine.filter("_again")
    opened = _parts_of(again, SALES_QUARANTINE)
    lines = new_lines.select(*facts.SALES_COLUMNS).unionByName(again.select(*facts.SALES_COLUMNS))
    checked = stored(facts.validate_sales(lines, now[CUSTOMER_LOOKUP], now[COST_LOOKUP]), "checked_lines")
    kept = quarantine.filter(part_of(SALES_QUARANTINE).isin(opened) & ~F.col("_again")).select(*facts.SALES_COLUMNS, "reasons")
    load.write(SALES_QUARANTINE, kept.unionByName(facts.quarantine_rows(checked)), opened)
    recosted, years = _recosted(load.mart, costs, now[COST_LOOKUP])
    accepted = facts.fact_rows(checked)
    written = recosted.unionByName(accepted)
    days = order_days(written.select(X.key_to_date("order_date_id")))
    load.write("fact_sales", for_lookups(load.mart, written, days), years)
    return accepted


def load_new_rows(mart: Mart, feeds: Feeds, new: dict[str, DataFrame], name: str) -> Mart:
    """Load ``new`` rows of the feeds in :data:`LOADABLE` into ``mart`` and give it back as it is then.

    ``feeds`` are the whole feeds, the new rows included: a changed member is
    worked out from all its records. ``name`` identifies the load; one that
    has finished is not repeated. Old sale lines are read again only in years
    where a late product version changes their cost.
    """
    base = open_mart(mart.spark, mart.path.rsplit("/builds/", 1)[0], mart.path.rsplit("/", 1)[1])
    if not done_items(mart.spark, _ledger(base)).filter(F.col("item") == f"load:{name}").isEmpty():
        return with_loads(base)
    load = _Load(with_loads(base), new_run_id(), [f"load:{name}"])
    customers = stored(new["crm_customers"].select(F.col("cst_key").alias("customer_key")).distinct(), "changed_customers")
    products = stored(new["product_versions"].select(F.col("prd_key").alias("product_key")).distinct(), "changed_products")
    _, costs = together(lambda: _load_customers(load, feeds, customers), lambda: _load_products(load, feeds, products))
    now = _as_of(load)
    accepted = _load_sales(load, new["crm_sales"], customers, products, costs, now)
    span = tuple(load.mart.dim_time.agg(F.min("full_date"), F.max("full_date")).first())
    wanted = dims.calendar_bounds(now[PRICE_PERIODS], accepted, span)
    calendar = dims.build_dim_time(mart.spark, *wanted)
    load.write("dim_time", *((calendar.limit(0), []) if wanted == span else (calendar, [0])))
    record_done(mart.spark, _ledger(base), load.run_id, *load.items)
    return with_loads(base)


def _as_of(load: _Load) -> Mart:
    """The lookups as they will be once the running load is recorded."""
    now = Mart(load.mart.spark, load.mart.path, dict(load.mart.tables))
    for name in (CUSTOMER_LOOKUP, COST_LOOKUP, PRICE_PERIODS):
        gone = [int(item.split(":")[1]) for item in load.items if item.startswith(f"{name}:")]
        written = now.spark.read.schema(now[name].schema).parquet(f"{now.path}/loads/{name}/run={load.run_id}")
        now.tables[name] = written if name == COST_LOOKUP else now[name].filter(~part_of(name).isin(gone)).unionByName(written)
    return now


def files_state(files: DataFrame) -> str:
    """A digest of listed files; any added, removed or rewritten file changes it."""
    row = files.agg(*content_digest(files)).first()
    return f"{row['rows']}-{row['hash']}"


def mart_of_folder(spark: SparkSession, folder: str, location: str, refresh: bool = False) -> Mart:
    """The mart under ``location`` brought up to the feed files that ``folder`` holds now.

    Files added to the feeds in :data:`LOADABLE` since the last call are loaded
    into the stored mart. Any other change, or ``refresh``, leads to a full build.
    Builds are never changed or removed here; a folder under ``location``/builds
    that the newest row of ``location``/_sources doesn't name can be deleted.
    """
    files, feeds, ledger = feed_files(spark, folder), read_feeds(spark, folder), f"{location}/_sources"
    state = files_state(files)
    newest = done_items(spark, ledger).agg(F.max_by(F.struct("run_id", "item"), "run_id")).first()[0]
    build, known_state = newest["item"].split("/") if newest else (None, None)
    if build and not refresh:
        mart = open_current(spark, location, build)
        if state == known_state:
            return mart
        known = spark.read.schema(files.schema).parquet(f"{location}/_files/{newest['run_id']}")
        added = stored(files.exceptAll(known), "added_files")
        if known.exceptAll(files).isEmpty() and added.filter(~F.col("feed").isin(*LOADABLE)).isEmpty():
            new = {name: [r["path"] for r in added.filter(F.col("feed") == name).select("path").collect()] for name in LOADABLE}
            rows = {name: spark.read.schema(FEED_SCHEMAS[name]).parquet(*paths) if paths else getattr(feeds, name).limit(0)
                    for name, paths in new.items()}
            mart = load_new_rows(mart, feeds, rows, state)
            _record_files(spark, location, files, f"{build}/{state}")
            return mart
    mart = build_mart(spark, feeds, location)
    _record_files(spark, location, files, f"{mart.path.rsplit('/', 1)[1]}/{state}")
    return mart


def _record_files(spark: SparkSession, location: str, files: DataFrame, item: str) -> None:
    run_id = new_run_id()
    files.write.mode("errorifexists").parquet(f"{location}/_files/{run_id}")
    record_done(spark, f"{location}/_sources", run_id, item)


def _changed(before: DataFrame, after: DataFrame, keys: list[str], values: list[str]) -> int:
    """Rows in both tables, matched by ``keys``, in which one of ``values`` differs."""
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*values).alias(name))

    return packed(before, "_old").join(packed(after, "_new"), keys).filter(~F.col("_old").eqNullSafe(F.col("_new"))).count()


def _priced(mart: Mart) -> DataFrame:
    return mart.fact_product_price.join(mart.dim_product.select("product_id", "product_key"), "product_id")


def load_summary(before: Mart, after: Mart) -> DataFrame:
    """Rows before and after a load, and rows whose values it changed, for each table that loads can change."""
    changed = {
        "dim_customer": _changed(before.dim_customer, after.dim_customer, ["customer_key"], CUSTOMER_ATTRS),
        "dim_product": _changed(before.dim_product, after.dim_product, ["product_key"], ["product_name", "product_line"]),
        model.FACT_PRODUCT_PRICE.name: _changed(_priced(before), _priced(after), ["product_key", "start_date_id"],
                                                ["end_date_id", "cost", "is_current"]),
        model.FACT_SALES.name: None,
        SALES_QUARANTINE: None,
    }
    rows = [(name, before[name].count(), after[name].count(), n) for name, n in changed.items()]
    return before.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")
