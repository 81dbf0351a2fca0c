"""Incremental loading of the sales fact in batches by month of arrival (loaded_at).

A run takes the pending months (those the ledger does not list), earliest first.
It validates their lines against the current dimensions and cost lookup, and
writes the accepted lines into a fresh run folder partitioned by load month
(rejected lines go to a quarantine folder of the same run). Only then does it
append one ledger row per month. All pending months share one run, since each
run reads the feed and may shuffle every customer for its lookups. Readers take
each listed month from the run that recorded it, so:

* repeating a finished month appends nothing (it is no longer pending);
* a run stopped before its ledger rows leaves an unreferenced folder, and the
  rerun writes those months again into a new folder - no month is read
  partially or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.plans import facts
from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP, Mart
from snowmart.session import new_run_id
from snowmart.sources.tables import done_items, record_done


def load_month(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def append_months(spark: SparkSession, crm_sales: DataFrame, mart: Mart, location: str,
                  max_months: int | None = None) -> list[str]:
    """Append the pending months (at most ``max_months`` of them) in one run; returns the months appended."""
    done = {r["item"] for r in done_items(spark, f"{location}/_months").select("item").collect()}
    months = [r["m"] for r in crm_sales.select(load_month("loaded_at").alias("m")).distinct().orderBy("m").collect()]
    pending = [m for m in months if m not in done][:max_months]
    if pending:
        _append_run(spark, crm_sales, mart, location, pending)
    return pending


def _append_run(spark: SparkSession, crm_sales: DataFrame, mart: Mart, location: str, months: list[str]) -> None:
    batch = crm_sales.filter(load_month("loaded_at").isin(months))

    def validated(lines: DataFrame) -> DataFrame:
        return facts.validate_sales(lines, mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP], mart.count(CUSTOMER_LOOKUP), mart.count(COST_LOOKUP))

    doubtful = facts.doubtful_lines(batch, mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP], mart.count(CUSTOMER_LOOKUP))
    rows = facts.fact_rows(validated(batch), extra=["loaded_at"]).withColumn("load_month", load_month("loaded_at"))
    rejected = facts.quarantine_rows(validated(doubtful)).withColumn("load_month", load_month("loaded_at"))
    run_id = new_run_id()
    rows.write.mode("errorifexists").partitionBy("load_month").parquet(f"{location}/runs/{run_id}")
    rejected.write.mode("errorifexists").partitionBy("load_month").parquet(f"{location}/quarantine/{run_id}")
    record_done(spark, f"{location}/_months", run_id, *months)


FACT_COLUMNS = ["order_id", "customer_id", "product_id", "order_date_id", "ship_date_id", "due_date_id",
                "location_id", "quantity", "sales_amount", "unit_price", "unit_cost", "days_to_ship",
                "days_to_due", "loaded_at"]


def appended_fact(spark: SparkSession, location: str) -> DataFrame:
    """The fact as appended so far: each listed month read from the run that recorded it.

    A month whose lines were all rejected has no folder; reading each run
    with its schema and selecting the months it recorded handles that.
    """
    listed = done_items(spark, f"{location}/_months").groupBy("item").agg(F.max("run_id").alias("run"))
    by_run: dict[str, list[str]] = {}
    for r in listed.collect():
        by_run.setdefault(r["run"], []).append(r["item"])
    schema = ", ".join(f"{c} {t}" for c, t in _FACT_TYPES) + ", load_month string"
    parts = [spark.read.schema(schema).parquet(f"{location}/runs/{run}").filter(F.col("load_month").isin(months))
             for run, months in sorted(by_run.items())]
    if not parts:
        return spark.createDataFrame([], schema).select(*FACT_COLUMNS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FACT_COLUMNS)


_FACT_TYPES = [("order_id", "string"), ("customer_id", "int"), ("product_id", "int"), ("order_date_id", "int"),
               ("ship_date_id", "int"), ("due_date_id", "int"), ("location_id", "int"), ("quantity", "int"),
               ("sales_amount", "decimal(18,2)"), ("unit_price", "decimal(18,2)"), ("unit_cost", "decimal(18,2)"),
               ("days_to_ship", "int"), ("days_to_due", "int"), ("loaded_at", "timestamp_ntz")]
