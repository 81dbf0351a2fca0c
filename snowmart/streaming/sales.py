"""Structured Streaming jobs over the sales feed.

The feed is read as a file stream with its declared schema, in any arrival
order. Every job keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch:

* ingest: each micro-batch is validated against the stored dimensions and cost
  lookup; accepted lines go to the fact and rejected ones to the quarantine,
  both under the batch id. A batch replayed after a failure gets a new attempt
  folder, and only the attempt recorded in the ledger is read, so every line
  lands exactly once;
* daily revenue: each micro-batch is reduced to one row per (order date,
  order) and written in the same way. Whether a line counts depends only on
  its own dates, so the totals do not depend on arrival order;
* late arrivals: a stateless filter into a file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snowmart.plans import facts
from snowmart.plans.feed_checks import late_arrivals, late_cutoff
from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP, SALES_QUARANTINE, Mart
from snowmart.session import new_run_id
from snowmart.sources.feeds import FEED_SCHEMAS, feed_path
from snowmart.sources.tables import done_items, record_done


def read_sales_stream(spark: SparkSession, feeds_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed as a stream: its folder when it is one, else the single file by name."""
    path = feed_path(feeds_dir, "crm_sales")
    reader = spark.readStream.schema(FEED_SCHEMAS["crm_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(FEED_SCHEMAS["crm_sales"]).parquet(path).inputFiles()
    if any("/crm_sales.parquet/" in f for f in files):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "crm_sales.parquet").parquet(feeds_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _attempts(spark: SparkSession, ledger: str, folder: str) -> list[str]:
    """The folder of the recorded attempt of every finished micro-batch."""
    recorded = done_items(spark, ledger).groupBy("item").agg(F.max("run_id").alias("attempt"))
    return [f"{folder}/batch={r['item']}/attempt={r['attempt']}" for r in recorded.collect()]


def ingest_sales(spark: SparkSession, stream: DataFrame, mart: Mart, location: str) -> tuple[DataFrame, DataFrame]:
    """Stream sale lines into a fact and a quarantine under ``location``, and read both back.

    Rerunning with the same ``location`` resumes from its checkpoint. Where the
    lookups shuffle, only lines in doubt go through them again for the quarantine.
    """
    ledger = f"{location}/_ingested"
    customers, costs = mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP]
    sizes = mart.count(CUSTOMER_LOOKUP), mart.count(COST_LOOKUP)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_run_id()
        doubtful = facts.doubtful_lines(batch, customers, costs, sizes[0])
        for name, rows in (("fact_sales", facts.fact_rows(facts.validate_sales(batch, customers, costs, *sizes))),
                           ("sales_quarantine", facts.quarantine_rows(facts.validate_sales(doubtful, customers, costs, *sizes)))):
            rows.write.mode("errorifexists").parquet(f"{location}/{name}/batch={batch_id}/attempt={attempt}")
        record_done(spark, ledger, attempt, str(batch_id))

    _run(stream.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{location}/_checkpoints/ingest")
         .trigger(availableNow=True).start())

    def read(name: str, like: DataFrame) -> DataFrame:
        paths = _attempts(spark, ledger, f"{location}/{name}")
        return spark.read.schema(like.schema).parquet(*paths) if paths else spark.createDataFrame([], like.schema)

    return read("fact_sales", mart.fact_sales), read("sales_quarantine", mart[SALES_QUARANTINE])


def late_arrivals_stream(spark: SparkSession, stream: DataFrame, location: str) -> DataFrame:
    """Stream the late lines into ``location``/late_arrivals and read the result back."""
    _run(_file_sink(late_arrivals(stream), f"{location}/late_arrivals", f"{location}/_checkpoints/late"))
    return spark.read.parquet(f"{location}/late_arrivals")


PARTIAL_SCHEMA = ("order_date date, order_id string, lines bigint, revenue decimal(28,2), units bigint, "
                  "dropped bigint")


def lines_to_total(lines: DataFrame, mart: Mart) -> DataFrame:
    """Accepted lines with the columns that daily totals need.

    A micro-batch is handed over with all its columns, so others would go through the lookups for nothing.
    """
    return facts.validate_sales(lines, mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP]).filter(F.col("_ok")).select(
        "sls_ord_num", "sls_order_dt", "sls_quantity", "sls_sales", "loaded_at")


def daily_revenue_stream(spark: SparkSession, stream: DataFrame, mart: Mart, location: str) -> DataFrame:
    """Daily totals by order date of accepted lines arriving within thirty days; later lines dropped."""
    validated = lines_to_total(stream, mart)
    ledger = f"{location}/_batches"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = F.col("loaded_at") < late_cutoff("sls_order_dt")
        partial = batch.groupBy(F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_id")).agg(
            F.count_if(counted).alias("lines"),
            F.sum(F.when(counted, F.col("sls_sales"))).cast("decimal(28,2)").alias("revenue"),
            F.sum(F.when(counted, F.col("sls_quantity"))).cast("long").alias("units"),
            F.count_if(~counted).alias("dropped"),
        )
        attempt = new_run_id()
        partial.write.mode("errorifexists").parquet(f"{location}/partials/batch={batch_id}/attempt={attempt}")
        record_done(spark, ledger, attempt, str(batch_id))

    query = (validated.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{location}/_checkpoints/daily")
             .trigger(availableNow=True).start())
    _run(query)
    # The daily table is rewritten from the recorded partials as a new snapshot.
    out = f"{location}/daily_revenue/{new_run_id()}"
    daily_totals(spark, location).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Daily table from the recorded attempt of every finished micro-batch."""
    paths = _attempts(spark, f"{location}/_batches", f"{location}/partials")
    if not paths:
        return spark.createDataFrame([], "order_date date, lines bigint, orders bigint, revenue decimal(28,2), "
                                         "units bigint, dropped_late bigint")
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(*paths)
    per_order = partials.groupBy("order_date", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("dropped").alias("dropped"))
    days = per_order.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count_if(F.col("lines") > 0).alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.sum("dropped").cast("long").alias("dropped_late"),
    )
    return days.filter(F.col("lines") > 0)
