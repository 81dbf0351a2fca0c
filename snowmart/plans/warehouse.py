"""Storage jobs: full refresh, write-and-read-back round trip, and the lookup layout of the fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart import model
from snowmart.plans import facts
from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP, Mart, build_mart
from snowmart.sources.feeds import Feeds
from snowmart.sources.tables import append_by_name, content_digest, read_table


def mart_summary(spark: SparkSession, mart: Mart) -> DataFrame:
    """One row per mart table: name, kind and row count of the build."""
    rows = [(name, spec.kind, mart.count(name)) for name, spec in model.TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, kind string, row_count bigint")


ROUNDTRIP_SPLIT = datetime(2024, 1, 1)


def warehouse_roundtrip(spark: SparkSession, feeds: Feeds, location: str,
                        split: datetime = ROUNDTRIP_SPLIT) -> DataFrame:
    """Build from lines loaded before ``split``, read back, then append the later lines by name.

    Returns table_name, declared column_count and row_count after the append.
    Raises if a table reads back with other names, types or values than written.
    """
    # A text literal cast to a zone-free timestamp, so the session time zone plays no part.
    boundary = F.lit(split.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    early = feeds.crm_sales.filter(F.col("loaded_at") < boundary)
    late = feeds.crm_sales.filter(F.col("loaded_at") >= boundary)
    mart = build_mart(spark, feeds.replace(crm_sales=early), location, compare=True)

    for name, spec in model.TABLES.items():
        back = spark.read.parquet(f"{mart.path}/{name}")
        got = [(f.name, f.dataType) for f in back.schema.fields]
        want = [(c.name, c.dtype) for c in spec.columns]
        if got != want:
            raise AssertionError(f"{name} reads back as {got}, declared {want}")

    validated = facts.validate_sales(late, mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP],
                                     mart.count(CUSTOMER_LOOKUP), mart.count(COST_LOOKUP))
    append_by_name(facts.fact_rows(validated), f"{mart.path}/fact_sales", model.FACT_SALES)

    rows = []
    for name, spec in model.TABLES.items():
        n = read_table(spark, f"{mart.path}/{name}", spec).count()
        rows.append((name, len(spec.columns), n))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def write_fact_by_year(fact_sales: DataFrame, path: str, partitions: int) -> None:
    """Write the fact partitioned by order year, each file ordered by order date.

    A range exchange on (order_date_id, order_id) gives ``partitions``
    balanced tasks, each holding a contiguous date range, so every task writes
    into one or two year folders and its row groups carry tight min/max
    statistics on the date; order_id as second key splits a very busy day.
    A Parquet bloom filter on order_id serves order-number lookups.
    """
    laid_out = (
        fact_sales.withColumn("order_year", (F.col("order_date_id") / 10000).cast("int"))
        .repartitionByRange(partitions, "order_date_id", "order_id")
        .sortWithinPartitions("order_year", "order_date_id", "customer_id")
    )
    (laid_out.write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#order_id", "true")
     .partitionBy("order_year")
     .parquet(path))


def read_fact_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def partitioned_write_summary(spark: SparkSession, fact_sales: DataFrame, path: str,
                              partitions: int) -> DataFrame:
    """Write the year-partitioned layout, read it back, and count lines per order year."""
    write_fact_by_year(fact_sales, path, partitions)
    back = read_fact_by_year(spark, path)
    return back.groupBy("order_year").agg(F.count(F.lit(1)).alias("row_count"))


def price_history_write_summary(spark: SparkSession, prices: DataFrame, path: str) -> DataFrame:
    """Store the cost history with current rows apart, and count rows and products of each part.

    A product's periods lie together in start order, so one product's history
    is read from few row groups. Raises if the table reads back with other values.
    """
    laid_out = prices.repartitionByRange("product_id").sortWithinPartitions("is_current", "product_id", "start_date_id")
    laid_out.write.mode("errorifexists").partitionBy("is_current").parquet(path)
    back = spark.read.schema(prices.schema).parquet(path).select(*prices.columns)
    if back.agg(*content_digest(back)).first() != prices.agg(*content_digest(prices)).first():
        raise ValueError("the cost history reads back with other values than were written")
    return back.groupBy("is_current").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("product_id").alias("products"))
