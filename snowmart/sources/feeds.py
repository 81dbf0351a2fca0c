"""Raw CRM and ERP feeds of the mart, read with declared schemas.

Each feed is one table ``<folder>/<name>.parquet``. Reading with a declared
schema keeps the jobs independent of schema inference and fails fast on a
feed whose layout changed.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "product_versions": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", S), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D),
    ),
    "category_codes": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
    "category_alias": _schema(("code", S), ("canonical_code", S)),
    "country_map": _schema(("spelling", S), ("country", S), ("region", S)),
    "crm_customers": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), ("batch_id", I),
    ),
    "erp_customers": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_locations": _schema(("cid", S), ("cntry", S)),
    "crm_sales": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_key", S), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_quantity", I), ("sls_sales", MONEY),
        ("sls_price", MONEY), ("loaded_at", T.TimestampNTZType()),
    ),
}


#: Feeds outside the mart build.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "erp_location_extracts": _schema(("loc_id", L), ("cid", S), ("cntry", S), ("extract_date", D)),
}


@dataclass(frozen=True)
class Feeds:
    """The eight inputs of a mart build."""

    product_versions: DataFrame
    category_codes: DataFrame
    category_alias: DataFrame
    country_map: DataFrame
    crm_customers: DataFrame
    erp_customers: DataFrame
    erp_locations: DataFrame
    crm_sales: DataFrame

    def replace(self, **changes) -> "Feeds":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Feeds(**values)


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed, with its declared schema."""
    return spark.read.schema((FEED_SCHEMAS | OTHER_SCHEMAS)[name]).parquet(feed_path(folder, name))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the mart's feeds: feed, path, length, modified. Files are listed, not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([feed_path(folder, name) for name in FEED_SCHEMAS]))
    return files.select(F.regexp_extract("path", r"/(\w+)\.parquet(/|$)", 1).alias("feed"), "path", "length",
                        F.col("modificationTime").alias("modified"))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """All eight feeds of a folder."""
    return Feeds(**{name: read_feed(spark, folder, name) for name in FEED_SCHEMAS})
