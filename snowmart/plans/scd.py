"""Type 1 (overwrite-in-place) maintenance of the customer and product dimensions.

An upsert is a full outer join of the current snapshot with the incoming
members on the business key: a member present in the batch takes the batch's
attributes, NULLs included; a member absent from it keeps its row. Existing
members keep their surrogate key; new members are numbered above the previous
maximum, consecutively and in business-key order, with the distributed
numbering of :mod:`snowmart.operators.keys`.

Parquet has no MERGE and Spark will not overwrite a table it is reading, so
each result is written as a new snapshot, and an append-only ledger records
which batch produced which snapshot. A run resumes at the first batch the
ledger does not list; a batch already listed is never applied twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowmart.operators.keys import assign_keys
from snowmart.plans import dimensions as dims
from snowmart.session import new_run_id
from snowmart.sources.tables import done_items, record_done

CUSTOMER_ATTRS = ["first_name", "last_name", "gender", "marital_status", "birth_date"]
PRODUCT_ATTRS = ["product_name", "product_line", "category_id"]


def scd1_upsert(current: DataFrame, incoming: DataFrame, key: str, id_col: str,
                attrs: list[str], top: int | None = None) -> DataFrame:
    """Overwrite the attributes of members in ``incoming``; add the new ones with ids above ``top``.

    ``top`` is the highest id given so far, by default that of ``current``.
    """
    old = current.select(key, id_col, *[F.col(a).alias(f"_old_{a}") for a in attrs])
    new = incoming.select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs]).withColumn("_in", F.lit(True))
    j = old.join(new, key, "full_outer")
    chosen = [F.when(F.col("_in"), F.col(f"_new_{a}")).otherwise(F.col(f"_old_{a}")).alias(a) for a in attrs]
    merged = j.select(key, id_col, *chosen)
    kept = merged.filter(F.col(id_col).isNotNull())
    if top is None:
        top = current.agg(F.max(id_col).alias("m")).first()["m"] or 0
    added = assign_keys(merged.filter(F.col(id_col).isNull()).drop(id_col), [key], id_col, start=top + 1)
    return kept.unionByName(added.select(key, id_col, *attrs))


# ---------------------------------------------------------------- customers

def _customer_dim(crm_rows: DataFrame, erp_customers: DataFrame) -> DataFrame:
    return dims.customer_attributes(dims.crm_winners(crm_rows), erp_customers)


def apply_customer_batches(spark: SparkSession, crm_customers: DataFrame, erp_customers: DataFrame,
                           location: str, max_batches: int | None = None) -> DataFrame:
    """Apply the CRM extract batches in order to the customer dimension kept under ``location``.

    The first batch builds the dimension; each later one is upserted. Stops
    after ``max_batches`` batches in this run (None: all pending), so a
    caller can resume later. Returns the newest snapshot.
    """
    ledger = f"{location}/_applied"
    applied = {int(r["item"]): r["run_id"] for r in done_items(spark, ledger).collect()}
    batches = [r["batch_id"] for r in crm_customers.select("batch_id").distinct().orderBy("batch_id").collect()]
    pending = [b for b in batches if b not in applied]
    if max_batches is not None:
        pending = pending[:max_batches]

    def snapshot(run_id: str) -> DataFrame:
        return spark.read.parquet(f"{location}/snapshots/{run_id}")

    current = snapshot(max(applied.values())) if applied else None
    for b in pending:
        incoming = _customer_dim(crm_customers.filter(F.col("batch_id") == b), erp_customers)
        if current is None:
            result = assign_keys(incoming, ["customer_key"], "customer_id")
        else:
            result = scd1_upsert(current, incoming, "customer_key", "customer_id", CUSTOMER_ATTRS)
        run_id = new_run_id()
        result.select("customer_id", "customer_key", *CUSTOMER_ATTRS).write.mode("errorifexists").parquet(
            f"{location}/snapshots/{run_id}")
        record_done(spark, ledger, run_id, str(b))
        current = snapshot(run_id)
    if current is None:
        return spark.createDataFrame([], "customer_id int, customer_key string, first_name string, "
                                         "last_name string, gender string, marital_status string, birth_date date")
    return current


def _as_text(c: str):
    col = F.col(c)
    return F.date_format(col, "yyyy-MM-dd") if c == "birth_date" else col.cast("string")


def customer_change_log(crm_customers: DataFrame, erp_customers: DataFrame) -> DataFrame:
    """Which attributes each CRM batch changed, as the overwrite applies them.

    The dimension after batch b holds, for every key, the record of the
    latest batch up to b that contains the key. So a batch changes exactly
    the keys it contains, and each is compared with the same key's record in
    its previous batch. Per key the window spans at most one row per batch.
    """
    per_batch = dims.latest_per_key(crm_customers, ["cst_key", "batch_id"],
                                    ["cst_create_date", "cst_id"], dims.CRM_ATTRS)
    decoded = dims.customer_attributes(per_batch, erp_customers, carry=["batch_id"])
    first_batch = crm_customers.agg(F.min("batch_id").alias("b")).first()["b"]
    w = Window.partitionBy("customer_key").orderBy("batch_id")
    stacked = decoded.select(
        "customer_key", "batch_id",
        F.lag("batch_id").over(w).alias("_prev_batch"),
        *[F.struct(_as_text(a).alias("v"), F.lag(_as_text(a)).over(w).alias("p")).alias(a) for a in CUSTOMER_ATTRS],
    ).filter(F.col("batch_id") != F.lit(first_batch))
    new_rows = stacked.filter(F.col("_prev_batch").isNull()).select(
        "batch_id", "customer_key", F.lit("*new*").alias("attribute"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))
    changed = stacked.filter(F.col("_prev_batch").isNotNull()).select(
        "batch_id", "customer_key",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).p.alias("old_value"),
                                     F.col(a).v.alias("new_value")) for a in CUSTOMER_ATTRS])).alias("_c"),
    ).filter(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value"))).select(
        "batch_id", "customer_key", "_c.attribute", "_c.old_value", "_c.new_value")
    return changed.unionByName(new_rows)


# ---------------------------------------------------------------- products

PRODUCT_CUTOFF = date(2020, 1, 1)


def product_dim_attributes(product_versions: DataFrame, category_map: DataFrame,
                           category_codes: DataFrame, category_alias: DataFrame) -> DataFrame:
    valid = dims.product_feed_ingest(product_versions).filter("valid")
    return dims.product_attributes(valid, category_map, category_codes, category_alias)


def product_upsert(spark: SparkSession, product_versions: DataFrame, category_map: DataFrame,
                   category_codes: DataFrame, category_alias: DataFrame, location: str,
                   cutoff: date = PRODUCT_CUTOFF) -> DataFrame:
    """Build the product dimension from versions before ``cutoff``, then upsert from all versions.

    Both steps are written as snapshots; running the upsert a second time on
    its own result changes nothing.
    """
    before = product_versions.filter(F.col("prd_start_dt") < F.lit(cutoff))
    initial = assign_keys(product_dim_attributes(before, category_map, category_codes, category_alias),
                          ["product_key"], "product_id")
    first_id = new_run_id()
    initial.write.mode("errorifexists").parquet(f"{location}/snapshots/{first_id}")
    current = spark.read.parquet(f"{location}/snapshots/{first_id}")
    incoming = product_dim_attributes(product_versions, category_map, category_codes, category_alias)
    result = scd1_upsert(current, incoming, "product_key", "product_id", PRODUCT_ATTRS)
    run_id = new_run_id()
    result.select("product_id", "product_key", *PRODUCT_ATTRS).write.mode("errorifexists").parquet(
        f"{location}/snapshots/{run_id}")
    return spark.read.parquet(f"{location}/snapshots/{run_id}")
