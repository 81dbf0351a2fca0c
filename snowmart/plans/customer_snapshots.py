"""The customer dimension as it was after each CRM batch, without storing unchanged customers again and again.

Customers are dealt to buckets by a hash of their key. A batch writes only the
buckets in which it changes or adds someone; its snapshot takes all others from
the batches before it. One ledger write names a batch's buckets and makes the
snapshot visible, so a stopped batch leaves none and is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.operators.keys import assign_keys
from snowmart.plans import dimensions as dims
from snowmart.plans.scd import CUSTOMER_ATTRS
from snowmart.session import new_run_id, stored
from snowmart.sources.tables import done_items, record_done

BUCKETS = 256
SCHEMA = ("customer_id int, customer_key string, first_name string, last_name string, gender string, "
          "marital_status string, birth_date date, unchanged_since int")
COLUMNS = ["customer_id", "customer_key", *CUSTOMER_ATTRS, "unchanged_since"]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("customer_key"), F.lit(buckets)).cast("int")


def _buckets_by_batch(spark: SparkSession, location: str) -> dict[int, tuple[str, list[int]]]:
    """For each stored batch, its run and the buckets that it wrote."""
    batches: dict[int, tuple[str, list[int]]] = {}
    for r in done_items(spark, f"{location}/_snapshots").collect():
        batch, written = r["item"].split(":")
        batches[int(batch)] = r["run_id"], [int(b) for b in written.split(",") if b]
    return batches


def snapshot_as_of(spark: SparkSession, location: str, batch: int) -> DataFrame:
    """The customers after the last stored batch up to ``batch``; none if there is no such batch.

    ``unchanged_since`` is the batch from which on a customer's attributes have stayed the same.
    """
    newest = {bucket: run for b, (run, written) in sorted(_buckets_by_batch(spark, location).items()) if b <= batch for bucket in written}
    if not newest:
        return spark.createDataFrame([], SCHEMA)
    parts = [f"{run}/{bucket}" for bucket, run in newest.items()]
    members = spark.read.schema(f"{SCHEMA}, run string, bucket int").parquet(f"{location}/members")
    return members.filter(F.concat_ws("/", "run", "bucket").isin(parts)).select(*COLUMNS)


def store_snapshots(spark: SparkSession, crm_customers: DataFrame, erp_customers: DataFrame, location: str,
                    max_batches: int | None = None, buckets: int = BUCKETS) -> list[int]:
    """Store a snapshot for each batch above those stored already, lowest first; returns the batches stored.

    A batch's record of a customer overwrites the one before it. Customers keep their surrogate key.
    ``buckets`` must stay the same for one location.
    """
    last = max(_buckets_by_batch(spark, location), default=None)
    batches = [r[0] for r in crm_customers.select("batch_id").distinct().orderBy("batch_id").collect()]
    pending = [b for b in batches if b is not None and (last is None or b > last)][:max_batches]
    for batch in pending:
        before = snapshot_as_of(spark, location, batch)
        records = dims.crm_winners(crm_customers.filter(F.col("batch_id") == batch))
        incoming = dims.customer_attributes(records, erp_customers)
        known = before.select("customer_key", "customer_id", F.struct(*CUSTOMER_ATTRS).alias("_old"))
        changed = stored(
            incoming.join(known, "customer_key", "left")
            .filter(F.col("customer_id").isNull() | ~F.struct(*CUSTOMER_ATTRS).eqNullSafe(F.col("_old"))).drop("_old")
            .withColumn("unchanged_since", F.lit(batch).cast("int")), "changed_customers")
        touched = sorted(r[0] for r in changed.select(_bucket(buckets)).distinct().collect())
        top = before.agg(F.max("customer_id")).first()[0] or 0
        added = assign_keys(changed.filter("customer_id IS NULL").drop("customer_id"), ["customer_key"], "customer_id", start=top + 1)
        kept = before.filter(_bucket(buckets).isin(touched)).join(changed.select("customer_key"), "customer_key", "left_anti")
        members = kept.select(*COLUMNS).unionByName(changed.filter("customer_id IS NOT NULL").select(*COLUMNS)).unionByName(
            added.select(*COLUMNS))
        run_id = new_run_id()
        if touched:
            (members.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("errorifexists")
             .partitionBy("bucket").parquet(f"{location}/members/run={run_id}"))
        record_done(spark, f"{location}/_snapshots", run_id, f"{batch}:{','.join(map(str, touched))}")
    return pending
