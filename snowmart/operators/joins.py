"""Joins of large fact rows to dimension-sized tables.

A dimension is broadcast only behind a size check: its row count times a
width estimated from its schema must stay under ``snowmart.broadcast.maxBytes``
(64 MiB by default). Beyond that the join shuffles. Adaptive execution splits
skewed partitions of the fact side; :func:`salted_lookup_join` also spreads
known-hot keys explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES_CONF = "snowmart.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_row_bytes(schema: T.StructType) -> int:
    width = 16  # per-row overhead of an unsafe row
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            width += 40
        elif isinstance(t, T.DecimalType):
            width += 16
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            width += 64
        else:
            width += 8
    return width


def broadcast_limit(spark) -> int:
    value = spark.conf.get(BROADCAST_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` (``rows`` rows, counted when not given) is safe to broadcast."""
    n = df.count() if rows is None else rows
    return n * estimated_row_bytes(df.schema) <= broadcast_limit(df.sparkSession)


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                dim_rows: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Many-to-one join of ``fact`` to ``dim``; ``dim`` is broadcast when its size allows.

    When it does not and the join is on one named key, hot keys are salted
    (:func:`salted_lookup_join`, which also explains ``keys``); other shuffle
    joins rely on adaptive skew splitting.
    """
    if fits_broadcast(dim, dim_rows):
        return fact.join(F.broadcast(dim), on, how)
    if isinstance(on, str) and how in ("inner", "left", "left_semi", "left_anti"):
        renamed = dim.withColumnRenamed(on, "_dim_key")
        joined = salted_lookup_join(fact, renamed, on, "_dim_key", how, broadcast_checked=True, keys=keys)
        return joined.drop("_dim_key")
    return fact.join(dim, on, how)


def role(dim: DataFrame, prefix: str, key: str, columns: list[str]) -> DataFrame:
    """A role-playing copy of a dimension: ``key`` and ``columns`` renamed with ``prefix``.

    Renaming before the join avoids ambiguous columns when one calendar is
    joined as order, ship and due date.
    """
    return dim.select(F.col(key).alias(f"{prefix}{key}"),
                      *[F.col(c).alias(f"{prefix}{c}") for c in columns])


MIN_SUPPORT = 1e-4  # the least that Spark's frequent-items pass takes
HOT_SHARE_CONF = "snowmart.skew.hotShare"
SALT_BUCKETS_CONF = "snowmart.skew.saltBuckets"


def hot_keys(fact: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the rows (and maybe a few below it).

    One frequent-items (Misra-Gries) pass over the key column; the result
    holds at most about 1 / share keys.
    """
    found = fact.select(key).stat.freqItems([key], support=max(share, MIN_SUPPORT)).first()[0]
    return sorted(k for k in found if k is not None)


def salt_buckets(fact: DataFrame, key: str, share: float, buckets: int) -> DataFrame:
    """``_hot_key`` and ``_buckets`` of each key with at least ``share`` of the rows.

    A key gets the part of ``buckets`` that its share of the rows calls for,
    and two at least, so the copies made for all keys together stay near ``buckets``.
    """
    candidates = hot_keys(fact, key, share)
    counts = fact.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("k")).count().collect()
    total = sum(r["count"] for r in counts)
    hot = [(r["k"], max(2, math.ceil(buckets * r["count"] / total)))
           for r in counts if r["k"] is not None and r["count"] >= share * total]
    kind = fact.schema[key].dataType.simpleString()
    return fact.sparkSession.createDataFrame(hot, f"_hot_key {kind}, _buckets int")


def salted_lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left",
                       dim_rows: int | None = None, broadcast_checked: bool = False,
                       keys: DataFrame | None = None) -> DataFrame:
    """Many-to-one join that stays balanced when a few keys hold much of the fact.

    Broadcasts ``dim`` when it fits. Otherwise hot keys get a salt: their
    fact rows are dealt to buckets and their dimension rows are repeated once
    per bucket, so the shuffle on (key, salt) spreads a hot key over several
    tasks; other keys keep salt 0. The salt is a hash of the row's values, so
    a recomputed task deals every row to the same bucket again.

    Hot keys are looked for in ``keys``, by default ``fact``. Where ``fact`` has
    been through joins, give the rows as they were before, or these joins run
    for the search as well.
    """
    spark = fact.sparkSession
    if not broadcast_checked and fits_broadcast(dim, dim_rows):
        return fact.join(F.broadcast(dim), F.col(fact_key) == F.col(dim_key), how)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = float(spark.conf.get(HOT_SHARE_CONF, None) or 1.0 / (2 * partitions))
    # A stream cannot be profiled ahead of the join; it relies on adaptive execution.
    if share >= 1 or fact.isStreaming:
        return fact.join(dim, F.col(fact_key) == F.col(dim_key), how)
    hot = F.broadcast(salt_buckets(fact if keys is None else keys, fact_key, share, int(spark.conf.get(SALT_BUCKETS_CONF, None) or partitions)))
    buckets = F.coalesce("_buckets", F.lit(1))
    salted_fact = fact.join(hot, F.col(fact_key) == F.col("_hot_key"), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*fact.columns), buckets).cast("int")).drop("_hot_key", "_buckets")
    salted_dim = dim.join(hot, F.col(dim_key) == F.col("_hot_key"), "left").withColumn(
        "_dsalt", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_hot_key", "_buckets")
    cond = (F.col(fact_key) == F.col(dim_key)) & (F.col("_salt") == F.col("_dsalt"))
    return salted_fact.join(salted_dim, cond, how).drop("_salt", "_dsalt")
