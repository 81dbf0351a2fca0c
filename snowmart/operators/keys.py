"""Dense integer surrogate keys without a single-task global sort.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the keys are cut into ordered ranges, each range is numbered by
its own window task, and offset by the sizes of the ranges before it.

The range boundaries come from a bottom-k sample by hash: the k distinct
keys with the smallest xxhash64 form a uniform sample of the key set, and the
k-th smallest hash also estimates how many keys there are. Both depend only on
the set of keys, so the numbering is the same on every run and partitioning,
and a recomputed task (after an executor loss) lands its keys in the same
range again.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TWO_64 = float(2**64)
MIN_RANGES = 8


def _bucket_count(n_sampled: int, kth_hash: int | None, sample_size: int, rows_per_bucket: int) -> int:
    """Ranges for the estimated number of keys: at least MIN_RANGES, at most one for each sampled key."""
    if n_sampled < sample_size or kth_hash is None:
        return min(MIN_RANGES, max(n_sampled, 1))
    u = (kth_hash + 2**63 + 1) / _TWO_64  # position of the k-th smallest hash in (0, 1]
    n_est = (sample_size - 1) / max(u, 1e-300)
    return int(min(n_sampled, max(MIN_RANGES, math.ceil(n_est / rows_per_bucket))))


def assign_keys(
    df: DataFrame,
    order_cols: list[str],
    key_name: str,
    start: int = 1,
    rows_per_bucket: int = 2_000_000,
    sample_size: int = 4096,
) -> DataFrame:
    """Add ``key_name``: start, start+1, ... in ascending order of ``order_cols``.

    ``df`` must hold each value of ``order_cols`` once. Strings sort by code
    point. The collected sample is at most ``sample_size`` keys. Any number of
    keys is numbered by ranges. ``df`` is read three times, so a costly one
    should be stored first.
    """
    key_cols = [F.col(c) for c in order_cols]
    fields = {f.name: f.dataType for f in df.schema.fields}
    sample = (
        df.select(*order_cols, F.xxhash64(*key_cols).alias("_h"))
        .orderBy("_h", *order_cols)
        .limit(sample_size)
        .collect()
    )
    kth = sample[-1]["_h"] if sample else None
    buckets = _bucket_count(len(sample), kth, sample_size, rows_per_bucket)

    ordered = sorted(tuple(r[c] for c in order_cols) for r in sample)
    step = len(ordered) / buckets
    bounds = [ordered[int(i * step)] for i in range(1, buckets)]

    def lit_key(values):
        parts = [F.lit(v).cast(fields[c]) for c, v in zip(order_cols, values)]
        return parts[0] if len(parts) == 1 else F.struct(*[p.alias(c) for p, c in zip(parts, order_cols)])

    key_expr = key_cols[0] if len(order_cols) == 1 else F.struct(*key_cols)
    below = F.size(F.filter(F.array(*[lit_key(b) for b in bounds]), lambda b: b <= key_expr)) if bounds else F.lit(0)
    bucketed = df.withColumn("_bucket", below)

    # One number per range (at most sample_size): how many keys the ranges before it hold.
    sizes = {r["_bucket"]: r["count"] for r in bucketed.groupBy("_bucket").count().collect()}
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(buckets - 1))]
    w = Window.partitionBy("_bucket").orderBy(*key_cols)
    before = F.array(*[F.lit(o).cast("long") for o in offsets])[F.col("_bucket")]
    return bucketed.withColumn(key_name, (before + F.row_number().over(w) + (start - 1)).cast("int")).drop("_bucket")
