"""Versioned records: pick the winning version per key and rebuild validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the values of the row greatest in ``order`` (lexicographic).

    An aggregate of ``max(struct(order..., values...))`` rather than a
    ``row_number`` window: the partial aggregate runs before the shuffle, so a
    key holding a large share of the rows is collapsed map-side instead of
    being sorted in one task. ``order`` should end in a unique column so the
    winner is unique.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in order + [v for v in values if v not in order]])
    aggs = [F.max(packed).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *_unpack(keys, order, values), *extra)


def _unpack(keys, order, values):
    seen, cols = set(keys), []
    for c in order + values:
        if c not in seen:
            seen.add(c)
            cols.append(F.col("_w").getField(c).alias(c))
    return cols


def effective_periods(df: DataFrame, key: str, start: str, tiebreak: str,
                      values: list[str] = ()) -> DataFrame:
    """Validity periods rebuilt from start dates.

    Rows sharing (key, start) collapse to the one with the highest
    ``tiebreak`` (an aggregate, so hot keys are combined map-side). Each
    remaining version ends the day before the next start of its key;
    the last is open (``end_date`` NULL) and marked ``is_latest``.

    After the collapse a key has at most one row per distinct start date, so
    the per-key window below is bounded by the number of calendar days, not
    by the size of the feed.
    """
    values = list(values)
    one_per_start = latest_per_key(df, [key, start], [tiebreak], values)
    w = Window.partitionBy(key).orderBy(start)
    nxt = F.lead(start).over(w)
    return (
        one_per_start.withColumn("_next", nxt)
        .withColumn("end_date", F.date_sub(F.col("_next"), 1))
        .withColumn("is_latest", F.col("_next").isNull())
        .drop("_next")
    )
