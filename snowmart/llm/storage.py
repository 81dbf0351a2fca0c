"""Intermediate tables in the shared folder, and a fixed-size filter over keys."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.session import work_path

MAX_FILTER_BITS = 1 << 28
BITMAP_BITS = 32768


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_bits(rows: int) -> int:
    """Bits of a filter for ``rows`` keys: a power of two, 16 a key, at most 32 MiB in all.

    Beyond that bound the filter lets more keys through; it never loses one.
    """
    return min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (16 * max(rows, 1) - 1).bit_length()))


def positions(key: Column, bits: int) -> list[Column]:
    """The two filter positions of a key, counted from 1."""
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) + 1 for seed in (1, 2)]


def bitmaps(hits: DataFrame) -> DataFrame:
    """Column ``position`` as bitmaps of 32,768 positions: one row for each bitmap."""
    return hits.groupBy(F.bitmap_bucket_number("position").alias("bitmap_no")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))


def key_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A Bloom filter holding every value of ``key``, as bitmaps."""
    return bitmaps(keys.select(F.explode(F.array(*positions(F.col(key), bits))).alias("position")))


def with_membership(df: DataFrame, key: str, maps: DataFrame, bits: int, name: str) -> DataFrame:
    """Add ``name``: false where ``key`` is surely not in the filter.

    The bitmaps are broadcast: they hold at most ``MAX_FILTER_BITS`` bits.
    """
    out, tests = df, []
    for i, position in enumerate(positions(F.col(key), bits)):
        no, bitmap, at = f"{name}_no{i}", f"{name}_map{i}", F.bitmap_bit_position(position)
        side = maps.select(F.col("bitmap_no").alias(no), F.col("bitmap").alias(bitmap))
        out = out.join(F.broadcast(side), F.bitmap_bucket_number(position) == F.col(no), "left")
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        tests.append(F.coalesce(F.getbit(byte.cast("long"), F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False)))
    return out.select(*[F.col(c) for c in df.columns], (tests[0] & tests[1]).alias(name))


def row_key(id_col: str, text_col: str) -> Column:
    """A 128-bit key of a row's id and text, so that rows that share an id, or have none, are told apart."""
    parts = [F.xxhash64(F.lit(seed), F.col(id_col).isNull(), id_col, text_col) for seed in (1, 2)]
    return F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts])


def without_rows(df: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is in the one column of ``dropped``; columns unchanged.

    Rows that the filter shows to be no match stay where they are; only the
    others are shuffled for the exact comparison.
    """
    gone = stored(dropped.toDF("gone_key").distinct(), "dropped-rows")
    bits = filter_bits(gone.count())
    rows = df.select(F.struct("*").alias("row"), key.alias("row_key"))
    tested = with_membership(rows, "row_key", key_filter(gone, "gone_key", bits), bits, "maybe_gone")
    left = tested.where("maybe_gone").join(gone, F.col("row_key").eqNullSafe(F.col("gone_key")), "left_anti")
    return tested.where(~F.col("maybe_gone")).select("row.*").unionByName(left.select("row.*"))


def to_tasks(spark: SparkSession, value: object) -> Callable[[], object]:
    """``value`` broadcast once; tasks call the result to get it.

    It is pickled with its classes, so executors need no package of this library.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
