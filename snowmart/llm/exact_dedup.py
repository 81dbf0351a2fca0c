"""Exact duplicates of whole texts, with two passes over a Bloom filter.

The first pass counts how often each filter position is hit and keeps, as
bitmaps, the positions hit more than once. The second pass tests every text
against them. A text with a position that nothing else hits is surely unique
and passes straight through; only the others shuffle by their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import bitmaps, filter_bits, positions, stored, with_membership


def text_hash(text: Column) -> Column:
    """Lowercase hex SHA-256 of the unchanged text; NULL counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _repeated_positions(hashed: DataFrame, bits: int) -> DataFrame:
    hits = hashed.select(F.explode(F.array(*positions(F.col("text_sha256"), bits))).alias("position"))
    return bitmaps(hits.groupBy("position").count().where("count > 1"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; a NULL id counts as the
    smallest. Rows that repeat both id and text are reported alike. An empty
    table gives an empty result. Other columns are ignored.
    """
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)).alias("text_sha256")),
                    "text-hashes")
    bits = filter_bits(hashed.count())
    tested = with_membership(hashed, "text_sha256", _repeated_positions(hashed, bits), bits, "maybe_repeated")
    single = tested.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = tested.where("maybe_repeated").select("doc_id", "text_sha256")
    groups = stored(maybe.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    # At most as many groups as partitions are larger than an even share; their rows stay where they are.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_large = F.col("group_size") > (groups.agg(F.sum("group_size")).first()[0] or 0) // partitions
    large = F.broadcast(groups.where(is_large))
    small = maybe.join(large, "text_sha256", "left_anti").join(groups.where(~is_large), "text_sha256")
    found = maybe.join(large, "text_sha256").unionByName(small).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(found)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every distinct text, all columns unchanged.

    The row with the largest id stays, once even if that row is repeated.
    Surely unique rows are not shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_sha256"))
    hashed = stored(rows.select("id", "text_sha256"), "text-hashes")
    bits = filter_bits(hashed.count())
    repeated = stored(_repeated_positions(hashed, bits), "repeated-positions")
    tested = with_membership(rows, "text_sha256", repeated, bits, "maybe_repeated")
    keep = (with_membership(hashed, "text_sha256", repeated, bits, "maybe_repeated").where("maybe_repeated")
            .groupBy(F.col("text_sha256").alias("keep_sha256")).agg(F.max("id").alias("keep_id")))
    # An id keeps the join from gathering a whole group of copies on its hash.
    winners = tested.where("maybe_repeated").join(
        keep, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text_sha256") == F.col("keep_sha256")), "left_semi")
    once = winners.dropDuplicates(["text_sha256"])
    return tested.where(~F.col("maybe_repeated")).select("row.*").unionByName(once.select("row.*"))
