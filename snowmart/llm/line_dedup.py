"""Repeated passages, removed after their first occurrence.

A passage is three or more lines, or one or two lines of over 50 words. Every
three consecutive lines of a document form a window, and so does every line and
every two consecutive lines that hold over 50 words. A window whose
hash occurs more than once in the corpus stays where it occurs first, in
order of document id and line, and all lines that later occurrences cover
are removed. Overlapping windows merge, so a longer passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import stored

PASSAGE_WORDS = 50  # a window of fewer than three lines holds more words than this


def _windows(docs: DataFrame) -> DataFrame:
    """doc_id, line (first line of the window, from 0), n_lines, hash.

    Windows that shorter ones cover whole are left out: where those repeat, so do these.
    """
    lines = docs.select("doc_id", F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.xxhash64(F.trim(x)).alias("h"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))).alias("l"))

    def starting(a: Column, i: Column) -> Column:
        b, c = F.get("l", i + 1), F.get("l", i + 2)
        long = lambda *of: sum((x["words"] for x in of), F.lit(0)) > PASSAGE_WORDS
        hashes = [F.when(long(a), a["h"]),
                  F.when(long(a, b) & ~(long(a) & long(b)), F.xxhash64(a["h"], b["h"])),
                  F.when(c.isNotNull() & ~(long(a, b) & long(b, c)), F.xxhash64(a["h"], b["h"], c["h"]))]
        return F.array(*[F.struct(i.alias("line"), F.lit(n).alias("n_lines"), h.alias("hash")) for n, h in enumerate(hashes, 1)])

    return lines.select("doc_id", F.explode(F.flatten(F.transform("l", starting))).alias("w")).select("doc_id", "w.*").where("hash is not null")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts under ids that also tell apart rows of one id: ``doc_id`` holds the id and a hash of the text."""
    text = F.col(text_col).cast("string")
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("doc_id"), text.alias("text"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``lines``, the positions (from 0) that later occurrences cover, for documents with any.

    Lines are compared without outer blanks. A NULL text is left alone. Windows
    of documents with a NULL id count as the earliest. Rows with one id are
    documents of their own if their texts differ; equal rows count as one.
    """
    return _covered(_texts(docs, id_col, text_col)).select("doc_id.id", "lines").withColumnRenamed("id", "doc_id")


def _covered(texts: DataFrame) -> DataFrame:
    windows = stored(_windows(texts), "line-windows")
    place = F.struct("doc_id", "line")
    firsts = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = windows.join(firsts.select("hash", "first"), "hash").where(place > F.col("first"))
    covered = F.explode(F.sequence(F.col("line"), F.col("line") + F.col("n_lines") - 1))
    return later.select("doc_id", covered.alias("line")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text without its repeated lines, n_lines, n_removed, removed.

    ``removed`` lists the removed line positions. A NULL text stays NULL with no
    lines. Rows are told apart as in :func:`repeated_lines`; other columns are ignored.
    """
    texts = _texts(docs, id_col, text_col)
    found = _covered(texts).withColumnRenamed("doc_id", "found_id")
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(F.col("lines"), i)), "\n")
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        F.col("doc_id.id").alias("doc_id"), F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.size(removed).alias("n_removed"), removed.alias("removed"))
