"""Documents packed into training sequences of one length.

A text longer than a sequence is cut into pieces; all but the last fill
sequences of their own. The other pieces are placed from the longest to the
shortest, each into the open sequence that it fills best. A sequence keeps
a bitmap of its sources and one of its duplicate clusters, and takes a
piece only if both are new to it: the search goes on from the tightest fit to
the next until a sequence is compatible, and opens a new one if none is.

Pieces are dealt at random to blocks of about 10,000, each packed in one task,
so the work is spread however many documents one source or cluster has.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
BLOCK_PIECES = 10_000


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """The sequence (from 0) and the offset in it for every piece. NULL sources and clusters never conflict."""
    bit_of: list[dict] = [{None: 0}, {None: 0}]
    bits = [[known.setdefault(x, 1 << len(known)) for x in column] for known, column in zip(bit_of, (sources, clusters))]
    open_bins: list[tuple[int, int]] = []  # (room left, sequence), in order
    used_sources, used_clusters, bins, offsets = [], [], [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, source, cluster = lengths[i], bits[0][i], bits[1][i]
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and (used_sources[open_bins[at][1]] & source or used_clusters[open_bins[at][1]] & cluster):
            at += 1
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(used_sources)
            used_sources.append(0)
            used_clusters.append(0)
        used_sources[chosen] |= source
        used_clusters[chosen] |= cluster
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            insort(open_bins, (room - length, chosen))
    return bins, offsets


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, bin_id, bin_offset.

    Lengths count UTF-8 bytes, the tokens of a byte-level model; ``start`` is
    where the piece begins in its text. Equal texts form a duplicate cluster.
    NULL and empty texts take no room but get a place, as one piece of
    length 0. Repeated rows are packed separately. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.octet_length(text).cast("long").alias("bytes"), F.xxhash64(text).alias("cluster"))
    last = F.greatest(F.floor((F.col("bytes") - 1) / capacity), F.lit(0))
    blocks = max(1, (measured.agg(F.sum(last + 1)).first()[0] or 0) // block_pieces)
    pieces = measured.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "doc_id", "source", "cluster", F.col("piece").cast("int"), (F.col("piece") * capacity).alias("start"),
        F.least(F.col("bytes") - F.col("piece") * capacity, F.lit(capacity)).cast("int").alias("length"),
        F.pmod(F.xxhash64("doc_id", "piece", "bytes"), F.lit(blocks)).alias("block"))

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "piece", "cluster"], ignore_index=True)
        bins, offsets = best_fit(block["length"].tolist(), block["source"].tolist(), block["cluster"].tolist(), capacity)
        first = int(block["block"].iloc[0]) << 32
        return block[["doc_id", "piece", "start", "length"]].assign(bin_id=[first + b for b in bins], bin_offset=offsets)

    kind = measured.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("block").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length int, bin_id long, bin_offset int")
