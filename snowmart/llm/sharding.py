"""Shards of nearly equal size that keep equal texts together.

Texts are ordered by hash, and texts of one hash range form an atomic group,
so copies never part. The smallest capacity with which the ordered groups
fit the shards is found by binary search, each guess checked greedily; the cuts
are then placed as evenly as that capacity allows.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowmart.llm.storage import stored

GROUP_BITS = 18  # the driver gets one size for each group: at most 2 ** 18 numbers
SLOT_CHUNKS = 1024


def _shards_needed(ends: np.ndarray, start: int, capacity: int, limit: int) -> int:
    """Shards that filling greedily from group ``start`` takes, or ``limit`` + 1 if more than ``limit``."""
    used = 0
    while start < len(ends) and used <= limit:
        before = ends[start - 1] if start else 0
        start = int(np.searchsorted(ends, before + capacity, side="right"))
        used += 1
    return used


def _capacity(ends: np.ndarray, largest: int, shards: int) -> int:
    """The smallest capacity with which the groups fit, by binary search."""
    low, high = max(largest, -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity`` that give each shard an even part of what is left, where possible."""
    cuts, start, total = [], 0, int(ends[-1])
    for left in range(shards, 0, -1):
        before = int(ends[start - 1]) if start else 0
        last = int(np.searchsorted(ends, before + capacity, side="right"))
        even = before + (total - before) / left
        cut = int(np.searchsorted(ends, even))  # the group in which the even part ends
        if cut < len(ends) and ends[cut] - even <= even - (ends[cut - 1] if cut else 0):
            cut += 1
        cut = min(max(cut, start + 1), last)
        if _shards_needed(ends, cut, capacity, left - 1) > left - 1:
            cut = last
        cuts.append(cut)
        start = cut
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity, and for each shard the index after its last group.

    Every shard is a run of consecutive groups with a total of at most the
    capacity. A group above the mean shard size gets a shard of its own
    where the capacity allows, and the runs between such groups are cut
    alike, so one huge group does not leave other shards empty. With no
    groups the capacity is 0.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    if not len(sizes):
        return 0, [0] * shards
    ends = np.cumsum(sizes)
    capacity = _capacity(ends, int(sizes.max()), shards)
    huge = np.flatnonzero(sizes > ends[-1] / shards)
    bounds = sorted({0, len(sizes), *huge.tolist(), *(huge + 1).tolist()})
    runs = list(zip(bounds, bounds[1:]))
    if len(huge) and len(runs) <= shards:
        heap = [(-int(sizes[a:b].sum()) if b - a > 1 else 0, 1, a, b) for a, b in runs]
        heapq.heapify(heap)
        for _ in range(shards - len(runs)):  # one more shard for the run with the largest mean
            mean, parts, a, b = heapq.heappop(heap)
            heapq.heappush(heap, (mean * parts / (parts + 1), parts + 1, a, b))
        cuts, most = [], 0
        for _, parts, a, b in sorted(heap, key=lambda run: run[2]):
            within, own = minimax_cuts(sizes[a:b], parts) if b - a > 1 else (int(sizes[a]), [1] * parts)
            most = max(most, within)
            cuts += [a + c for c in own]
        if most <= capacity:
            return capacity, cuts
    return capacity, _even_cuts(ends, capacity, shards)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus 1; a NULL text counts as
    empty. ``slot`` numbers the rows of a shard from 0 without gaps.
    Repeated rows get slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(SLOT_CHUNKS)).alias("chunk")), "measured")
    groups = measured.groupBy("group").agg(F.sum("size").alias("size")).toPandas().sort_values("group")
    _, cuts = minimax_cuts(groups["size"].to_numpy(dtype=np.int64), shards)
    order = groups["group"].to_numpy()
    firsts = [int(order[c]) if c < len(order) else 1 << GROUP_BITS for c in cuts[:-1]]
    shard = sum(((F.col("group") >= f).cast("int") for f in firsts), F.lit(0))
    placed = measured.withColumn("shard", shard.cast("int"))

    # Numbered in chunks, so a shard never passes through one task; one row for each chunk gives the offsets.
    by_chunk = placed.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("rows"))
    offsets = by_chunk.select("shard", "chunk", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("chunk")) - F.col("rows")).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).cast("long").alias("slot"))
