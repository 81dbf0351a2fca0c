"""The prefix trie of a set of conversations: which of them begin with the same turns.

A node is a distinct sequence of first turns, and the conversations beginning
with it are its members. Totals over subtrees are found by time-forward
processing: nodes are sorted by falling depth, and each passes its totals to
its parent through a priority queue that spills to disk. Every node so gets the
totals of all its children before its own turn comes, in bounded memory.

The trie is dealt out in shards. With P shuffle partitions and N conversations,
a node of more than N / P members belongs to the top of the trie; every
largest subtree below is a shard that one task works on. The shards' roots then
pass their totals to the top. There are at most P top nodes of one depth and P
times the mean number of turns in all, so the top stays small however many
conversations there are.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import stored

ROOT = bytes(16)
QUEUED = 200_000  # messages that a task keeps in memory
ENDS_IN_BLOCK = 4096


class SpillingQueue:
    """A priority queue of tuples with at most ``limit`` in memory; the others wait in sorted runs on disk.

    The runs are scratch files of one task, which end with it.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit, self.heap, self.runs, self.made = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for x in sorted(self.heap):
                pickle.dump(x, file)
            file.seek(0)
            self.heap = []
            self.made += 1
            heappush(self.runs, (pickle.load(file), self.made, file))

    def take(self, key: object) -> Iterator[tuple]:
        """Remove and give the items that begin with ``key``, which must be the smallest key left."""
        while self.heap and self.heap[0][0] == key:
            yield heappop(self.heap)
        while self.runs and self.runs[0][0][0] == key:
            item, number, file = self.runs[0]
            try:
                heapreplace(self.runs, (pickle.load(file), number, file))
            except EOFError:
                heappop(self.runs)
                file.close()
            yield item


def _paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Every node on the way of every conversation: conv_id, depth, node, parent, size, ends.

    A node's id is a 128-bit hash chained over its turns. ``size`` is the length
    of its last text; ``ends`` marks the last node of a conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), said.alias("said"),
                        F.octet_length(text).cast("long").alias("size"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "size", "ends"]
        last = None  # the node whose conversation may go on

        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            found = []
            for conv_id, said, size in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if last is None or last[0] != conv_id:
                    if last:
                        found.append((*last, True))
                    last = (conv_id, 0, ROOT, None, 0)
                if said is not None:
                    found.append((*last, False))
                    node = blake2b(last[2] + said, digest_size=16).digest()
                    last = (conv_id, last[1] + 1, node, last[2], size)
            yield table(found)
        if last:
            yield table([(*last, True)])

    # Hashed here, as Spark may leave out a repartition on a plain column after a union whose parts it then coalesces apart.
    return (rows.where("conv_id IS NOT NULL").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "said")
            .mapInArrow(walk, "conv_id long, depth long, node binary, parent binary, size long, ends boolean"))


TOTALS = ["n_children", "n_leaves", "saved_bytes"]


def _with_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees; each partition must hold whole subtrees.

    ``nodes`` come with what they got from elsewhere. A node with ``top`` sends nothing on.
    """
    names = nodes.columns
    depth, node, parent, top, saved = (names.index(c) for c in ("depth", "node", "parent", "top", "saved_bytes"))
    got = [names.index(c) for c in TOTALS]

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            totals = []
            for i, (d, me, above, last) in enumerate(zip(columns[depth], columns[node], columns[parent], columns[top])):
                children, leaves, kept = (columns[k][i] for k in got)
                for _, more_leaves, more_kept in queue.take((-d, me)):
                    children, leaves, kept = children + 1, leaves + more_leaves, kept + more_kept
                leaves = leaves or 1  # a node without children is a leaf itself
                totals.append((children, leaves, kept))
                if not last:
                    queue.push(((1 - d, above), leaves, kept))
            made = dict(zip(got, zip(*totals)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[k], pa.int64()) if k in made else c for k, c in enumerate(batch.columns)], names=names)

    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(pass_on, nodes.schema)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at them.

    ``turns`` has conv_id, turn, role and text; ``members`` (conv_id) may add
    conversations without turns. Turns are ordered by number, a NULL first, and
    those of one number by their contents; a NULL role or text counts as empty.
    Repeated rows are turns of their own. Rows without conv_id belong to no
    conversation. Without conversations both results are empty.

    Nodes: node, conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_bytes, the text bytes that a store of nodes
    saves over a store of conversations in the node's subtree. Ends: node, block,
    conv_ids, in ascending blocks of at most 4,096 ids.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, members), "trie-paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("depth").alias("depth"),
        F.max("parent").alias("parent"), F.max("size").alias("size")), "trie-nodes")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    everyone = nodes.where("depth = 0").select("n_convs").first()
    most = (everyone[0] if everyone else 0) // shards
    is_top = (F.col("n_convs") > most) | (F.col("depth") == 0)
    start = [F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"),
             ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")]
    top = nodes.where(is_top)
    # The bound on the number of top nodes makes their broadcast safe.
    below = paths.join(F.broadcast(top.select("node")), "node", "left_anti")
    shard = below.groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    kept = ["node", "conv_id", "depth", "parent", "n_convs"]
    dealt = nodes.where(~is_top).join(shard, "conv_id").select(*kept, *start, (F.col("node") == F.col("shard")).alias("top"), "shard")
    low = stored(_with_totals(dealt.repartition(shards, "shard")), "trie-shards").drop("shard")
    sent = low.where("top").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("got_children"), F.sum("n_leaves").alias("got_leaves"), F.sum("saved_bytes").alias("got_saved"))
    gets = top.select(*kept, *start).join(sent, "node", "left").select(
        *kept, F.coalesce("got_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("got_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        (F.col("saved_bytes") + F.coalesce("got_saved", F.lit(0))).cast("long").alias("saved_bytes"),
        (F.col("depth") == 0).alias("top"))
    high = stored(_with_totals(gets.coalesce(1)), "trie-top")
    # A parent in the top may have any number of children, one below it at most as many as members.
    above = F.broadcast(high.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    inner = low.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = (high.unionByName(low.where("top")).join(above, "parent", "left")
              .unionByName(low.where("NOT top").join(inner, "parent")))
    ends = paths.where("ends").groupBy("node", F.floor(F.col("conv_id") / ENDS_IN_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return placed.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """node and sha256: the SHA-256 of each node's ending conversations as ascending, comma-joined decimals.

    Two tries can be compared by it without their lists. A node's blocks are
    hashed one after the other, so no list is ever held as a whole.
    """
    texts = ends.select("node", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for me, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if me != node:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = me, sha256()
                else:
                    running.update(b",")
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest, "node binary, sha256 string")
