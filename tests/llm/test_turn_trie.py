import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from snowmart.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def reference(rows, members=()):
    """The trie by plain dictionaries, with each node's ending conversations."""
    turns = defaultdict(list, {c: [] for c in members})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns[c], key=lambda x: x[:2])) for c in sorted(turns)}
    inside, children, totals, out = defaultdict(list), defaultdict(list), {}, []
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            inside[path[:depth]].append(conv_id)
    for node in inside:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(inside, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in children[node]) or 1
        saved = (len(inside[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(totals[c][1] for c in children[node])
        totals[node] = leaves, saved
        ends = ",".join(str(c) for c in inside[node] if paths[c] == node)
        out.append((inside[node][0], len(node), inside[node[:-1]][0] if node else None, len(inside[node]), len(children[node]),
                    leaves, saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out, key=str)


def found(turns, members=None):
    nodes, ends = turn_trie.prefix_trie(turns, members)
    rows = nodes.join(turn_trie.end_digests(ends), "node", "left").drop("node").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_given_conversations(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    assert found(turns) == reference([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


def test_hot_beginnings_and_odd_rows(spark):
    # Made-up turns: a third of the conversations are alike, one is long, some turns lack a number, role or text.
    rows = [(c, t, "user", f"turn {t}") for c in range(0, 300, 3) for t in range(4)]
    rows += [(c, t, "user", f"turn {t if t < 2 else c % 7 + t}") for c in range(1, 300, 3) for t in range(c % 5)]
    rows += [(2, t, None, "x" * (t % 9)) for t in range(500)] + [(5, None, None, None), (5, 0, "user", "é"), (None, 0, "user", "lost")]
    rows += [(8, 1, "user", "again")] * 3
    members = range(-3, 12)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("extra")).withColumn("depth", F.lit("extra"))
    assert found(turns, spark.createDataFrame([(c,) for c in members], "conv_id long")) == reference(rows, members)


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_ends_come_in_bounded_blocks(spark):
    rows = spark.range(10_000).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    _, ends = turn_trie.prefix_trie(rows)
    assert ends.select(F.size("conv_ids")).orderBy("block").collect() == [(4096,), (4096,), (1808,)]
    digest = hashlib.sha256(",".join(map(str, range(10_000))).encode()).hexdigest()
    assert turn_trie.end_digests(ends).first().sha256 == digest


def test_queue_spills_and_keeps_order():
    queue, given = turn_trie.SpillingQueue(limit=10), [(i * 7919 % 100, i) for i in range(1000)]
    for item in given:
        queue.push(item)
    assert len(queue.runs) > 1
    assert [x for key in range(100) for x in sorted(queue.take(key))] == sorted(given)
    assert not queue.heap and not queue.runs
