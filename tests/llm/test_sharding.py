import itertools
import zlib
from collections import defaultdict

import numpy as np

from snowmart.llm import queries, sharding
from tests.llm.corpus import documents, odd_documents


def test_capacity_is_minimal():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(1, 30, rng.integers(1, 9))
        shards = int(rng.integers(1, 5))
        capacity, cuts = sharding.minimax_cuts(sizes, shards)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes))))
                   for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        totals = [int(sum(sizes[a:b])) for a, b in zip([0, *cuts], cuts)]
        assert capacity == best == max(totals) and cuts[-1] == len(sizes) and len(cuts) == shards


def test_one_huge_group_leaves_the_rest_even():
    sizes = np.full(3000, 10)
    sizes[1000] = 15_000
    _, cuts = sharding.minimax_cuts(sizes, 16)
    totals = [int(sum(sizes[a:b])) for a, b in zip([0, *cuts], cuts)]
    assert max(totals) <= 15_000 + 10 and min(totals) > 1000


def check(rows, docs):
    text = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    slots, shard_of = defaultdict(list), {}
    for r in rows:
        data = text[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(data, r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = queries.document_shards(spark, sf001).collect()
    assert len(rows) == docs.count()
    check(rows, docs)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    assert len(sizes) == 16 and max(sizes.values()) < 1.3 * sum(sizes.values()) / 16


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    check(rows, docs)
    assert sharding.assign_shards(documents(spark, [])).count() == 0
