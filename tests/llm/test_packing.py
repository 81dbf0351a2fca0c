import random
from collections import defaultdict

from snowmart.llm import packing, queries
from tests.llm.corpus import documents, odd_documents


def slow_best_fit(lengths, sources, clusters, capacity):
    bins, out = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [(b["room"], n) for n, b in enumerate(bins) if b["room"] >= max(lengths[i], 1)
                and (sources[i] is None or sources[i] not in b["sources"])
                and (clusters[i] is None or clusters[i] not in b["clusters"])]
        n = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append({"room": capacity, "sources": set(), "clusters": set()})
        bins[n]["room"] -= lengths[i]
        bins[n]["sources"].add(sources[i])
        bins[n]["clusters"].add(clusters[i])
        out[i] = n
    return out


def test_matches_a_search_of_all_bins():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 80)
        lengths = [rng.randrange(0, 60) for _ in range(n)]
        sources = [rng.choice([None, "a", "b", "c", "d"]) for _ in range(n)]
        clusters = [rng.choice([None, *range(20)]) for _ in range(n)]
        assert packing.best_fit(lengths, sources, clusters, 60)[0] == slow_best_fit(lengths, sources, clusters, 60)


def check(rows, docs, capacity):
    text = defaultdict(list)
    for r in docs.select("doc_id", "text", "source").collect():
        text[r.doc_id].append(r)
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        bins[r.bin_id].append(r)
    assert pieces.keys() == text.keys()
    for doc_id, own in pieces.items():
        assert sum(p.length for p in own) == sum(len((t.text or "").encode()) for t in text[doc_id])
    for own in bins.values():
        ends = sorted((p.bin_offset, p.bin_offset + p.length) for p in own)
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:])) and ends[-1][1] <= capacity
        sources = [text[p.doc_id][0].source for p in own]
        assert len({s for s in sources if s}) == sum(s is not None for s in sources)


def test_all_documents(spark, sf001):
    rows = queries.packed_sequences(spark, sf001).collect()
    check(rows, spark.read.parquet(f"{sf001}/documents.parquet"), packing.CAPACITY)


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    check(packing.pack_documents(docs, 1000).collect(), docs, 1000)
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_pieces_of_long_texts_spread_over_blocks(spark):
    docs = documents(spark, [(i, "x" * 50_000) for i in range(4)])
    rows = packing.pack_documents(docs, 100, block_pieces=200).collect()
    assert len({r.bin_id >> 32 for r in rows}) == 10
    assert sum(r.length for r in rows) == 200_000
