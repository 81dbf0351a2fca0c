import random

import numpy as np

from snowmart.llm import near_copies, queries
from tests.llm.corpus import documents, odd_documents


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(rows, least=0.8):
    """Classes by comparing all pairs that share a shingle; returns class ids and the number of partners."""
    sets, holders = {i: shingle_set(t) for i, t in rows}, {}
    parent, links = {i: i for i in sets}, {i: 0 for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sorted(sets.items()):
        shared = {}
        for s in own:
            for j in holders.setdefault(s, []):
                shared[j] = shared.get(j, 0) + 1
            holders[s].append(i)
        for j, n in shared.items():
            if n >= least * (len(own) + len(sets[j]) - n):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = root(i), root(j)
                parent[min(a, b)] = max(a, b)
    return {i: root(i) for i in sets}, links


def edited(rng, words, share):
    return " ".join(w if rng.random() > share else f"e{rng.randrange(10**6)}" for w in words)


def test_classes_of_all_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    classes, _ = brute(rows)
    got = {r.doc_id: r.class_id for r in queries.near_copy_classes(spark, sf001).collect()}
    assert got.keys() == classes.keys()
    assert sum(got[i] != classes[i] for i in got) <= 0.002 * len(got)


def test_small_groups_keep_all_links(spark):
    rng, rows = random.Random(5), []
    for group in range(150):
        words = [f"g{group}w{i}" for i in range(rng.choice([40, 200, 900]))]
        rows += [(len(rows) + k, edited(rng, words, 0.012)) for k in range(4)]
    classes, links = brute(rows)
    got = {r.doc_id: r for r in near_copies.near_copy_classes(documents(spark, rows)).collect()}
    assert sum(got[i].class_id != classes[i] for i in got) <= 0.01 * len(rows)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(links.values())
    assert all(got[i].n_links <= links[i] for i in got)


def test_one_large_group_stays_whole_with_all_links(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, edited(rng, words, rng.choice([0, 0.005, 0.01, 0.02, 0.03]))) for i in range(700)]
    rows += [(i, edited(rng, words, 0.5)) for i in range(700, 730)]
    classes, links = brute(rows)
    got = {r.doc_id: r for r in near_copies.near_copy_classes(documents(spark, rows)).collect()}
    wrong = sum(got[i].class_id != classes[i] for i in got)
    assert wrong <= 0.01 * len(rows), wrong
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(links.values())
    assert all(got[i].n_links <= links[i] for i in got)


def test_pairs_among_many_documents_of_one_template(spark):
    rng, rows = random.Random(8), []
    template = [f"t{i}" for i in range(150)]
    for pair in range(2000):
        own = [f"p{pair}w{i}" for i in range(40)]
        other = [f"x{pair}" if i in (5, 15, 25) else w for i, w in enumerate(own)]
        rows += [(pair, " ".join(template + own)), (10_000 + pair, " ".join(template + other))]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in near_copies.near_copy_classes(documents(spark, rows)).collect()}
    assert all(got[i].class_id in (i, i + 10_000) for i in range(2000))
    assert sum(got[i].class_id == i + 10_000 and got[i].n_links == 1 for i in range(2000)) >= 0.99 * 2000


def test_signature_bits_estimate_similarity():
    import pyarrow as pa

    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [edited(rng, words, share) for share in [0] + [0.02] * 40]
    found, sizes = near_copies.shingles(pa.array(texts))
    signatures = near_copies._signatures(found, sizes)
    true = [len(shingle_set(texts[0]) & shingle_set(t)) / len(shingle_set(texts[0]) | shingle_set(t)) for t in texts]
    assert sizes.tolist() == [len(shingle_set(t)) for t in texts]
    assert np.abs((signatures == signatures[0]).mean(axis=1) - true).max() < 0.08


def test_connected_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 105), (101, 105)], "a long, b long")
    got = {r.doc_id: r.top for r in near_copies.connected(links).collect()}
    assert got == {**{i: 60 for i in range(61)}, 100: 105, 101: 105, 105: 105}


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    rows = near_copies.near_copy_classes(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].class_id == by_id[6].class_id == 6 and by_id[0].class_id == 0 and by_id[0].n_links == 0
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 5").count() == 0
    assert near_copies.near_copy_classes(documents(spark, [])).count() == 0
