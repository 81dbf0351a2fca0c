import hashlib
from collections import defaultdict

from snowmart.llm import exact_dedup, queries
from tests.llm.corpus import documents, odd_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_groups_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in queries.exact_copies(spark, sf001).collect()) == expected(rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in exact_dedup.copy_groups(docs).collect()) == expected(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({e[1] for e in expected(rows)})


def test_hot_group_and_null_ids(spark):
    docs = documents(spark, [(i, "same") for i in range(2000)] + [(None, "same"), (None, "alone"), (None, "alone")])
    kept = exact_dedup.drop_copies(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("alone", None), ("same", 1999)]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.copy_groups(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
