import hashlib

from snowmart.llm import fill_in_middle, queries
from tests.llm.corpus import documents, odd_documents


def reference(doc_id, text):
    """Form, lengths and output of one document, by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, made):
    rows = fill_in_middle.restore(made).collect()
    texts = sorted(((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()), key=str)
    assert sorted(((r.doc_id, r.restored) for r in rows), key=str) == texts
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=str) == sorted(
        ((d, len(t), *reference(d, t)) for d, t in texts), key=str)


def test_outputs_and_the_way_back(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs, fill_in_middle.fill_in_middle(docs))
    row = queries.middle_filling(spark, sf001).where("form = 'spm'").first()
    text = docs.where(f"doc_id = {row.doc_id}").first().text
    assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_documents(spark):
    docs = odd_documents(spark)
    check(docs, fill_in_middle.fill_in_middle(docs))
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(documents(spark, []))).count() == 0


def test_markers_in_texts(spark):
    # Made-up texts that hold markers, parts of markers, or characters of several bytes at every cut.
    texts = ["<P", ">S><", "a <M> b", "<S>", "<<P>>", "日本😀é" * 3, "<P", "P>", "<", ">"] * 12
    docs = documents(spark, list(enumerate(texts)))
    check(docs, fill_in_middle.fill_in_middle(docs))
    assert {r.form for r in fill_in_middle.fill_in_middle(docs).collect()} == {"plain", "psm", "spm"}
