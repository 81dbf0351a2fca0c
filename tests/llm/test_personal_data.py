import hashlib
import re

from pyspark.sql import functions as F

from snowmart.llm import personal_data, queries
from tests.llm.corpus import documents, odd_documents


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def brute(text):
    return {k: [m.span() for m in re.finditer(p, text or "") if check(m[0])] for k, (p, check) in PLAIN.items()}


def test_certain_spans_of_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.document_personal_data(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    found_secrets = 0
    for r in rows:
        spans = brute(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(len(s) for s in spans.values())
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        secrets = {m.span() for m in re.finditer(r"(?<=password=)\w+|AKIA\w{16}|(?<=token = \")\w+", texts[r.doc_id])}
        added = {tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("secret")}
        found_secrets += len(secrets & added) - len(secrets ^ added) * 0.5
    assert found_secrets > 0


#: Made up for the test: no address, number or card here belongs to anyone.
TRICKY = [
    "a@b.c_d@e.f x@y z@w.q.r. %a@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 0000255.1.1.1", "v1.2.3 10.0.0.1.",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 41111111111111111111111", "é😀 +1 (784) 555-8120 4111111111111111 +12 3",
    "+1........2 +(1)23456789 ++4912345678", "12 4111111111111111", "4111  1111111111111111-", "1 " * 20_000, "9" * 100_000,
    "a." * 50_000 + "@b.c", "+1" + "(" * 50_000, "1.1." * 3000,
]


def test_tricky_texts(spark):
    rows = list(enumerate(TRICKY))
    found = personal_data.find_personal_data(documents(spark, rows), personal_data.SpanJudge()).collect()
    for r in found:
        assert {k: [tuple(s) for s in r[k]] for k in PLAIN} == brute(TRICKY[r.doc_id]), TRICKY[r.doc_id][:60]


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    judge = personal_data.fit(docs)
    rows = personal_data.find_personal_data(docs, judge).collect()
    assert len(rows) == docs.count() and all(not r.email for r in rows if r.doc_id < 5)
    assert personal_data.find_personal_data(documents(spark, []), personal_data.fit(documents(spark, []))).count() == 0


def test_every_document_takes_part_in_fitting(spark):
    """Secrets in a few of many documents are learned from. All numbers and passwords are made up for the test."""
    rare = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) >= 500_000) & (F.col("doc_id") % 300 == 0)
    docs = spark.range(45_000).withColumnRenamed("id", "doc_id").withColumn("text", F.when(
        rare, F.concat(F.lit("password="), F.left(F.md5(F.col("doc_id").cast("string")), F.lit(20)))).otherwise(
        F.concat(F.lit("part 77"), F.col("doc_id") + 1_000_000, F.lit(" in stock"))))
    judge = personal_data.fit(docs)
    assert judge.trees
    found = personal_data.find_personal_data(docs.where(rare), judge)
    assert found.where(F.size("secret") == 1).count() > 0.9 * found.count() > 0
