import hashlib
import re

from snowmart.llm import decontamination as dec
from snowmart.llm import queries
from tests.llm.corpus import documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def pairs(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def got(rows):
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}


def test_matches_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    rows = queries.benchmark_contamination(spark, sf001).collect()
    assert got(rows) == brute(pairs(docs, "doc_id", "text"), pairs(items, "item_id", "text"))
    assert any(r.contaminated for r in rows)


def test_short_items_offsets_and_overlaps(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, "Alpha, beta!"), (2, long), (3, None), (4, "..."), (None, "zeta"), (5, "beta")], "item_id long, text string")
    text = f"x ALPHA -- beta; y {long} zeta"
    docs = documents(spark, [(1, text), (2, None), (3, "alpha gamma"), (4, " ".join(["no"] * 30) + " beta")])
    rows = {r.doc_id: r for r in dec.benchmark_hits(docs, items).collect()}
    assert got(rows.values()).keys() == {1, 2, 3, 4}
    assert rows[1].items == ["1", "2", "5"] and rows[1].n_hit == 23
    assert [text[s.start:s.end] for s in rows[1].spans] == ["ALPHA -- beta", f"{long} zeta"]
    assert not rows[2].contaminated and rows[4].n_hit == 1 and not rows[4].contaminated
    assert sorted(r.doc_id for r in dec.drop_contaminated(docs, items).collect()) == [2, 3, 4]


def test_odd_and_empty(spark):
    items = spark.createDataFrame([(1, "one two three"), (1, "word word")], "item_id long, text string")
    docs = odd_documents(spark)
    rows = dec.benchmark_hits(docs, items).collect()
    assert len(rows) == docs.count()
    assert got(rows) == brute(pairs(docs, "doc_id", "text"), pairs(items, "item_id", "text"))
    assert dec.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert dec.benchmark_hits(documents(spark, []), items).count() == 0


def test_several_automata_find_what_one_finds(spark, sf001):
    docs, items = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")
    size = items.selectExpr("sum(octet_length(text))").first()[0]
    one, many = dec.benchmark_hits(docs, items), dec.benchmark_hits(docs, items, automaton_bytes=size // 3)
    assert sorted(many.collect(), key=str) == sorted(one.collect(), key=str)


def test_a_clean_row_stays_when_a_contaminated_one_has_its_id(spark):
    items = spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")
    docs = documents(spark, [(None, "alpha beta"), (None, "clean"), (7, "alpha beta too"), (7, "clean too")])
    assert {r.text for r in dec.drop_contaminated(docs, items).collect()} == {"clean", "clean too"}
