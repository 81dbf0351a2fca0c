import re

from snowmart.llm import line_dedup, queries
from tests.llm.corpus import documents, odd_documents


def brute(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        hit = set()
        for i in range(len(lines)):
            for n in range(1, min(3, len(lines) - i) + 1):
                window = tuple(x.strip(" ") for x in lines[i:i + n])
                if n == 3 or sum(len(re.findall(r"\S+", x, re.ASCII)) for x in window) > 50:
                    if window in seen:
                        hit |= set(range(i, i + n))
                    seen.add(window)
        out[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in hit), sorted(hit)
    return out


def test_matches_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.text, r.removed) for r in queries.repeated_passages(spark, sf001).collect()}
    assert got == brute(rows)


def test_overlaps_merge_and_first_stays(spark):
    passage = "p1\np2\np3\np4\np5"
    docs = documents(spark, [(1, f"a\n{passage}\nb"), (2, f"{passage}\nc"), (3, f"d\n{passage}"), (4, "p1\np2"), (5, None), (6, "z\nz\nz\nz\nz")])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"a\n{passage}\nb", 0), 2: ("c", 5), 3: ("d", 5), 4: ("p1\np2", 0), 5: (None, 0), 6: ("z", 4)}


def test_long_passages_of_one_or_two_lines(spark):
    long, half, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("l", 51), ("h", 26), ("s", 50)))
    rows = [(1, long), (2, f"a\n{long}"), (3, f"{half}\n{half.upper()}"), (4, f"{half}\n{half.upper()}\nb"), (5, short), (6, short),
            (7, f"{long}\nc"), (8, f"{long}\nc\nd"), (9, half)]
    got = {r.doc_id: (r.text, r.removed) for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == brute(rows)
    assert [got[i][1] for i in range(1, 10)] == [[], [1], [], [0, 1], [], [], [0], [0, 1], []]


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_rows_with_one_id_keep_their_own_lines(spark):
    passage = "\n".join(["a line", "another line", "a third line"])
    docs = documents(spark, [(1, passage), (2, f"{passage}\nend"), (2, "own\nlines\nonly\nhere"), (None, "x\ny\nz"), (None, "k\nl\nm")])
    texts = sorted(r.text for r in line_dedup.drop_repeated_lines(docs).collect())
    assert texts == sorted([passage, "end", "own\nlines\nonly\nhere", "x\ny\nz", "k\nl\nm"])
