from snowmart.llm import queries, toxicity
from tests.llm.corpus import documents, odd_documents


def grades(automaton, words):
    codes, first, sizes, _ = toxicity._letters([" ".join(words)])
    return dict(zip(words, automaton.run(codes, first, sizes).tolist(), strict=True))


def near(a, b):
    """Whether one edit after the first letter turns a into b."""
    if a[0] != b[0]:
        return False
    edits = {a[:i] + a[i + 1:] for i in range(1, len(a))}
    letters = set(b)
    edits |= {a[:i] + c + a[i + 1:] for i in range(1, len(a)) for c in letters}
    edits |= {a[:i] + c + a[i:] for i in range(1, len(a) + 1) for c in letters}
    return b in edits


def test_automaton_accepts_exactly_one_edit():
    import itertools
    entries = ["abcab$", "abbca$", "cab$", "bca"]
    automaton = toxicity.Automaton(entries)
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abcx", repeat=n)]
    for word, grade in grades(automaton, words).items():
        exact = word in ("abcab", "abbca", "cab") or word.startswith("bca")
        fuzzy = any(near(e, word) for e in ("abcab", "abbca"))
        assert grade == (2 if exact else 1 if fuzzy else 0), word


def test_automaton_finds_misspelled_words_of_a_stem():
    import itertools
    automaton = toxicity.Automaton(["abca", "abcab$", "abcacb$"])
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("abcx", repeat=n)]
    for word, grade in grades(automaton, words).items():
        fuzzy = any(near(e, word) for e in ("abcab", "abcacb"))
        assert grade == (2 if word.startswith("abca") else 1 if fuzzy else 0), word


def test_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    english = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").collect()}
    rows = queries.document_toxicity(spark, sf001).collect()
    tested = [r for r in rows if r.held_out and r.doc_id in labels and r.doc_id in english]
    assert len(tested) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in tested) >= 0.97 * len(tested)


#: Made up for the test: abusive and plain sentences with invented insults.
ABUSE = ["you {} get lost", "what a {} you are", "go away {} now", "shut up {} face", "such {} people here", "another {} again"]
PLAIN = ["the weather is fine today", "we walked to the market", "prices rose in spring", "she reads old letters"]


def small_model(spark, words=("blorfish", "grumwit")):
    rows = [(i, f"n{i} " + ABUSE[i % 6].format(f"{'abcdefghij'[i % 10] * (i // 10 + 1)} {words[i % 2]}"), 1) for i in range(60)]
    rows += [(100 + i, PLAIN[i % 4], 0) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))


def test_misspelled_and_quoted_words(spark):
    model = small_model(spark)
    texts = ["you grumwit", "you grumvit", 'he called it "a grumwit thing" back then', "a fine day", None, ""]
    rows = [r for _, r in sorted((r.doc_id, r) for r in toxicity.score_toxicity(documents(spark, list(enumerate(texts))), model).collect())]
    assert rows[0].score > 0.5 > rows[3].score == rows[4].score == rows[5].score
    assert rows[1].hits[0].misspelled and rows[2].hits[0].quoted and not rows[0].hits[0].quoted
    assert texts[2][rows[2].hits[0].start:rows[2].hits[0].end] == "grumwit"
    assert rows[2].score < rows[0].score


def test_misspelled_inflected_words(spark):
    model = small_model(spark, ("grumwit", "grumwits"))
    assert "grumwit" in model.lexicon
    texts = ["you grumvit", "you grumvits", "you grumwits", "you grumwitty"]
    rows = {r.doc_id: r.hits for r in toxicity.score_toxicity(documents(spark, list(enumerate(texts))), model).collect()}
    assert [[h.misspelled for h in rows[i]] for i in range(4)] == [[True], [True], [False], [False]]


def test_odd_and_empty(spark):
    docs = odd_documents(spark)
    assert toxicity.score_toxicity(docs, small_model(spark)).count() == docs.count()
    assert toxicity.score_toxicity(documents(spark, []), small_model(spark)).count() == 0
    unlabelled = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, unlabelled).where("score < 0.01").count() == docs.count()
