from snowmart.llm import language, queries
from tests.llm.corpus import documents, odd_documents


def test_held_out_accuracy(spark, sf001):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 150
    assert sum(r.lang_pred == docs[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)


ENGLISH = "the weather was good and they walked through the old town with their friends"
RUSSIAN = "погода была хорошая и они гуляли по старому городу вместе с друзьями"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt"


def small_model(spark):
    """A model of three languages, fitted on sentences made up for the test."""
    return language.fit(documents(spark, [
        (i, text, lang, None, None) for i, (text, lang) in enumerate([(ENGLISH, "en"), (RUSSIAN, "ru"), (GERMAN, "de"), (None, "en"), ("x", None)])]))


def test_spans_of_mixed_text(spark):
    text = f"{ENGLISH}. {RUSSIAN}! {GERMAN} {GERMAN}"
    row = language.identify(documents(spark, [(1, text)]), small_model(spark)).first()
    assert [s.lang for s in row.spans] == ["en", "ru", "de"]
    assert text[row.spans[1].start:row.spans[1].end] == RUSSIAN
    assert row.lang_pred == "de" and 0.4 < row.score < 0.6


def test_odd_and_empty(spark):
    docs, model = odd_documents(spark), small_model(spark)
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    for r in docs.collect():
        has_letters = any(c.isalpha() for c in r.text or "")
        assert (rows[r.doc_id].lang_pred == "und") == (not has_letters), r.text
    kept = language.keep_known(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 1, 2, 3)").count() == 0
    assert kept.count() == sum(any(c.isalpha() for c in r.text or "") for r in docs.collect())
    assert language.identify(documents(spark, []), model).count() == 0
    untrained = language.fit(documents(spark, []))
    assert language.identify(docs, untrained).where("lang_pred = 'und'").count() == docs.count()
