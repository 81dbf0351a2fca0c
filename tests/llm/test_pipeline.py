"""The stages of the corpus pipeline together, and what tasks need of the library."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from snowmart.llm import language, toxicity
from tests.llm.corpus import documents
from tests.llm.test_language import small_model


def test_stages_keep_clean_documents_and_drop_the_others(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, sizes = given, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), f"test-{name}")
        assert docs.columns == given.columns
        sizes[name] = docs.count()
    assert given.count() >= sizes["language"] >= sizes["exact_dedup"] >= sizes["near_copies"] >= sizes["decontamination"] > 0
    assert sizes["exact_dedup"] == given.where("text rlike '[^\\\\W\\\\d_]'").select("text").distinct().count()
    packed = corpus_pipeline.run(spark, sf0001).select("doc_id").distinct()
    assert packed.exceptAll(docs.select("doc_id")).isEmpty() and packed.count() == sizes["decontamination"]


def test_rows_are_judged_by_their_own_text(spark):
    docs = documents(spark, [(None, "12 34"), (None, "the house and the garden"), (3, "..."), (3, "the garden")])
    assert {r.text for r in language.keep_known(docs, small_model(spark)).collect()} == {"the house and the garden", "the garden"}


@pytest.mark.parametrize("model", [language.LanguageModel, toxicity.ToxicityModel])
def test_models_reach_executors_without_the_package(model):
    sent = cloudpickle.dumps(model.__new__(model))
    code = "import pickle, sys; print(type(pickle.load(sys.stdin.buffer)).__name__)"
    done = subprocess.run([sys.executable, "-I", "-c", code], input=sent, capture_output=True, check=True)
    assert done.stdout.decode().strip() == model.__name__
