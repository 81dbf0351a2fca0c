import hashlib
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from snowmart.llm import piece_tokens, queries
from tests.llm.corpus import documents, odd_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def reference(texts):
    """Ids and decoded texts of the library itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = model.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    return ids, model.decode(ids)


def found(rows):
    return [np.frombuffer(r.ids, "<u4").tolist() for r in rows], [r.text for r in rows]


def test_every_text_as_the_library_encodes_and_decodes_it(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ids, texts = reference(docs.values())
    expected = {(d, len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
                for d, i, t in zip(docs, ids, texts)}
    assert {tuple(r) for r in queries.piece_ids(spark, sf001).collect()} == expected


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, MODEL), MODEL).orderBy("doc_id", "n_tokens").collect()
    assert found(rows) == reference([r.text for r in docs.orderBy("doc_id").collect()])
    assert piece_tokens.decode_pieces(piece_tokens.encode_pieces(documents(spark, []), MODEL), MODEL).count() == 0


def test_random_white_space_and_marks():
    # Made-up texts of characters at which a cut could change the pieces.
    random.seed(5)
    texts = ["".join(random.choices([" ", "\n", "a", "▁", "é", "the", "\t", "日", "😀", ".", "<0x41>", "</s>"], k=n % 13)) for n in range(4000)]
    tokens = piece_tokens.PieceTokens(MODEL)
    ids, lengths = tokens.encode(pa.array(texts))
    expected, decoded = reference(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected
    assert tokens.decode(ids.astype(np.int64), lengths).to_pylist() == decoded


def test_ids_cut_inside_a_character_decode_as_in_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    runs = [model.encode("a 🜁 b")[:4], [], model.encode("plain")]
    rows = [(i, len(r), bytearray(np.array(r, "<u4").tobytes())) for i, r in enumerate(runs)]
    made = spark.createDataFrame(rows, "doc_id long, n_tokens long, ids binary")
    made = made.unionByName(made.limit(1).select(F.lit(9).cast("long").alias("doc_id"), "n_tokens", F.lit(None).cast("binary").alias("ids")))
    texts = [r.text for r in piece_tokens.decode_pieces(made, MODEL).orderBy("doc_id").collect()]
    assert texts == [model.decode(r) if r else "" for r in runs] + [""]
