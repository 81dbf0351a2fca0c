import os
import zlib

import numpy as np

from snowmart.llm import queries, token_file
from snowmart.session import work_path
from tests.llm.corpus import documents, odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_coding_round_trip():
    rng = np.random.default_rng(1)
    for top in (1, 2, 300, 50_000, 2**40, 2**61, 2**64 - 1):
        lengths = rng.integers(0, 700, 30)
        values = rng.integers(0, top, int(lengths.sum()), dtype=np.uint64, endpoint=True)
        values[rng.random(len(values)) < 0.3] = 0
        words, doc_words, offsets = token_file.pack(values, lengths)
        assert (token_file.unpack(words, lengths, doc_words, offsets) == values).all()
        assert doc_words.sum() == len(words)
    zeros, _, _ = token_file.pack(np.zeros(1280), [1280])
    assert len(zeros) == 20  # 120 and 8 ids in each block


def reference(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_every_text_as_the_tokenizer_encodes_it(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in queries.token_ids(spark, sf001).collect()) == reference(rows)


def test_odd_texts_and_ids(spark):
    docs, path = odd_documents(spark), work_path(spark, "test-token-file")
    token_file.write_token_file(docs, path, VOCABULARY)
    rows = token_file.read_token_file(spark, path).collect()
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows) == reference(texts)
    assert all(zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_empty_table(spark):
    path = work_path(spark, "test-token-file")
    token_file.write_token_file(documents(spark, []), path, VOCABULARY)
    assert token_file.read_token_file(spark, path).count() == 0
