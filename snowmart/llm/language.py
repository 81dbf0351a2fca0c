"""Languages of documents and of the passages inside them.

The model holds, for every learned language, log-likelihoods of letter
trigrams and the scripts it is written in. A word's script narrows the languages
that it can belong to; its trigrams score those. Viterbi decoding over a
document's words, with a penalty for every switch of language, then labels
each word, so a quoted sentence becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import row_key, to_tasks, without_rows

UNKNOWN = "und"
MAX_TRAINING_DOCS = 2000  # labelled documents of each language that the model is fitted on
FEATURES = 1 << 16
SWITCH_PENALTY = 12.0
WORD_LIMIT = 6.0  # the most that one word can speak for or against a language
PART_CHARS = 4 << 20

#: First code points of scripts; a script reaches to the next entry.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xE00, 0xE80, 0x10A0, 0x1100,
                          0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0])
SCRIPT_OF = np.array(["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "other", "devanagari", "indic",
                      "thai", "other", "georgian", "hangul", "other", "latin", "greek", "other", "kana", "other", "han",
                      "other", "hangul", "other"])
SCRIPTS = sorted(set(SCRIPT_OF.tolist()))
_SCRIPT_NUMBER = np.array([SCRIPTS.index(s) for s in SCRIPT_OF], dtype=np.uint8)


@dataclass
class LanguageModel:
    """``scores[l, f]``: log-likelihood of trigram bucket f in language l; ``writes[l, s]``: whether it uses script s."""

    languages: list[str]
    scores: np.ndarray
    writes: np.ndarray


@dataclass
class _Words:
    """Words of a run of texts: document, begin and end (characters of the document), trigram buckets, script."""

    doc: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    buckets: np.ndarray
    script: np.ndarray


def _words(texts: list[str]) -> _Words:
    """Runs of letters, with one trigram bucket for each letter, neighbours included."""
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) + 2 for t in texts])
    known, which = np.unique(codes, return_inverse=True) if len(codes) < 4096 else _distinct(codes)
    chars = [chr(c) for c in known]
    letters = np.array([c.isalpha() for c in chars])
    lower = np.array([ord(c.lower()[0]) if a else 32 for c, a in zip(chars, letters)], dtype=np.uint32)
    is_letter, low = letters[which], lower[which]
    first = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    last = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    mixed = (low[:-2] * np.uint32(0x9E3779B1) + low[1:-1]) * np.uint32(0x85EBCA77) + low[2:]
    buckets = ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int32)[is_letter[1:-1]]
    size = last - first
    doc = np.searchsorted(np.cumsum(lengths), first, side="right")
    origin = (np.cumsum(lengths) - lengths)[doc] + 1
    script = _SCRIPT_NUMBER[np.searchsorted(SCRIPT_STARTS, codes[first], side="right") - 1]
    return _Words(doc, first - origin, last - origin, np.cumsum(size) - size, buckets, script)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """np.unique of code points, by a table instead of sorting."""
    seen = np.zeros(0x110000, dtype=bool)
    seen[codes] = True
    known = np.flatnonzero(seen)
    table = np.zeros(0x110000, dtype=np.int32)
    table[known] = np.arange(len(known))
    return known, table[codes]


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn from the rows with a language and a text.

    Of a language with more than about ``max_docs`` rows, a part chosen by a
    hash of the id is used. Counts are added up by Spark; the driver gets
    one row for each language and trigram bucket.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("draw"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros((0, len(SCRIPTS)), bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1_000_000, 1_000_000 * max_docs // n + 1))])
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            for lang in set(langs.tolist()):
                words = _words(batch.column(1).filter(pa.array(langs == lang)).to_pylist())
                found = totals.setdefault(lang, np.zeros(FEATURES + len(SCRIPTS), np.int64))
                found[:FEATURES] += np.bincount(words.buckets, minlength=FEATURES)
                found[FEATURES:] += np.bincount(words.script, minlength=len(SCRIPTS))
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                             names=["lang", "feature", "n"])

    counts = drawn.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((len(languages), FEATURES + len(SCRIPTS)))
    table[[languages.index(x) for x in counts["lang"]], counts["feature"]] = counts["n"]
    grams, scripts = table[:, :FEATURES] + 0.2, table[:, FEATURES:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= 0.01 * scripts.sum(axis=1, keepdims=True).clip(1))


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    out = np.empty((len(words.doc), len(model.languages)), np.float32)
    for i, scores in enumerate(model.scores):
        out[:, i] = np.add.reduceat(scores[words.buckets], words.first)
    out = np.clip(out - out.max(axis=1, keepdims=True), -WORD_LIMIT, 0)
    candidate = model.writes[:, words.script].T
    return np.where(candidate | ~candidate.any(axis=1, keepdims=True), out, -WORD_LIMIT)


def _viterbi(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best language of every word, for all documents side by side.

    ``sizes`` holds the words of each document, none of them 0. Every step
    handles one word of each document that is long enough.
    """
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # documents with more than t words
    stay = np.zeros(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int16)
    value = scores[begins].copy()
    for t in range(1, len(active)):
        k = active[t]
        at, now = begins[:k] + t, value[:k]
        top = now.max(axis=1, keepdims=True) - SWITCH_PENALTY
        best[at] = now.argmax(axis=1)
        stay[at] = now >= top
        value[:k] = np.maximum(now, top) + scores[at]
    state = value.argmax(axis=1)
    label = np.zeros(len(scores), dtype=np.int16)
    label[begins + sizes - 1] = state
    for t in range(len(active) - 1, 0, -1):
        at = begins[:active[t]] + t
        now = label[at]
        label[at - 1] = np.where(stay[at, now], now, best[at])
    return label


def _label(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    """Main language, its share and the spans of each text."""
    n = len(texts)
    langs, share, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in texts]
    words = _words(texts)
    if not len(words.doc) or not model.languages:
        return langs, share, spans
    present, sizes = np.unique(words.doc, return_counts=True)
    label = _viterbi(_word_scores(words, model), sizes)
    letters = np.zeros((n, len(model.languages)))
    np.add.at(letters, (words.doc, label), words.end - words.begin)
    top = letters.argmax(axis=1)
    share[present] = letters.max(axis=1)[present] / letters.sum(axis=1)[present]
    head = np.flatnonzero(np.append(True, (np.diff(words.doc) != 0) | (np.diff(label) != 0)))
    tail = np.append(head[1:], len(label)) - 1
    for doc in present.tolist():
        langs[doc] = model.languages[top[doc]]
    for doc, a, b, lang in zip(words.doc[head].tolist(), words.begin[head].tolist(), words.end[tail].tolist(), label[head].tolist()):
        spans[doc].append({"start": a, "end": b, "lang": model.languages[lang]})
    return langs, share, spans


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score, spans.

    ``spans`` covers the words in order, each span in one language, with
    character offsets; ``lang_pred`` is the language of most letters and
    ``score`` their share. Without letters (also NULL and empty texts), or
    with an empty model, it is ``und`` with score 0 and no spans.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = to_tasks(docs.sparkSession, model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            group = np.cumsum([len(t) for t in texts]) // PART_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    langs, share, spans = _label(texts[a:b], model)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[a:b], pa.array(langs), pa.array(share), pa.array(spans, pa.list_(span))],
                        names=["doc_id", "lang_pred", "score", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def keep_known(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in no learned language, all columns unchanged.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    unknown = identify(keyed, model, "key").where(F.col("lang_pred") == UNKNOWN).select("doc_id")
    return without_rows(docs, row_key(id_col, text_col), unknown)
