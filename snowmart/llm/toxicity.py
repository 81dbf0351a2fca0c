"""Toxicity of documents from a learned lexicon that also catches misspellings.

Labelled documents give the lexicon: words, and stems that inflected words begin
with, which occur in toxic documents and hardly ever in clean ones. The lexicon
forms a trie. Levenshtein automata intersected with it, for one edit after the
first letter of words of five letters or more, become one deterministic automaton,
through which all words of a text run side by side.

Each hit is weighed by its context: within quotation marks it may only report
what someone said, while hits close to each other are rather abuse. A logistic
regression over these counts, fitted on the same documents, gives the score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import to_tasks

MAX_TRAINING_DOCS = 3000  # labelled documents of each class that the model is fitted on
END = "$"  # closes a whole word in the lexicon; an entry without it is a stem
FUZZY_LETTERS = 5
CONTEXT_CHARS = 120
QUOTES = re.compile('["“”„«»]')
NEAR_WORDS = 20
FEATURES = ("exact", "exact_quoted", "misspelled", "misspelled_quoted", "densest")
PART_CHARS = 8 << 20


# ------------------------------------------------------------------- automaton

class Automaton:
    """All words within the lexicon's edits, as a table of state by letter. State 0 is dead.

    ``grade`` tells for each state what a word that ends there is: 2 an entry, 1 a misspelled one, 0 neither.
    """

    def __init__(self, lexicon: list[str]):
        letters = sorted({c for w in lexicon for c in w} - {END})
        self.letters = np.zeros(0x10000, np.int16)  # 0: no letter of the lexicon
        for i, c in enumerate(letters, 1):
            self.letters[ord(c) & 0xFFFF] = i
        children, fuzzy = {"": set()}, set()
        for word in lexicon:
            for i in range(len(word)):
                children.setdefault(word[:i], set()).add(word[i])
                children.setdefault(word[:i + 1], set())
            if word[-1] == END and len(word) > FUZZY_LETTERS:
                fuzzy.update(word[:i] for i in range(1, len(word) + 1))
        stems = {w for w in lexicon if w[-1] != END}

        def skips(places: set) -> frozenset:
            """With the places reached by leaving out a letter of the entry."""
            more = {(n + c, 1) for n, e in places if e == 0 and n for c in children[n] if c != END and n + c in fuzzy}
            return frozenset(p for p in places | more if p[1] == 0 or (p[0], 0) not in places)

        def step(places: frozenset, letter: str) -> frozenset:
            out = set()
            for node, edits in places:
                if node in stems and edits == 0:
                    return frozenset({(node, 0)})
                if letter in children[node]:
                    out.add((node + letter, edits))
                if edits == 0 and node:
                    out |= {(node + c, 1) for c in children[node] if c != END and node + c in fuzzy}
                    out |= {(node, 1)} & {(n, 1) for n in fuzzy}
            found = next((p for p in out if p[0] in stems and p[1] == 0), None)
            return frozenset({found}) if found else skips({p for p in out if p[1] == 0 or p[0] in fuzzy})

        start = frozenset({("", 0)})
        number, queue, table = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(letters) + 1)}
        while queue:
            places = queue.pop()
            row = []
            for letter in ["\0", *letters]:
                after = step(places, letter)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            table[number[places]] = row
        self.table = np.array([table[i] for i in range(len(number))], dtype=np.int32)
        self.grade = np.zeros(len(number), np.int8)
        for places, i in number.items():
            ended = [e for n, e in places if (n in stems and e == 0) or END in children[n]]
            self.grade[i] = 2 - min(ended) if ended else 0

    def run(self, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The grade of every word: letters ``codes[first:first + sizes]``, in lower case."""
        state = np.ones(len(first), np.int32)
        active, t = np.arange(len(first)), 0
        while len(active):
            letter = self.letters[codes[first[active] + t] & 0xFFFF]
            state[active] = self.table[state[active], letter]
            t += 1
            active = active[(sizes[active] > t) & (state[active] > 0)]
        return self.grade[state]


# --------------------------------------------------------------------- features

def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as code points, first letter and length of each word, and where each text begins."""
    codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = np.zeros(0x110000, dtype=np.uint32)  # 0 for what is no letter
    lower[codes] = 1
    known = np.flatnonzero(lower)
    lower[known] = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in known]
    codes = lower[codes]
    letter = codes > 0
    first = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    last = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    lengths = np.array([len(t) + 1 for t in texts])
    return codes, first, last - first, 1 + np.cumsum(lengths) - lengths


def _features(texts: list[str], automaton: Automaton) -> tuple[np.ndarray, list[list[dict]]]:
    """Counts of the hits in each text, by FEATURES, and the hits."""
    counts, hits = np.zeros((len(texts), len(FEATURES))), [[] for _ in texts]
    codes, first, sizes, begins = _letters(texts)
    grade = automaton.run(codes, first, sizes)
    words = np.flatnonzero(grade)
    docs = np.searchsorted(begins, first[words], side="right") - 1
    recent: dict[int, list[int]] = {}
    for word, doc in zip(words.tolist(), docs.tolist()):
        text, start = texts[doc], int(first[word] - begins[doc])
        end = start + int(sizes[word])
        quoted = bool(QUOTES.search(text, max(0, start - CONTEXT_CHARS), start)) and bool(QUOTES.search(text, end, end + CONTEXT_CHARS))
        counts[doc, (0 if grade[word] == 2 else 2) + quoted] += 1
        if not quoted:
            near = recent[doc] = [w for w in recent.get(doc, []) if word - w < NEAR_WORDS] + [word]
            counts[doc, 4] = max(counts[doc, 4], len(near))
        hits[doc].append({"start": start, "end": end, "misspelled": bool(grade[word] == 1), "quoted": quoted})
    return np.log1p(counts), hits


# --------------------------------------------------------------------- training

@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: np.ndarray  # one for each feature, then the constant


def _entries(text: str) -> dict[str, int]:
    """Every whole word of a text and every beginning of three letters or more, with a bit for the words before it."""
    found: dict[str, int] = {}
    before = ""
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        if 3 <= len(word) <= 40:
            bit = 1 << zlib.crc32(before.encode()) % 63
            for entry in (word + END, *(word[:i] for i in range(3, len(word) + 1))):
                found[entry] = found.get(entry, 0) | bit
        before = word
    return found


def _varied(n: int, before: int) -> bool:
    """Whether ``n`` occurrences follow different words, as they don't in copies of one document."""
    return before.bit_count() >= 0.6 * 63 * (1 - np.exp(-n / 63))


def _lexicon(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> list[str]:
    """Entries that mark toxic documents, each as long as it can be without losing occurrences.

    The whole words that begin with a stem stay beside it, so that their misspellings are found too.
    """
    strong = {}
    for entry, k in toxic.items():
        c = clean.get(entry, 0)
        expected = (k + c) * n_toxic / (n_toxic + n_clean)
        evidence = 2 * (k * np.log(k / expected) + (c * np.log(c / (k + c - expected)) if c else 0))
        if evidence >= 25 and c <= 0.002 * n_clean and k / n_toxic >= 50 * c / max(n_clean, 1):
            strong[entry] = k
    longer: dict[str, int] = {}
    for entry, k in strong.items():
        for i in range(3, len(entry)):
            longer[entry[:i]] = max(longer.get(entry[:i], 0), k)
    kept: set[str] = set()
    for entry in sorted(strong, key=lambda e: (len(e), e)):
        if longer.get(entry, 0) < 0.95 * strong[entry] and not any(entry[:i] in kept for i in range(3, len(entry))):
            kept.add(entry)
    words = {w for w in toxic if w[-1:] == END and len(w) > FUZZY_LETTERS and any(w[:i] in kept for i in range(3, len(w)))}
    return sorted(kept | words)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights by Newton's method; the constant comes last and is not shrunk."""
    x = np.column_stack([x, np.ones(len(x))])
    w, shrink = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    shrink[-1, -1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - shrink @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + shrink, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text", id_col: str = "doc_id",
        max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn lexicon and weights from documents labelled 0 or 1; those without label or text are left out.

    Of a class with more than about ``max_docs`` labels, a part chosen by a hash
    of the id is used. These few labels are broadcast to the documents. Word counts are added up by Spark; the driver gets those of
    entries in at least 1 % of the toxic documents, and the counts of hits of
    the drawn documents.
    """
    rows = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic"), F.xxhash64(id_col).alias("draw"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], np.append(np.zeros(len(FEATURES)), 20.0 if sizes.get(1) else -20.0))
    share = {k: min(1.0, max_docs / n) for k, n in sizes.items()}
    limit = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000
    few = rows.where(F.pmod("draw", F.lit(1_000_000)) < limit).select("label_id", "toxic")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    drawn = texts.join(F.broadcast(few), F.col("doc_id") == F.col("label_id")).select("toxic", "text")

    def count(of: int, wanted: set[str] | None):
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, before = Counter(), Counter()
            for batch in batches:
                for text in batch.column(1).to_pylist():
                    found[""] += 1
                    for entry, bits in _entries(text).items():
                        if wanted is None or entry in wanted:
                            found[entry] += 1
                            before[entry] |= bits
            yield pa.RecordBatch.from_arrays([
                pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()),
                pa.array([before[e] for e in found], pa.int64())], names=["entry", "n", "before"])

        return drawn.where(F.col("toxic") == of).mapInArrow(partial, "entry string, n long, before long").groupBy(
            "entry").agg(F.sum("n").alias("n"), F.bit_or("before").alias("before"))

    least = max(3, int(0.01 * sizes[1] * share[1]))
    frequent = count(1, None).where((F.col("n") >= least) | (F.col("entry") == "")).collect()
    toxic = Counter({r["entry"]: r["n"] for r in frequent if not r["entry"] or _varied(r["n"], r["before"])})
    clean = Counter({r["entry"]: r["n"] for r in count(0, set(toxic)).collect()})
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    if not n_toxic or not n_clean:
        return ToxicityModel([], np.append(np.zeros(len(FEATURES)), -20.0))
    lexicon = _lexicon(toxic, clean, n_toxic, n_clean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(lexicon)
        for batch in batches:
            values, _ = _features(batch.column(1).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in values.T]], names=["toxic", *FEATURES])

    seen = drawn.mapInArrow(measure, "toxic int, " + ", ".join(f"{f} double" for f in FEATURES)).groupBy(
        "toxic", *FEATURES).count().toPandas()
    weight = seen["count"] / seen["toxic"].map(share)
    weight *= seen["count"].sum() / weight.sum()
    return ToxicityModel(lexicon, _logistic(seen[list(FEATURES)].to_numpy(), seen["toxic"].to_numpy(), weight.to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score, hits.

    ``score`` is between 0 and 1, higher for likelier toxic texts; ``hits``
    lists the places of lexicon entries, with whether they are misspelled or
    quoted. NULL and empty texts score as texts without hits.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = to_tasks(docs.sparkSession, model)
    hit = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("misspelled", pa.bool_()), ("quoted", pa.bool_())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        automaton = Automaton(model.lexicon)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // PART_CHARS)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    values, hits = _features(texts[a:b], automaton)
                    z = values @ model.weights[:-1] + model.weights[-1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[a:b], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))), pa.array(hits, pa.list_(hit))],
                        names=["doc_id", "score", "hits"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, "
                                  "hits array<struct<start:int,end:int,misspelled:boolean,quoted:boolean>>")
