"""Documents that contain passages of benchmark items.

Every 13 consecutive words of a benchmark item form a window; an item of fewer
words is one window. All windows go into one Aho-Corasick automaton over
word numbers, and each document's words run through it once. Word positions
found that way are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import row_key, to_tasks, without_rows

WINDOW_WORDS = 13
MIN_SHARE = 20  # a document is contaminated when at least one word in 20 is hit
AUTOMATON_BYTES = 4 << 20  # benchmark text in one automaton, which takes about 100 times the memory

#: A word in the original text: ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of a text in UTF-8: A-Z in lower case, other ASCII characters that are no word characters as blanks.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))

RESULT = ("doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "items array<string>, spans array<struct<start:int,end:int>>")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, in order; none for NULL."""
    return text.encode("utf-8", "replace").translate(_NORMAL).split() if text else []


class Windows:
    """The automaton over all windows, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                holders = found.setdefault(words[i:i + WINDOW_WORDS], set())
                if item_id is not None:
                    holders.add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, holders in found.items():
            self.automaton.add_word(window, (len(window), holders))
        self.empty = not found
        if found:
            self.automaton.make_automaton()

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ranges of hit words (end exclusive), and the items found."""
        if self.empty or not words:
            return [], set()
        get = self.numbers.get
        runs, items = [], set()
        for last, (length, holders) in self.automaton.iter(tuple([get(w, 0) for w in words])):
            items |= holders
            start = last + 1 - length
            while runs and start <= runs[-1][1]:  # a longer window can begin before earlier ranges
                start = min(start, runs.pop()[0])
            runs.append((start, last + 1))
        return runs, items


def _char_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    bounds = np.array([m.span() for m in WORD.finditer(text)])
    return [{"start": int(bounds[a, 0]), "end": int(bounds[b - 1, 1])} for a, b in runs]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """One row per document: word counts, the items found, and where.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the ids of items with occurring windows, sorted as strings, and
    ``spans`` gives the hit passages in characters of the original text. A
    document is contaminated when it has a hit and at least one word in 20
    is hit. NULL and empty texts have no words and are clean; an item with a
    NULL id still marks words but is not listed. Rows that repeat an id are
    each judged by their own text; other columns are ignored.

    A benchmark of more than ``automaton_bytes`` of text is dealt to several
    automata of about that size. The documents are then searched once for each,
    and what the searches found is put together by document.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    automata = max(1, -(-size // automaton_bytes))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = RESULT.format(id_type=texts.schema["doc_id"].dataType.simpleString())
    if automata == 1:
        sent = to_tasks(docs.sparkSession, [tuple(r) for r in items.collect()])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = Windows(sent())
            for batch in batches:
                words = map(words_of, batch.column(1).to_pylist())
                yield _judged(batch, ((len(w), *windows.search(w)) for w in words))

        return texts.mapInArrow(scan, schema)

    keyed = texts.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(automata))
    parts = [_passages(keyed.select("key", "text"), items.where(part == k)) for k in range(automata)]
    found = reduce(DataFrame.unionByName, parts).groupBy("key").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))
            yield _judged(batch, ((len(words_of(text)), _merged([(r["begin"], r["end"]) for r in runs or ()]), names or ())
                                  for text, runs, names in found))

    return keyed.join(found, "key", "left").select("doc_id", "text", "runs", "items").mapInArrow(put_together, schema)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(runs):
        if out and begin <= out[-1][1]:
            begin, end = out[-1][0], max(end, out.pop()[1])
        out.append((begin, end))
    return out


def _passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """key, runs of hit words and items of the ``texts`` (key, text) that hold a window of ``items``."""
    sent = to_tasks(texts.sparkSession, [tuple(r) for r in items.collect()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(sent())
        for batch in batches:
            found = [(k, *windows.search(words_of(t))) for k, t in zip(*(c.to_pylist() for c in batch.columns))]
            found = [(k, [{"begin": a, "end": b} for a, b in runs], list(names)) for k, runs, names in found if runs]
            kinds = [pa.string(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names=["key", "runs", "items"])

    return texts.mapInArrow(search, "key string, runs array<struct<begin:int,end:int>>, items array<string>")


def _judged(batch: pa.RecordBatch, found: Iterable[tuple[int, list[tuple[int, int]], Iterable[str]]]) -> pa.RecordBatch:
    """The result rows of a batch of doc_id and text, from the number of words, hit words and items of each text."""
    rows = []
    for text, (n_words, runs, items) in zip(batch.column(1).to_pylist(), found):
        hit, names = sum(b - a for a, b in runs), sorted(items)
        rows.append((n_words, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                     hit > 0 and MIN_SHARE * hit >= n_words, names, _char_spans(text, runs) if runs else []))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    return pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]], names=[
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "spans"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents, all columns unchanged; each row is judged by its own text."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = benchmark_hits(keyed, benchmark, "key").where("contaminated").select("doc_id")
    return without_rows(docs, row_key(id_col, text_col), found)
