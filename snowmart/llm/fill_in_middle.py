"""Fill-in-the-middle training texts: a text is cut in three and its parts change places.

The parts of a whole batch move at once. Every part has a displacement, the
distance from its place in the text to its place in the output. A difference
array holds the change of displacement where a part begins, its running sum
gives the displacement of every byte, and one scatter writes the outputs. The
way back finds the markers and gathers the bytes through the same sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowmart.llm.batches import from_bytes, offsets_of, parts, text_bytes

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
WIDTH = 3  # bytes of a marker
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _displacement(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of ``size`` bytes; part k starts at ``begins[k]`` and moves by ``shifts[k]``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, begins, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def _places(lengths: np.ndarray, spm: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers and parts begin in the output; columns are prefix, suffix, middle."""
    before = np.zeros_like(lengths)
    before[:, 0] = np.where(spm, lengths[:, 1] + WIDTH, 0)
    before[:, 1] = np.where(spm, 0, lengths[:, 0] + WIDTH)
    before[:, 2] = lengths[:, 0] + lengths[:, 1] + 2 * WIDTH
    markers = starts[:, None] + before
    return markers, markers + WIDTH


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, spm: np.ndarray, plain: np.ndarray) -> pa.Array:
    """Each text with markers and its parts in their new order; ``first`` and ``second`` count code points."""
    data, offsets = text_bytes(texts)
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # the first byte of every code point
    head = np.searchsorted(heads, offsets[:-1])
    a, b = (np.where(plain, offsets[1:], heads[np.minimum(head + np.where(plain, 0, cut), len(heads) - 1)]) for cut in (first, second))
    lengths = np.stack([a - offsets[:-1], offsets[1:] - b, b - a], axis=1)
    ends = offsets_of(np.diff(offsets) + np.where(plain, 0, len(MARKERS) * WIDTH))
    markers, places = _places(lengths, spm, ends[:-1])
    places[plain, 0] = ends[:-1][plain]
    places[plain, 1:] = places[plain, :1] + lengths[plain, :1]
    begins = np.stack([offsets[:-1], a, b], axis=1)  # in the text's order: prefix, middle, suffix
    shift = _displacement(begins.ravel(), (places[:, [0, 2, 1]] - begins).ravel(), len(data))
    out = np.empty(int(ends[-1]), dtype=np.uint8)
    out[np.arange(len(data)) + shift] = data
    for k, marker in enumerate(MARKERS):
        out[markers[~plain, k][:, None] + np.arange(WIDTH)] = np.frombuffer(marker.encode(), np.uint8)
    return from_bytes(out, ends)


def put_back(outputs: pa.Array, spm: np.ndarray, plain: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` was given, from its outputs and their forms alone."""
    data, ends = text_bytes(outputs)
    # A text with a marker of its own stays plain, so every other output holds each marker once.
    letters = np.isin(data[1:-1], np.frombuffer("".join(MARKERS).encode(), np.uint8)[1::WIDTH])
    found = np.flatnonzero((data[:-2] == ord("<")) & letters & (data[2:] == ord(">")))
    cut = np.flatnonzero(~plain)
    doc = np.searchsorted(ends, found, "right") - 1
    found = found[~plain[doc] & (found + WIDTH <= ends[doc + 1])].reshape(len(cut), len(MARKERS))
    markers = np.where(spm[cut, None], found[:, [1, 0, 2]], found)  # of prefix, suffix, middle
    stops = np.append(found[:, 1:], ends[1:][cut, None], axis=1)
    stops = np.where(spm[cut, None], stops[:, [1, 0, 2]], stops)
    offsets = offsets_of(np.diff(ends) - np.where(plain, 0, len(MARKERS) * WIDTH))
    sources = np.repeat(ends[:-1, None], len(MARKERS), axis=1)
    begins = np.repeat(offsets[:-1, None], len(MARKERS), axis=1)
    sources[cut] = markers[:, [0, 2, 1]] + WIDTH
    lengths = (stops - markers - WIDTH)[:, [0, 2]]
    begins[cut, 1] += lengths[:, 0]
    begins[cut, 2] += lengths.sum(axis=1)
    size = int(offsets[-1])
    return from_bytes(data[np.arange(size) + _displacement(begins.ravel(), (sources - begins).ravel(), size)], offsets)


def _draw(seed: int, id_col: str, number: int) -> Column:
    """The ``number``-th 32-bit value drawn for a document; it depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _by_batch(rows: DataFrame, text_at: int, name: str, work) -> DataFrame:
    """``rows`` with one more text column, made from the text at ``text_at`` and the column ``form``."""
    form_at, names = rows.columns.index("form"), [*rows.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, text_at):
                form = batch.column(form_at).to_numpy(zero_copy_only=False)
                made = work(batch, form == SPM, form == PLAIN)
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=names)

    return rows.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, {name} string")


def fill_in_middle(docs: DataFrame, seed: int = 1, cut_percent: int = 90, spm_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    A text of ``n`` code points is cut at two places drawn from ``seed`` and its
    id, so a repeated task gives the same output. ``cut_percent`` of the
    documents are cut, ``spm_percent`` of these with the suffix first. The
    others stay plain, and so do empty texts and those that hold a marker; their
    lengths are NULL. A NULL text counts as empty, a NULL id as an empty one.
    Repeated rows are all kept and come out alike; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains(text, F.lit(marker))
    stays = (text == "") | marked | (F.pmod(_draw(seed, id_col, 3), F.lit(100)) >= cut_percent)
    form = F.when(stays, PLAIN).when(F.pmod(_draw(seed, id_col, 4), F.lit(100)) < spm_percent, SPM).otherwise(PSM)
    drawn = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("n"),
                        form.alias("form"), *[_draw(seed, id_col, i).alias(f"draw{i}") for i in (1, 2)])
    cuts = [F.pmod(F.col(f"draw{i}"), F.col("n") + 1) for i in (1, 2)]
    rows = drawn.select("doc_id", "text", "n", "form", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))

    def work(batch: pa.RecordBatch, spm: np.ndarray, plain: np.ndarray) -> pa.Array:
        return rearrange(batch.column(1), batch.column(4).to_numpy(), batch.column(5).to_numpy(), spm, plain)

    cut = F.col("form") != PLAIN
    return _by_batch(rows, 1, "output", work).select(
        "doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"), "output")


def restore(made: DataFrame) -> DataFrame:
    """``made`` by :func:`fill_in_middle`, with the column ``restored``: the text rebuilt from output and form."""
    at = made.columns.index("output")
    return _by_batch(made, at, "restored", lambda batch, spm, plain: put_back(batch.column(at), spm, plain))
