"""Arrow batches of texts as numpy arrays of bytes, and token ids remembered for each distinct word."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 6 << 20  # text worked on at once
KEPT_WORDS = 800_000  # about 150 MB


def parts(batch: pa.RecordBatch, column: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes in ``column``; a longer value is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it; NULL has none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """The values that lie in ``data`` between ``offsets`` (counted in its items), without a copy."""
    ends = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins, and where the last ends."""
    return np.append(0, np.cumsum(lengths))


def gather_runs(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all items of the runs that start at ``begins``, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` gave first in this Python process; Spark uses a process for many tasks in turn."""
    kept = sys.modules.setdefault("snowmart_worker_state", types.ModuleType("snowmart_worker_state")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


class WordIds:
    """Token ids of words: each distinct word is encoded once and its ids are looked up from then on.

    Beyond ``KEPT_WORDS`` words all are forgotten and encoded again when they
    come back, so memory is bounded and results stay the same.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and how many each has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.known)
        if len(self.known) + place.null_count > KEPT_WORDS:
            self._clear()
            place = pa.nulls(len(distinct), pa.int32())
        if place.null_count:
            new = distinct.filter(place.is_null())
            found = self.encode(new.to_numpy(zero_copy_only=False).tolist())
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(lengths))
        place = np.asarray(place).astype(np.int64)[coded.indices.to_numpy()]
        sizes = self.begins[place + 1] - self.begins[place]
        return self.ids[gather_runs(self.begins[place], sizes)], sizes
