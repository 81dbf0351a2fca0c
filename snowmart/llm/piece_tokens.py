"""SentencePiece ids of whole texts, and the texts of such ids.

No piece of a usual vocabulary reaches from a word into the white space after
it. A text can then be cut before every run of blanks and before every line
end without changing its pieces. Each distinct word, with the blanks before
it, is segmented once, and the ids are joined by position. If a vocabulary has
pieces across words, whole texts take the place of the words.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowmart.llm.batches import WordIds, from_bytes, gather_runs, kept_in_worker, offsets_of, parts, text_bytes

MARK = "▁"  # stands for a blank in pieces
BLANK, LINE_END = 32, 10


class PieceTokens:
    """A SentencePiece model that keeps characters and blanks as they are and puts one blank before a text."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.cut_at_blanks = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.cut_at_lines = self.cut_at_blanks and not any("\n" in p for p in pieces)
        self.words = WordIds(self._segment)
        self.begin, self.end = self.model.bos_id(), self.model.eos_id()
        shown = [self._shown(i, p) for i, p in enumerate(pieces)]
        self.shown, self.shown_at = np.frombuffer(b"".join(shown), np.uint8), offsets_of(np.array([len(s) for s in shown]))
        self.marked = np.array([p.startswith(MARK) for p in pieces])

    def _shown(self, i: int, piece: str) -> bytes:
        if self.model.is_control(i):
            return b""
        if self.model.is_unknown(i):
            return " ⁇ ".encode()
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(MARK, " ").encode()

    def _segment(self, words: list[str]) -> list[list[int]]:
        """Ids of words that begin with a blank or a line end. The model adds a blank before each text."""
        found = self.model.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        blank = self.model.piece_to_id(MARK)
        return [[blank] if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(words, found)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with begin and end ids, one text after the other, and how many each has."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), MARK, " ")
        filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.binary_join_element_wise(" ", texts.filter(pa.array(filled)), ""))
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        if self.cut_at_blanks:
            cut[1:-1] |= (data[1:] == BLANK) & (data[:-1] != BLANK)
        if self.cut_at_lines:
            cut[:-1] |= data == LINE_END
        cuts = np.flatnonzero(cut)
        ids, sizes = self.words.look_up(from_bytes(data, cuts)) if len(data) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        lengths = np.full(len(texts), 2, dtype=np.int64)
        lengths[filled] += np.diff(offsets_of(sizes)[np.searchsorted(cuts, offsets)])
        ends = np.cumsum(lengths)
        out, inner = np.empty(int(lengths.sum()), np.uint32), np.ones(int(lengths.sum()), dtype=bool)
        out[ends - lengths], out[ends - 1] = self.begin, self.end
        inner[ends - lengths], inner[ends - 1] = False, False
        out[inner] = ids
        return out, lengths

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The text of each run of ids, as the model's own decoding gives it."""
        sizes = self.shown_at[ids + 1] - self.shown_at[ids]
        data = self.shown[gather_runs(self.shown_at[ids], sizes)]
        at, runs = offsets_of(sizes), offsets_of(lengths)
        offsets = at[runs]
        # The blank that the model puts before a text is not part of it: drop it from the first piece that shows anything.
        seen = np.append(np.flatnonzero(sizes), len(ids))
        first = seen[np.searchsorted(seen, runs[:-1])]
        extra = (first < runs[1:]) & np.append(self.marked[ids], False)[first]
        keep = np.ones(len(data), dtype=bool)
        keep[offsets[:-1][extra]] = False
        offsets = offsets - np.append(0, np.cumsum(extra))
        texts = from_bytes(data[keep], offsets)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # byte pieces that form no character, from cut or changed ids
            texts = pa.array([self.model.decode(ids[a:b].tolist()) for a, b in zip(runs, runs[1:])], pa.string())
        return texts


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (little-endian 32-bit integers in a binary).

    Ids are those of the sentencepiece library for the whole text, between the
    begin and end ids. NULL and empty texts have these two alone. Every row
    is kept, repeated ids and rows included; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the kept words hold no cycles
        tokens = kept_in_worker(f"pieces {model_path}", lambda: PieceTokens(model_path))
        for whole in batches:
            for batch in parts(whole, 1):
                ids, lengths = tokens.encode(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths), from_bytes(ids.astype("<u4"), offsets_of(lengths), pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])
        gc.enable()

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the decoded text in one more column; NULL ids give an empty text."""
    rows = encoded.select("doc_id", "n_tokens", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_in_worker(f"pieces {model_path}", lambda: PieceTokens(model_path))
        for whole in batches:
            for batch in parts(whole, 2, 4 << 20):
                column = pc.fill_null(batch.column(2), b"")
                ids = np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)
                texts = tokens.decode(ids, pc.binary_length(column).to_numpy() // 4)
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "n_tokens", "ids", "text"])

    return rows.mapInArrow(decode, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, text string")
