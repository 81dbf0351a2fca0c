"""Token ids of whole documents in a compact, ordered file format.

A token file is a Parquet folder with one row per document in ascending id
order: the number of ids, the ids in Simple-8b words, and the word at which each
block of 128 ids starts. A word is a 64-bit little-endian integer whose top
four bits select how many ids it packs and how wide each is. Ids too wide for
60 bits take two words with selector 0, the low half first. Block offsets let a
reader decode many documents at once, or one block alone.
"""

from __future__ import annotations

import codecs
import gc
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowmart.llm.batches import WordIds, from_bytes, kept_in_worker, offsets_of, parts, text_bytes

BLOCK = 128
END_ID = 0
#: Ids in a word and bits of each, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([32, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD = np.uint64((1 << 60) - 1)


# ------------------------------------------------------------------ word coding

def _bit_lengths(values: np.ndarray) -> np.ndarray:
    high = (values >> np.uint64(32)).astype(np.float64)
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most of the ids from there on."""
    bits = _bit_lengths(values)
    best = np.where(bits > 60, 0, 15).astype(np.uint8)
    widest, reach = bits, 1  # the widest of the next ``reach`` ids
    for selector in range(14, 0, -1):
        count = int(COUNTS[selector])
        step = count - reach
        moved = np.zeros_like(widest)
        moved[:max(len(widest) - step, 0)] = widest[step:]
        widest, reach = np.maximum(widest, moved), count
        best[widest <= WIDTHS[selector]] = selector
    return best


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of consecutive documents.

    Returns all words, the number of words of each document, and for each
    block, document after document, its first word counted from the document's.
    """
    values, lengths = values.astype(np.uint64), np.asarray(lengths, dtype=np.int64)
    blocks = -(-lengths // BLOCK)
    doc_of_block = np.repeat(np.arange(len(lengths)), blocks)
    in_doc = np.arange(len(doc_of_block)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begins = np.repeat(np.cumsum(lengths) - lengths, blocks) + in_doc * BLOCK
    ends = np.minimum(begins + BLOCK, np.repeat(np.cumsum(lengths), blocks))
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64), np.zeros(0, np.uint32)
    best = _selectors(values)
    starts = np.zeros(len(values), dtype=bool)
    at, until = begins, ends
    while len(at):  # one word of every block at a time
        starts[at] = True
        at = at + COUNTS[best[at]]
        more = at < until
        at, until = at[more], until[more]
    first = np.flatnonzero(starts)
    selector = best[first]
    slot = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    width = np.repeat(WIDTHS[selector], np.diff(np.append(first, len(values))))
    words = np.bitwise_or.reduceat(values << (slot * width).astype(np.uint64), first) | selector.astype(np.uint64) << np.uint64(60)
    taken = np.where(selector == 0, 2, 1)
    place = np.cumsum(taken) - taken
    if (selector == 0).any():
        out = np.zeros(int(taken.sum()), np.uint64)
        out[place] = words
        wide = selector == 0
        raw = values[first[wide]]
        out[place[wide]], out[place[wide] + 1] = raw & np.uint64(0xFFFFFFFF), raw >> np.uint64(32)
        words = out
    block_word = place[np.searchsorted(first, begins)]
    total = np.append(block_word, len(words))
    doc_first = np.append(0, np.cumsum(blocks))
    doc_words = total[doc_first[1:]] - total[doc_first[:-1]]
    offsets = block_word - np.repeat(total[doc_first[:-1]], blocks)
    return words, doc_words, offsets.astype(np.uint32)


def unpack(words: np.ndarray, lengths: np.ndarray, doc_words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` coded, document after document."""
    lengths, doc_words = np.asarray(lengths, dtype=np.int64), np.asarray(doc_words, dtype=np.int64)
    if not len(words):
        return np.zeros(0, np.uint64)
    blocks = -(-lengths // BLOCK)
    first = offsets.astype(np.int64) + np.repeat(np.cumsum(doc_words) - doc_words, blocks)
    in_doc = np.arange(len(first)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    size = np.minimum(np.repeat(lengths, blocks) - in_doc * BLOCK, BLOCK)
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    escape = np.flatnonzero(selector == 0)
    count[escape[1::2]] = 0  # the high halves
    n_words = np.diff(np.append(first, len(words)))
    before = np.cumsum(count) - count
    in_block = before - np.repeat(before[first], n_words)
    count = np.minimum(count, np.repeat(size, n_words) - in_block)
    slot = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    width = np.repeat(WIDTHS[selector], count)
    mask = (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)
    values = (np.repeat(words & _PAYLOAD, count) >> (slot * width).astype(np.uint64)) & mask
    if len(escape):
        at = (np.cumsum(count) - count)[escape[::2]]
        values[at] = words[escape[::2]] | words[escape[1::2]] << np.uint64(32)
    return values


# ------------------------------------------------------------------ tokenization

def _byte_chars() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_CHARS = _byte_chars()
PLAIN_WORD = re.compile(r"[ \n]?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u0400-\u0481]+")
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
PUNCTUATION = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])
#: Bytes that surely begin a character other than white space; no white space lies beyond ASCII but after these four.
BEGINS_WORD = np.array([0x20 < b < 0x7F or b >= 0xC0 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


class WordTokens:
    """Token ids of texts by a byte-level vocabulary, encoding each distinct word only once.

    The vocabulary's words take at most the last blank before them, a line end
    before a word stands alone, and letters and marks never meet. So a text can
    be cut before the last blank or line end in front of every word, and between
    a letter and a mark, and the pieces be encoded apart.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self._encode(["\n"])[0]
        self.words = WordIds(self._encode_words)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word: letters alone go straight to the vocabulary's merges, others through all steps."""
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)]
        mapped = codecs.charmap_decode("\n".join(w.lstrip("\n") for w in plain).encode(), "strict", BYTE_CHARS)[0]
        merge = self.tokenizer.model.tokenize
        ids = {w: [t.id for t in merge(x)] for w, x in zip(plain, mapped.split(BYTE_CHARS[10]))}
        ids |= {w: self.newline + i for w, i in ids.items() if w[0] == "\n"}
        others = [w for w in words if w not in ids]
        ids |= zip(others, self._encode(others))
        return [ids[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has; none for NULL or empty ones."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # The vocabulary takes special strings out of a text first, so white space before them ends a text.
        whole = np.zeros(len(texts), dtype=bool)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if whole.any():
            return self._with_whole(texts, whole)
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & BEGINS_WORD[data[1:]]
        cut[np.maximum(offsets[1:] - 1, 0)] = False  # a text's last blank has no word after it
        cut[1:-1] |= LETTER[data[:-1]] & PUNCTUATION[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        ids, sizes = self.words.look_up(from_bytes(data, cuts))
        return ids, np.diff(offsets_of(sizes)[np.searchsorted(cuts, offsets)])

    def _with_whole(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, with the texts marked in ``whole`` encoded in one piece each."""
        ids, lengths = self.encode(texts.filter(pa.array(~whole)))
        cut = iter(np.split(ids, np.cumsum(lengths)[:-1]) if len(lengths) else [])
        rest = iter(self._encode(texts.filter(pa.array(whole)).to_pylist()))
        found = [np.array(next(rest) if w else next(cut), dtype=np.uint32) for w in whole]
        return np.concatenate(found), np.array([len(f) for f in found], dtype=np.int64)


# ------------------------------------------------------------------------- files

def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every whole text of ``docs``, end each with id 0, and write a token file.

    Documents are dealt to files by ranges of their id and sorted inside, so
    reading the files in order gives ascending ids; a NULL id comes first. NULL
    and empty texts have the end id alone. Repeated rows are all written.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the kept words hold no cycles, and going through them again and again costs a third of the time
        tokens = kept_in_worker(f"words {tokenizer_path}", lambda: WordTokens(tokenizer_path))
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in parts(whole, 1):
                found, lengths = tokens.encode(batch.column(1))
                lengths += 1
                ids = np.full(int(lengths.sum()), END_ID, dtype=np.uint32)
                text = np.ones(len(ids), dtype=bool)
                text[np.cumsum(lengths) - 1] = False
                ids[text] = found
                words, doc_words, offsets = pack(ids, lengths)
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(lengths), part, np.int32)), batch.column(0), pa.array(starts),
                    pa.array(lengths), from_bytes(words, offsets_of(doc_words), pa.binary()),
                    from_bytes(offsets, offsets_of(-(-lengths // BLOCK)), pa.binary())],
                    names=["part", "doc_id", "start", "n_tokens", "words", "blocks"])
        gc.enable()

    (texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part int, doc_id {kind}, start long, n_tokens long, words binary, blocks binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 32-bit integers. Without ``with_ids``
    every id is still decoded, but ``ids`` is left NULL.
    """
    rows = spark.read.parquet(path)
    by_part = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = by_part.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "words", "blocks")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts(whole, 3):
                lengths = batch.column(2).to_numpy()
                words, blocks = (b"".join(batch.column(i).to_pylist()) for i in (3, 4))
                doc_words = pc.binary_length(batch.column(3)).to_numpy() // 8
                ids = unpack(np.frombuffer(words, "<u8"), lengths, doc_words, np.frombuffer(blocks, "<u4")).astype("<u4")
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]
                values = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view(np.int32))
                ) if with_ids else pa.nulls(len(ends), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(2), pa.array(crc, pa.int64()),
                     values],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return placed.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, ids array<int>")
