"""Near copies of documents: a Jaccard join over word shingles by chosen paths.

A document is the set of its runs of five words. Sets are split again and again
on sampled tokens: a path picks one or two positions of the documents' minhash
signatures, and documents with the same token there share the next node. The
picks depend on the path alone, so every document finds its nodes on its
own and only short rows meet. Two sets of similarity s share a token with
probability s, and a node branches 1.25 times on average, which balances the
similarity 0.8: after four splits such a pair still shares a node in 57 of 100
runs, and six runs find it in 99 of 100. Similar sets are found more surely still.

Documents that meet in a node are compared by signature bits, and those that look
similar, directly or through others, form a group. Within a group the full sets of
all pairs are compared, so every link is checked and counted once. Nodes and groups
of any size are compared whole: a large one is dealt into blocks, and every pair of
blocks is compared on its own. Comparisons return one row a document, not one a
pair. Linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import filter_bits, key_filter, stored, with_membership, without_rows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SIGNATURE = 512  # tokens of a minhash signature; one bit of each is compared
RUNS = 6
SPLITS = 4
BLOCK = 1024  # documents of a node or group compared at once with as many others
BLOCK_SHINGLES = 1 << 21  # and about so many shingles
FEW = 16  # documents up to which the holders of a shingle are paired one by one
BATCH_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that scatters them (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and how many each has.

    Words are separated by white space and compared in lower case. A text of
    one to four words is one shingle; NULL and blank texts have none.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = words.flatten()
    lengths[pc.equal(pc.utf8_trim_whitespace(pc.fill_null(texts, "")), "").to_numpy(zero_copy_only=False)] = 0
    flat = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in flat.dictionary.to_pylist()] or [0], dtype=np.uint64)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    padded = np.zeros(len(doc) + (SHINGLE_WORDS - 1) * len(lengths) + SHINGLE_WORDS, np.uint64)
    padded[np.arange(len(doc)) + (SHINGLE_WORDS - 1) * doc] = hashes[flat.indices.to_numpy()]
    size = len(padded) - SHINGLE_WORDS + 1
    total = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        total = total * _BASE + padded[i:i + size]
    count = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    begin = np.cumsum(lengths + SHINGLE_WORDS - 1) - lengths - SHINGLE_WORDS + 1
    owner = np.repeat(np.arange(len(lengths)), count)
    at = np.arange(len(owner)) + np.repeat(begin - np.cumsum(count) + count, count)
    found = _mix(total[at])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.append(True, (np.diff(found) != 0) | (np.diff(owner) != 0))[:len(found)]
    return found[first], np.bincount(owner[first], minlength=len(lengths))


def _signatures(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of SIGNATURE tokens for each set; two sets agree in each with the probability of their similarity.

    A token is the smallest hash among the shingles dealt to its position. A
    position that got none takes the smallest of all shingles, hashed anew for it.
    """
    out = np.zeros((len(sizes), SIGNATURE), np.uint64)
    seeds = _mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * _BASE)
    position = (found % np.uint64(SIGNATURE)).astype(np.int64)
    ends = np.cumsum(sizes)
    for row, (a, b) in enumerate(zip(ends - sizes, ends)):
        own, at = found[a:b], position[a:b]
        out[row, at[::-1]] = own[::-1]  # the hashes are sorted, so the smallest is written last
        empty = np.flatnonzero(np.bincount(at, minlength=SIGNATURE) == 0)
        if b > a and len(empty):
            out[row, empty] = _least(own, seeds[empty])
    return _mix(out)


def _least(own: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(own), 4096):
        mixed = (own[i:i + 4096, None] ^ seeds) * np.uint64(0xBF58476D1CE4E5B9)
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    return least


def _nodes(signatures: np.ndarray, runs: int, splits: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each set reaches after ``splits`` splits in every run: rows and nodes."""
    n = len(signatures)
    row = np.tile(np.arange(n), runs)
    path = np.repeat(_mix(np.arange(1, runs + 1, dtype=np.uint64)), n)
    for _ in range(splits):
        drawn = _mix(path + _BASE)
        twice = drawn % np.uint64(4) == 0
        first = (drawn >> np.uint64(8)) % np.uint64(SIGNATURE)
        second = (drawn >> np.uint64(32)) % np.uint64(SIGNATURE)
        picked = np.concatenate([first, second[twice]]).astype(np.int64)
        row, path = np.concatenate([row, row[twice]]), np.concatenate([path, path[twice]])
        path = _mix(path ^ _mix(signatures[row, picked] + picked.astype(np.uint64)))
    return row, path


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about BATCH_BYTES of text in the second column."""
    lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_BYTES)) + 1).tolist(), len(lengths)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.view(np.int64)))


def _sketches(docs: DataFrame, runs: int, splits: int) -> DataFrame:
    """doc_id, fingerprint of the shingle set (NULL without words), its size, signature bits and nodes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole):
                found, sizes = shingles(batch.column(1).cast(pa.string()))
                sums = np.append(np.uint64(0), np.cumsum(_mix(found), dtype=np.uint64))
                ends = np.cumsum(sizes)
                fingerprint = sums[ends] - sums[ends - sizes]
                signatures = _signatures(found, sizes)
                bits = np.packbits((signatures & np.uint64(1)).astype(np.uint8), axis=1)
                row, node = _nodes(signatures, runs, splits)
                order = np.argsort(row, kind="stable")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(fingerprint.view(np.int64), mask=sizes == 0), pa.array(sizes),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                    _lists(node[order], np.bincount(row, minlength=len(sizes)))],
                    names=["doc_id", "fingerprint", "size", "bits", "nodes"])

    return docs.mapInArrow(sketch, "doc_id long, fingerprint long, size long, bits binary, nodes array<long>")


# ------------------------------------------------------------------- comparison

def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every row of ``a`` to every row of ``b``, estimated from signature bits."""
    differing = np.zeros((len(a), len(b)), np.uint16)
    for i in range(a.shape[1]):
        differing += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
    return 1 - 2 * differing.astype(np.float32) / SIGNATURE


def _shared(flat: np.ndarray, sizes: np.ndarray, split: int, start: int) -> np.ndarray:
    """How many shingles each of the first ``split`` sets shares with each set from ``start`` on, for places i < j."""
    n = len(sizes)
    order = np.argsort(flat, kind="stable")
    values, holder = flat[order], np.repeat(np.arange(n), sizes)[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    number = np.cumsum(new) - 1
    held = np.bincount(number)[number]
    few = (held > 1) & (held <= FEW)
    shared = np.zeros((n, n), np.float32)
    which, of = number[few], holder[few]
    for d in range(1, min(n, FEW)):
        same = which[d:] == which[:-d]
        np.add.at(shared, (of[:-d][same], of[d:][same]), 1)
    shared = shared[:split, start:]
    many = held > FEW
    column, of = np.cumsum(new[many]) - 1, holder[many]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((n, int(column[b - 1]) - first + 1), np.float32)
        has[of[a:b], column[a:b] - first] = 1
        shared += has[:split] @ has[start:].T
    return shared


def _tiled(rows: DataFrame, key: str, large: DataFrame) -> DataFrame:
    """``rows`` dealt so that any two with one ``key`` meet in one tile: adds ``tile`` and ``side``.

    ``large`` has the keys of many rows and the number of blocks to deal each
    into. A tile is one block, all of side 0, or two blocks, of sides 1 and 2.
    """
    dealt = rows.join(F.broadcast(large), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
    own, blocks = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("blocks")

    def tile(other: Column) -> Column:
        number = F.when(blocks == 1, F.col(key)).otherwise(F.xxhash64(F.col(key), F.least(own, other), F.greatest(own, other)))
        return F.struct(number.alias("tile"), F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"))

    tiles = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), tile)).alias("t")
    dealt = dealt.select(tiles, *[c for c in rows.columns if c != key]).select("t.*", *[c for c in rows.columns if c != key])
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, "tile").sortWithinPartitions("tile", "side", "doc_id")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, int, int]]]]:
    """Batches of whole tiles, with the tiles of two rows or more: begin, end, ``split`` and ``start``.

    The first ``split`` rows of a tile are to be compared with those from ``start`` on.
    """
    def found(batch: pa.RecordBatch, cuts: np.ndarray) -> list[tuple[int, int, int, int]]:
        side, out = batch.column(1).to_numpy(), []
        some = np.flatnonzero(np.diff(cuts) > 1)
        for a, b in zip(cuts[some].tolist(), cuts[some + 1].tolist()):
            first = int(np.searchsorted(side[a:b], 2)) if side[a] else 0
            if not side[a]:
                out.append((a, b, b - a, 0))
            elif 0 < first < b - a:
                out.append((a, b, first, first))
        return out

    rest = None
    for batch in batches:
        if batch.num_rows:
            whole = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            cuts = np.append(0, np.flatnonzero(np.diff(whole.column(0).to_numpy())) + 1)
            rest = whole.slice(int(cuts[-1]))
            yield whole.slice(0, int(cuts[-1])), found(whole, cuts)
    if rest is not None:
        yield rest, found(rest, np.array([0, rest.num_rows]))


def _linked(alike: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j in a tile of the pairs that ``alike`` marks."""
    i, j = np.nonzero(alike)
    once = i < j + start
    return i[once], j[once] + start


def _tops(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the highest that the links i, j lead to."""
    top = np.arange(n)
    while True:
        high, after = np.maximum(top[i], top[j]), top.copy()
        np.maximum.at(after, i, high)
        np.maximum.at(after, j, high)
        after = after[after]
        if (after == top).all():
            return top
        top = after


def _edges(doc: str, top: str) -> list[Column]:
    return [F.least(doc, top).alias("a"), F.greatest(doc, top).alias("b")]


def _candidates(sketches: DataFrame, least: float) -> DataFrame:
    """Pairs a < b that connect all documents that meet in a node and look similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _tiles(batches):
            ids = batch.column(2).to_numpy()
            bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(ids), SIGNATURE // 64)
            docs, tops = [ids[:0]], [ids[:0]]
            for a, b, split, start in tiles:
                i, j = _linked(_agreement(bits[a:a + split], bits[a + start:b]) >= least, start)
                if len(i):
                    top = _tops(i, j, b - a)
                    linked = np.flatnonzero(top != np.arange(b - a))
                    docs.append(ids[a + linked])
                    tops.append(ids[a + top[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)), pa.array(np.concatenate(tops))], names=["doc_id", "top"])

    members = sketches.select(F.explode("nodes").alias("node"), "doc_id", "bits")
    large = members.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1")
    return _tiled(members, "node", large).mapInArrow(compare, "doc_id long, top long").select(*_edges("doc_id", "top")).distinct()


def _compared(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of each group compared on their full shingle sets: doc_id, n, top.

    ``members`` has doc_id, group, copies and size. Over the rows of a document,
    ``n`` adds up the copies of all sets similar enough, and ``top`` leads to them.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole):
                found, sizes = shingles(batch.column(1).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found, sizes)], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _tiles(batches):
            ids, copies = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            flat = batch.column(4).flatten().to_numpy()
            sizes = pc.list_value_length(batch.column(4)).to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(sizes))
            out = [(ids[:0], ids[:0], ids[:0])]
            for a, b, split, start in tiles:
                size = sizes[a:b]
                shared = _shared(flat[ends[a]:ends[b]], size, split, start)
                i, j = _linked(shared >= similarity * (size[:split, None] + size[None, start:] - shared), start)
                n = np.bincount(i, copies[a + j], b - a) + np.bincount(j, copies[a + i], b - a)
                linked = np.flatnonzero(n)
                out.append((ids[a + linked], n[linked].astype(np.int64), ids[a + _tops(i, j, b - a)[linked]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["doc_id", "n", "top"])

    bits = filter_bits(members.count())
    wanted = with_membership(docs, "doc_id", key_filter(members, "doc_id", bits), bits, "wanted").where("wanted")
    full = wanted.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    large = members.groupBy("group").agg(F.least(blocks, F.count(F.lit(1))).alias("blocks")).where("blocks > 1")
    rows = members.join(full, "doc_id").dropDuplicates(["doc_id"]).select("group", "doc_id", "copies", "shingles")
    return _tiled(rows, "group", large).mapInArrow(compare, "doc_id long, n long, top long")


# ---------------------------------------------------------------------- classes

def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``top``, the largest id that its links lead to, for every id in links a < b.

    Links are rewired in rounds, first to the largest neighbour of each id,
    then among its smaller ones, until every class is a star around its
    largest id. No class is ever gathered in one place.
    """
    edges, before = stored(links.distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        top = both.groupBy("a").agg(F.greatest(F.max("b"), F.col("a")).alias("top"))
        large = both.where("b < a").join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        highest = large.groupBy("a").agg(F.max("b").alias("top"))
        small = large.join(highest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("top").alias("b")), F.struct(F.col("b").alias("a"), F.col("top").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a < b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = edges.select(F.col("a").alias("doc_id"), F.col("b").alias("top"))
    return tops.unionByName(edges.select(F.col("b").alias("doc_id"), F.col("b").alias("top")).distinct())


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                      runs: int = RUNS, splits: int = SPLITS) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    ``class_id`` is the largest id among the documents that links of at least
    ``similarity`` connect. ``n_links`` counts the other documents that a
    document is linked to, those with the same shingles included. NULL and blank
    texts are alone in their class, with no links. Ids are whole numbers; of
    rows that repeat an id, each is reported. A row with a NULL id is alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(texts, runs, splits), "sketches")
    usable = sketches.where("fingerprint is not null and doc_id is not null")
    groups = usable.groupBy("fingerprint").agg(F.max("doc_id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
    groups = stored(groups, "equal-sets")
    own = groups.select(F.col("fingerprint").alias("f"), F.col("group_id").alias("doc_id"), "copies")
    single = stored(usable.join(own, "doc_id").where("fingerprint = f").drop("f", "fingerprint").dropDuplicates(["doc_id"]), "distinct-sets")
    spread = 3 * 2 * (0.9 * 0.1 / SIGNATURE) ** 0.5  # three standard errors of a similarity read from the bits
    alike = connected(_candidates(single, similarity - spread)).withColumnRenamed("top", "group")
    members = stored(alike.join(single.select("doc_id", "copies", "size"), "doc_id"), "candidates")
    links = stored(_compared(texts, members, similarity), "links")
    tops = connected(links.where("doc_id <> top").select(*_edges("doc_id", "top"))).select(F.col("doc_id").alias("group_id"), "top")
    degree = links.groupBy(F.col("doc_id").alias("group_id")).agg(F.sum("n").alias("n"))
    classes = groups.join(tops, "group_id", "left").join(degree, "group_id", "left").select(
        "fingerprint", F.coalesce("top", "group_id").alias("top"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    member = F.col("doc_id").isNotNull()
    return sketches.select("doc_id", F.when(member, F.col("fingerprint")).alias("fingerprint")).join(
        classes, "fingerprint", "left").select(
        "doc_id", F.coalesce("top", "doc_id").alias("class_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the largest id of every class, all columns unchanged."""
    classes = near_copy_classes(docs, id_col, text_col)
    return without_rows(docs, F.col(id_col), classes.where("doc_id < class_id").select("doc_id"))
