"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

1. Each text becomes the set of its word shingles; equal sets are one document
   from here on.
2. A signature of 40 MinHash symbols is cut into 8 chunks of 5. Of two
   signatures that differ in at most 15 symbols, some chunk differs in at most
   one, so the five ways to leave one symbol out of each chunk give 40 keys of
   which the pair shares at least one. Two sets right at a similarity of 0.85
   (0.80) miss every key with a chance of 5e-7 (2e-5).
3. Signatures that meet under a key and lie within a loose distance are tied
   into families by a spanning forest, never by all their pairs.
4. Inside each family the full shingle sets decide every link exactly. A family
   of many documents is cut into blocks, and each pair of blocks is a task.

Null texts and texts without words have no shingles and link with nothing. Rows
without an id have no result; dropping duplicates leaves them in place. Rows that
repeat an id count as one document in links, while a text that an earlier document
holds word for word goes alone. An empty table gives an empty one, and further
columns are kept unread, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Powers, mixed, shingle_sets
from wardline.llm.components import connected_components
from wardline.llm.shared import stored

CHUNKS, SYMBOLS = 8, 5
#: Symbols in which two signatures of one family may differ. A pair of
#: similarity 0.8 differs in 8 on average and in over 22 once in a million.
LOOSE = 22
#: Documents of a family compared at once.
BLOCK = 3000

_K = CHUNKS * SYMBOLS
_SEEDS = mixed(np.arange(1, 2 * _K + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_XOR, _ODD = _SEEDS[:_K, None], _SEEDS[_K:, None] | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols of a non-empty set."""
    least = np.full(_K, np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[None, part : part + 4096] ^ _XOR) * _ODD).min(axis=1))
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column(2), width, powers):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            described = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *described], ["doc_id", "text_hash", "n_shingles", "digest", "signature"])

    return run


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature under its 40 keys, with the low byte of each symbol."""
    for batch in batches:
        for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
            n = part.num_rows
            symbols = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(n, CHUNKS, SYMBOLS)
            low = symbols.reshape(n, _K).astype(np.uint8)
            keys = np.empty((n, CHUNKS, SYMBOLS), np.uint64)
            for left_out in range(SYMBOLS):
                rest = [s for s in range(SYMBOLS) if s != left_out]
                packed = sum(symbols[:, :, s].astype(np.uint64) << np.uint64(16 * i) for i, s in enumerate(rest))
                keys[:, :, left_out] = mixed(packed + (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SYMBOLS) + np.uint64(left_out)) * _SEEDS[0])
            order = np.repeat(np.arange(n), _K)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), part.column(0).take(pa.array(order)), pa.FixedSizeBinaryArray.from_buffers(pa.binary(_K), n * _K, [None, pa.py_buffer(low[order].tobytes())]).cast(pa.binary())], ["key", "doc_id", "low"])


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of whole groups from rows sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        if held:
            last = held[-1]
            if any(last.column(k)[last.num_rows - 1].as_py() != columns[k][0] for k in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) if batch.num_rows > 1 else []
        if len(change):
            cut = int(change[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest; ``near(x, others)`` tells which others link with x."""
    left = np.arange(1, n)
    stack, root = [0], 0
    while len(left):
        if not stack:
            stack, left = [int(left[0])], left[1:]
            continue
        x = stack.pop()
        hit = near(x, left) if len(left) else np.zeros(0, bool)
        for y in left[hit].tolist():
            yield x, y
            stack.append(y)
        left = left[~hit]


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *[p[k] for p in pairs]]) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties signatures under one key that lie within the loose distance."""
    for table in _groups(batches, 1):
        key, doc = table["key"].to_numpy(), table["doc_id"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        shared = np.flatnonzero(np.diff(starts) > 1)
        if not len(shared):
            continue
        low = table["low"].combine_chunks()
        low = np.frombuffer((low.chunk(0) if isinstance(low, pa.ChunkedArray) else low).cast(pa.binary(_K)).buffers()[1], np.uint8, len(key) * _K).reshape(-1, _K)
        beside = np.flatnonzero(key[1:] == key[:-1])
        close = (low[beside] != low[beside + 1]).sum(axis=1) <= LOOSE
        out = [(doc[beside[close]], doc[beside[close] + 1])]
        broken = np.unique(np.searchsorted(starts, beside[~close], "right") - 1)
        for g in broken[np.diff(starts)[broken] > 2]:
            own, ids = low[starts[g] : starts[g + 1]], doc[starts[g] : starts[g + 1]]
            found = np.array(list(_forest(len(ids), lambda x, left: (own[left] != own[x]).sum(axis=1) <= LOOSE)), np.int64).reshape(-1, 2)
            out.append((ids[found[:, 0]], ids[found[:, 1]]))
        yield _links(out)


def _shingled(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(4), width, powers)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())], ["family", "i", "j", "doc_id", "shingles"])

    return run


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links whose full sets share at least ``percent`` of their union."""

    def within(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), bool)

        def near(x: int, left: np.ndarray) -> np.ndarray:
            able = (100 * np.minimum(sizes[left], sizes[x]) >= percent * np.maximum(sizes[left], sizes[x])).nonzero()[0]
            hit = np.zeros(len(left), bool)
            marked[own := flat[starts[x] : starts[x + 1]]] = True
            if len(able) > len(sizes) // 8:
                common = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)[left[able]]
            else:
                common = np.array([marked[flat[starts[y] : starts[y + 1]]].sum() for y in left[able]], np.int64)
            marked[own] = False
            hit[able] = 100 * common >= percent * (sizes[left[able]] + sizes[x] - common)
            return hit

        found = np.array(list(_forest(len(ids), near)), np.int64).reshape(-1, 2)
        return ids[found[:, 0]], ids[found[:, 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 3):
            keys = np.stack([table[k].to_numpy() for k in ("family", "i", "j")])
            starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [keys.shape[1]]])
            ids, out = table["doc_id"].to_numpy(), []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].slice(a, b - a).to_pylist()]
                out.append(within(ids[a:b], sets))
            yield _links(out)

    return run


def _classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What :func:`near_duplicates` returns, with the ``text_hash`` of each row."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    hashed = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    described = stored(hashed.mapInArrow(_describe(width), "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"), "signatures")
    firsts = stored(described.where("digest is not null").groupBy("digest").agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id")).select("doc_id", "digest", "signature"), "distinct-sets")

    keyed = firsts.select("doc_id", "signature").mapInArrow(_keyed, "key long, doc_id long, low binary")
    tied = keyed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_families, "a long, b long")
    families = stored(connected_components(tied).select(F.col("node").alias("member"), F.col("component").alias("family")), "families")

    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    paired = families.join(blocks, "family").withColumn("own", own).select("family", "member", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = paired.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "member")
    # Merging keeps one plan at every size: members would else be broadcast while they are few.
    sets = placed.join(texts.hint("merge"), F.col("member") == F.col("doc_id")).select("family", "i", "j", "doc_id", "text").mapInArrow(_shingled(width), "family long, i int, j int, doc_id long, shingles binary")
    links = sets.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc_id").mapInArrow(_confirmed(percent), "a long, b long")
    merged = connected_components(links).select(F.col("node").alias("first_id"), "component")

    classes = firsts.select("digest", F.col("doc_id").alias("first_id")).join(merged, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    placed = described.select("doc_id", "text_hash", "n_shingles", "digest").join(classes, "digest", "left")
    return placed.select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` (whether it is that one)."""
    return _classes(docs, width, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that a kept one stands for; of rows with the same id and text one stays."""
    counted = _classes(docs, width, percent).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.min("kept").alias("_kept"), F.count("*").alias("_rows"))
    marked = stored(counted.where("not _kept or _rows > 1"), "duplicates")

    def joined(some: DataFrame, how: str) -> DataFrame:
        return docs.join(some, (docs["doc_id"] == some["_id"]) & (F.xxhash64(docs["text"]) == some["_hash"]), how)

    return joined(marked, "left_anti").union(joined(marked.where("_kept"), "left_semi").dropDuplicates(["doc_id", "text"]))
