"""Removes lines that many documents share, from an index that documents can enter and leave.

The index counts, for every distinct line, the documents that hold it. These
exact counts lie in shards by line hash. Beside each shard lies a cuckoo filter
of its common lines, those in at least ``limit`` documents: 16 bits a line
instead of a count table. A filter may also accept a rare line, so each shard
lists the rare lines of the index that its filter accepts. Filter and list
together answer exactly for every indexed document.

Adding documents raises counts, removing them lowers counts again; lines that
cross the limit enter or leave their filter, which cuckoo filters allow. So a
line that only removed documents made common comes back. An update rewrites only
the shards of its lines and never reads earlier texts.

Lines compare by their text without ASCII white space at both ends and with
A-Z lower-cased, as 128-bit hashes. A line without other characters is never
common. Null texts are one empty line. Documents are told apart by row alone:
repeated rows count as documents of their own. An empty table gives an empty
index, which removes nothing. A very long text is split in one task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.shared import stored
from wardline.plans.state import VersionedState
from wardline.sources.tables import read_if_present

SPACES = b" \t\n\x0b\x0c\r"
#: Distinct lines that a new index puts in one shard.
SHARD_LINES = 1 << 20
#: Bytes of filters that tasks hold at once; more filters mean more passes over the texts.
FILTER_BYTES = 64 << 20
_BLANK = bytes(16)
_COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b", "documents", "before")])
_FILTERS = T.StructType([T.StructField("slots", T.BinaryType()), T.StructField("accepted_rare", T.BinaryType())])


def line_hashes(text: bytes) -> bytes:
    """16 bytes for each line; zeros for a line without characters to compare."""
    keys = (line.strip(SPACES).lower() for line in text.split(b"\n"))
    return b"".join([blake2b(k, digest_size=16).digest() if k else _BLANK for k in keys])


# ---- cuckoo filters -------------------------------------------------------------
# A filter is an array of 16-bit marks, four to a bucket. A line's mark lies in one
# of two buckets, each of which follows from the other and the mark.


def _places(b: np.ndarray, mask: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark and both buckets of each line, from the second half of its hash."""
    b = b.view(np.uint64)
    mark = np.maximum(b & np.uint64(0xFFFF), np.uint64(1))
    first = (b >> np.uint64(16)).astype(np.int64) & mask
    return mark.astype(np.uint16), first, first ^ (mark.astype(np.int64) * 0x5BD1E995 & mask)


def insert(slots: np.ndarray, b: np.ndarray) -> bool:
    """Adds lines to a filter; False when it is too full."""
    buckets = slots.reshape(-1, 4)
    wrap = len(buckets) - 1
    for mark, one, two in zip(*(v.tolist() for v in _places(b, wrap))):
        at = one if not buckets[one].all() else two
        for step in range(500):
            free = np.flatnonzero(buckets[at] == 0)
            if len(free):
                buckets[at, free[0]] = mark
                break
            # The bucket is full: the mark takes another's place, which moves to its own second bucket.
            j = (mark + step) & 3
            mark, buckets[at, j] = int(buckets[at, j]), mark
            at ^= mark * 0x5BD1E995 & wrap
        else:
            return False
    return True


def delete(slots: np.ndarray, b: np.ndarray) -> None:
    """Takes out lines that were added before."""
    buckets = slots.reshape(-1, 4)
    for mark, *two in zip(*(v.tolist() for v in _places(b, len(buckets) - 1))):
        k, j = next((k, j) for k in two for j in range(4) if buckets[k, j] == mark)
        buckets[k, j] = 0


def contains(slots: np.ndarray, b: np.ndarray, base: np.ndarray | int = 0, mask: np.ndarray | int | None = None) -> np.ndarray:
    """Which lines a filter accepts; ``base`` and ``mask`` choose among joined filters."""
    buckets = slots.reshape(-1, 4)
    mark, one, two = _places(b, len(buckets) - 1 if mask is None else mask)
    return ((buckets[base + one] == mark[:, None]) | (buckets[base + two] == mark[:, None])).any(axis=1)


def _filter_of(common: np.ndarray) -> np.ndarray:
    size = 4
    while 3.2 * size < len(common):
        size *= 2
    slots = np.zeros(4 * size, np.uint16)
    while not insert(slots, common):
        slots = np.zeros(2 * len(slots), np.uint16)
    return slots


def _refresh_filter(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Brings the filter of one shard up to date with the shard's counts."""

    def run(counts: pa.Table, old: pa.Table) -> pa.Table:
        a, b, now, before = (counts.column(c).to_numpy() for c in ("a", "b", "documents", "before"))
        common, was = now >= limit, before >= limit
        slots = np.frombuffer(old.column("slots")[0].as_py(), np.uint16).copy() if old.num_rows else None
        if slots is not None:
            delete(slots, b[was & ~common])
        if slots is None or not insert(slots, b[common & ~was]):
            slots = _filter_of(b[common])
        rare = ~common & (now > 0)
        rare[rare] = contains(slots, b[rare])
        shard = (counts if counts.num_rows else old).column("bucket")[:1].cast(pa.int32())
        return pa.table({"bucket": shard, "slots": [slots.tobytes()], "accepted_rare": [np.stack([a[rare], b[rare]], 1).tobytes()]})

    return run


# ---- texts ------------------------------------------------------------------------


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct line of a batch with the number of its documents."""
    for batch in batches:
        found = [np.unique(np.frombuffer(line_hashes(t or b""), "V16")) for t in batch.column(0).to_pylist()]
        keys, n = np.unique(np.concatenate(found or [np.zeros(0, "V16")]), return_counts=True)
        halves = keys.view(np.int64).reshape(-1, 2)
        real = halves.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(halves[real, 0]), pa.array(halves[real, 1]), pa.array(n[real])], ["a", "b", "n"])


class _Common:
    """The common lines of some shards, ready for lookups."""

    def __init__(self, shards: int, filters: list):
        self.shards, self.base, self.mask = shards, np.full(shards, -1), np.zeros(shards, np.int64)
        parts, at = [np.zeros(4, np.uint16)], 1
        for f in filters:
            parts.append(np.frombuffer(f.slots, np.uint16))
            self.base[f.bucket], self.mask[f.bucket] = at, len(parts[-1]) // 4 - 1
            at += len(parts[-1]) // 4
        self.slots = np.concatenate(parts)
        rare = b"".join(f.accepted_rare for f in filters)
        self.rare = {rare[i : i + 16] for i in range(0, len(rare), 16)}

    def __call__(self, hashes: bytes) -> np.ndarray:
        """Which of the lines are common in these shards."""
        halves = np.frombuffer(hashes, np.int64).reshape(-1, 2)
        shard = halves[:, 0] % self.shards
        found = np.flatnonzero((self.base[shard] >= 0) & halves.any(axis=1))
        found = found[contains(self.slots, halves[found, 1], self.base[shard[found]], self.mask[shard[found]])]
        common = np.zeros(len(halves), bool)
        common[[i for i in found.tolist() if hashes[16 * i : 16 * i + 16] not in self.rare]] = True
        return common


def _clean(common, column: str, names: list[str], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Marks common lines; the last pass removes all marked ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
            hashes = [line_hashes(t) for t in texts]
            drop, ends = common.value(b"".join(hashes)), np.cumsum([len(h) // 16 for h in hashes], dtype=np.int64)
            if "_marks" in batch.schema.names:
                drop |= np.frombuffer(b"".join(batch.column("_marks").to_pylist()), bool)
            marks = np.split(drop, ends[:-1]) if len(texts) else []
            made = {}
            if last:
                kept = [b"\n".join([x for x, d in zip(t.split(b"\n"), m.tolist()) if not d]) if m.any() else t for t, m in zip(texts, marks)]
                made = {column: pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": pa.array([len(m) for m in marks], pa.int64()), "n_dropped": pa.array([int(m.sum()) for m in marks], pa.int64())}
            else:
                made = {"_marks": pa.array([m.tobytes() for m in marks], pa.binary())}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in names], names)

    return run


@dataclass
class LineIndex:
    """Counts and filters of lines under ``path``, a folder in shared storage."""

    spark: SparkSession
    path: str
    limit: int = 10

    def _states(self, shards: int) -> tuple[VersionedState, VersionedState]:
        return VersionedState(self.spark, f"{self.path}/counts", _COUNTS, "a", shards), VersionedState(self.spark, f"{self.path}/filters", _FILTERS, "slots", shards)

    def _shards(self, lines: int | None = None) -> int | None:
        """The number of shards, chosen when the index gets its first lines."""
        kept = read_if_present(self.spark, f"{self.path}/shards", "shards int")
        if kept is None and lines:
            self.spark.range(1).select(F.lit(max(64, 2 * lines // SHARD_LINES)).cast("int").alias("shards")).write.parquet(f"{self.path}/shards")
            return self._shards()
        return kept.first()[0] if kept is not None else None

    def add(self, docs: DataFrame, column: str = "text") -> None:
        """Counts the lines of documents that enter the corpus."""
        self._update(docs, column, 1)

    def remove(self, docs: DataFrame, column: str = "text") -> None:
        """Takes back the lines of documents that leave it; they must have been added before."""
        self._update(docs, column, -1)

    def _update(self, docs: DataFrame, column: str, sign: int) -> None:
        found = docs.select(F.col(column).cast("binary")).mapInArrow(_counted, "a long, b long, n long")
        change = stored(found.groupBy("a", "b").agg((sign * F.sum("n")).alias("n")), "line-changes")
        shards = self._shards(change.count())
        if shards is None:
            return
        counts, filters = self._states(shards)
        self._refresh_filters(counts, filters)
        change = change.withColumn("bucket", F.pmod("a", F.lit(shards)).cast("int"))
        touched = sorted(r[0] for r in change.select("bucket").distinct().collect())
        if not touched:
            return
        old = counts.read(only=touched).select("bucket", "a", "b", "documents", F.col("documents").alias("before"))
        merged = old.union(change.select("bucket", "a", "b", "n", F.lit(0).cast("long"))).groupBy("bucket", "a", "b").agg(F.sum("documents").alias("documents"), F.sum("before").alias("before"))
        version = (counts.committed_version() or 0) + 1
        # A line that no document holds any longer stays for this version: its filter still has to forget it.
        counts.write_buckets(merged.where("documents > 0 or before > 0"), touched, version)
        counts.commit(touched, version)
        self._refresh_filters(counts, filters)

    def _refresh_filters(self, counts: VersionedState, filters: VersionedState) -> None:
        """Brings the filters up to the counts; also after a stop between the two."""
        behind = [c for c in counts.commits() if c[0] > (filters.committed_version() or 0)]
        for version, touched, _ in behind:
            new, old = counts.read(only=touched), filters.read(only=touched)
            made = new.groupBy("bucket").cogroup(old.groupBy("bucket")).applyInArrow(_refresh_filter(self.limit), "bucket int, slots binary, accepted_rare binary")
            filters.write_buckets(made, touched, version)
            filters.commit(touched, version)

    def clean(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """The documents without their common lines, with ``n_lines`` before and ``n_dropped``.

        Other columns stay; columns of these two names are replaced. Filters are
        sent to the tasks in groups of at most ``FILTER_BYTES``, a pass for each.
        """
        shards = self._shards() or 1
        filters = self._states(shards)[1].read()
        groups, room = [[]], FILTER_BYTES
        for shard, size in filters.select("bucket", F.octet_length("slots") + F.octet_length("accepted_rare")).collect():
            if size > room and groups[-1]:
                groups.append([])
                room = FILTER_BYTES
            groups[-1].append(shard)
            room -= size
        kept = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped", "_marks")]
        docs = docs.select(*[F.col(f"`{f.name}`") for f in kept])
        for i, group in enumerate(groups):
            last = i == len(groups) - 1
            common = self.spark.sparkContext.broadcast(_Common(shards, filters.where(F.col("bucket").isin(group)).collect()))
            new = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())] if last else [T.StructField("_marks", T.BinaryType())]
            schema = T.StructType(kept + new)
            docs = docs.mapInArrow(_clean(common, column, schema.names, last), schema)
            if not last:
                docs = stored(docs, "marked-lines")
        return docs
