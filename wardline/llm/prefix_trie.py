"""The tree of shared beginnings of conversations: what a prompt cache could store once.

A node is a distinct sequence of first turns; the conversations that start with it
are its members. Conversations become sequences of turn hashes, equal ones are
merged, and the rest is sorted, so the members of a node lie next to each other.
Tasks take the sorted sequences in blocks. Where a sequence leaves the one before
it, new nodes begin; each finds how far its members reach to the left and right by
its own binary search over a sparse table of the common prefix lengths of
neighbours. No stack is kept, so all nodes of a block are found at once.

Only nodes that touch the edge of a block can go on in the next one. They alone are
merged afterwards, by a hash of their turns; all others are final where they are
found. What two blocks count twice at their seam is taken back there.

Turns come in order of their number, null first; those of one number in an order
that depends on their content alone. A null role or text is empty, and repeated rows
are turns of their own. Only hashes of texts are gathered, 16 bytes a turn, so long
texts cost nothing; all turns of one conversation meet in a task. An empty table has
no nodes. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import mixed
from wardline.llm.shared import spaced_words, stored

#: Turns that a block takes up before it is worked out.
BLOCK_TURNS = 200_000
#: Conversation ids that one row of joined ids holds.
JOINED_IDS = 50_000
_KEY = 16
_NODES = (
    "depth long, conv_id long, parent long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
    "id_a long, id_b long, parent_a long, parent_b long, part int, path binary, words array<long>"
)
_FIELDS = [f.split()[0] for f in _NODES.split(", ")]
_ARROW = pa.schema([
    (name, {"ends": pa.string(), "part": pa.int32(), "path": pa.binary(), "words": pa.list_(pa.int64())}.get(name, pa.int64())) for name in _FIELDS
])


def _conversations(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each conversation as ``path``, the joined hashes of its turns, and the ``words`` of each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", key.alias("key"), F.size(spaced_words(text)).cast("long").alias("words"))
    found = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conv_ids is not None:
        found = conv_ids.select("conv_id").distinct().join(found, "conv_id", "left")
    field = lambda name: F.coalesce(F.transform("t", lambda t: t[name]), F.array())
    return found.select("conv_id", F.unhex(F.array_join(field("key"), "")).alias("path"), field("words").cast("array<long>").alias("words"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal paths as one row with their conversation ids joined; ids arrive in order."""
    names = ["path", "words", "first", "n", "ids"]
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(paths)) if i % JOINED_IDS == 0 or paths[i] != paths[i - 1]]
        runs = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
        kept = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays([
            kept.column("path"), kept.column("words"), pa.array([r[0] for r in runs], pa.int64()),
            pa.array([len(r) for r in runs], pa.int64()), pa.array([",".join(map(str, r)) for r in runs], pa.string())], names)


class _Path:
    """A distinct sequence of turns with the conversations that consist of it."""

    def __init__(self, path: bytes, words: list[int]):
        self.path, self.words, self.n, self.first, self.ends = path, words, 0, None, sha256()

    def add(self, first: int, n: int, ids: str) -> None:
        self.ends.update(("," if self.n else "").encode() + ids.encode())
        self.first, self.n = first if self.first is None else min(first, self.first), self.n + n


def _node_ids(path: bytes) -> np.ndarray:
    """128-bit hashes of all beginnings of a path, the empty one first."""
    halves = np.frombuffer(path, np.uint64).reshape(-1, 2)
    place = mixed(np.arange(1, len(halves) + 1, dtype=np.uint64))[:, None]
    return np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(mixed(halves + place), axis=0)]).view(np.int64)


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share at their beginning."""
    n = min(len(a), len(b)) // _KEY
    x, y = (np.frombuffer(p, np.uint64, 2 * n).reshape(-1, 2) for p in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _seam(before: bytes, after: bytes, words: list[int]) -> list[dict]:
    """What two neighbouring blocks count twice: the shared beginnings of their last and first path."""
    shared = _common(before, after)
    ids, ended = _node_ids(after[: shared * _KEY]).tolist(), len(before) == shared * _KEY
    twice, rows = 0, []
    for depth in range(shared, -1, -1):
        twice += words[depth - 1] if depth else 0
        up = ids[depth - 1] if depth else [None, None]
        rows.append({"depth": depth, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(ended), "saved_tokens": twice,
                     "id_a": ids[depth][0], "id_b": ids[depth][1], "parent_a": up[0], "parent_b": up[1]})
    return rows


def _sparse_minimum(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4, ... values."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _reach(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """How far to the left (-1) or right (1) of ``at`` neighbours go on sharing ``depth`` turns."""
    at = at.copy()
    for level in range(len(table) - 1, -1, -1):
        start = at + 1 if step > 0 else at - (1 << level) + 1
        inside = (start >= 1) & (start < len(table[level]))
        inside[inside] = table[level][start[inside]] >= depth[inside]
        at[inside] += step << level
    return at


def _block(paths: list[_Path]) -> pa.RecordBatch:
    """All nodes of sorted distinct paths, as if no other block existed."""
    m = len(paths)
    length = np.array([len(p.path) // _KEY for p in paths])
    shared = np.array([0, *(_common(a.path, b.path) for a, b in zip(paths, paths[1:]))])
    words = np.concatenate([[0], np.cumsum([w for p in paths for w in p.words], dtype=np.int64)]).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(length)])
    ids = np.concatenate([_node_ids(p.path) for p in paths])
    n, first = np.array([p.n for p in paths]), np.array([p.first for p in paths])

    # A path adds the nodes below what it shares with the path before; the first one adds the root too.
    from_depth = np.where(np.arange(m) == 0, 0, shared + 1)
    added = length - from_depth + 1
    owner = np.repeat(np.arange(m), added)
    start = np.concatenate([[0], np.cumsum(added)])
    depth = np.arange(len(owner)) - start[owner] + from_depth[owner]

    table = _sparse_minimum(shared)
    left, right = _reach(table, owner, depth, -1), _reach(table, owner, depth, 1)
    above = np.maximum(depth - 1, 0)
    top = _reach(table, owner, above, -1)
    parent = start[top] + above - from_depth[top]

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    total = words[begin[1:]] - words[begin[:-1]]
    own = words[begin[1:]] - words[begin[:-1] + shared]  # words of the turns that a path adds
    members, smallest = within(n), _sparse_minimum(first)
    level = np.frexp(right - left + 1)[1] - 1
    least = np.array([min(smallest[k][a], smallest[k][b + 1 - (1 << k)]) for k, a, b in zip(level.tolist(), left.tolist(), right.tolist())])
    before = words[begin[owner] + above] - words[begin[owner]]
    saved = within(n * total) - before * members - (within(own) - own[left] + total[left] - before)
    leaf = np.append(shared[1:] < length[:-1], True)
    edge = (left == 0) | (right == m - 1)
    id_at = begin[owner] + owner + depth
    root, up_edge = depth == 0, edge[parent]

    def column(values: np.ndarray, hidden: np.ndarray) -> pa.Array:
        return pa.array(values, pa.int64(), mask=hidden)

    ends = [paths[i].ends.hexdigest() if last and paths[i].n else None for i, last in zip(owner.tolist(), (depth == length[owner]).tolist())]
    found = {
        "depth": pa.array(depth), "conv_id": pa.array(least), "parent": column(least[parent], root | up_edge), "n_convs": pa.array(members),
        "n_children": pa.array(np.bincount(parent[~root], minlength=len(owner))), "n_leaves": pa.array(within(leaf)), "saved_tokens": pa.array(saved), "ends": pa.array(ends, pa.string()),
        "id_a": column(ids[id_at, 0], ~edge), "id_b": column(ids[id_at, 1], ~edge),
        "parent_a": column(ids[id_at - 1, 0], root | ~up_edge), "parent_b": column(ids[id_at - 1, 1], root | ~up_edge),
    }
    return pa.RecordBatch.from_arrays([found[f.name].cast(f.type) if f.name in found else pa.nulls(len(owner), f.type) for f in _ARROW], schema=_ARROW)


def _nodes(block_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of one range of sorted paths, the seams between its blocks, and its first and last path."""
    rows = lambda found: pa.RecordBatch.from_pylist(found, schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, turns, last = TaskContext.get().partitionId(), [], 0, None
        edge = lambda p, depth: {"depth": depth, "part": part, "path": p.path, "words": p.words}

        def finished() -> Iterator[pa.RecordBatch]:
            yield rows(_seam(last.path, block[0].path, block[0].words) if last else [edge(block[0], -2)])
            yield _block(block)

        for batch in batches:
            for path, words, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "first", "n", "ids"))):
                if not block or block[-1].path != path:
                    if turns >= block_turns:
                        yield from finished()
                        last, block, turns = block[-1], [], 0
                    block.append(_Path(path, words))
                    turns += len(words) + 1
                block[-1].add(first, n, ids)
        if block:
            yield from finished()
            yield rows([edge(block[-1], -1)])

    return run


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conv_id`` is its smallest member and ``parent_conv_id`` that of the beginning
    one turn shorter (null for the empty one). ``n_convs`` counts members,
    ``n_children`` the beginnings one turn longer, ``n_leaves`` those below it that
    no conversation continues. ``saved_tokens`` adds up, over all beginnings from
    here on, the words of the last turn for every member but one. ``ends_sha256``
    digests the ids of conversations that end here. ``conv_ids`` may name further
    conversations, which have no turns. Tasks work out ``block_turns`` turns at once.
    """
    ranges = _conversations(turns, conv_ids).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    paths = ranges.mapInArrow(_joined_ids, "path binary, words array<long>, first long, n long, ids string")
    found = stored(paths.repartitionByRange("path").sortWithinPartitions("path", "first").mapInArrow(_nodes(block_turns), _NODES), "prefix-nodes")

    # Two rows a task: where the ranges of two tasks meet.
    ends = found.where("depth < 0").select("part", "depth", "path", "words").orderBy("part", "depth").collect()
    seams = [row for a, b in zip(ends[1::2], ends[2::2]) for row in _seam(bytes(a.path), bytes(b.path), b.words)]
    split = found.where("depth >= 0 and id_a is not null").drop("part", "path", "words")
    if seams:
        split = split.unionByName(turns.sparkSession.createDataFrame(seams, split.schema))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "parent", "ends", "parent_a", "parent_b")]
    merged = stored(split.groupBy("id_a", "id_b").agg(F.min("conv_id").alias("conv_id"), *sums, *same), "split-nodes")

    nodes = found.where("depth >= 0 and id_a is null").select(*merged.columns).unionByName(merged)
    tops = merged.select(F.col("id_a").alias("parent_a"), F.col("id_b").alias("parent_b"), F.col("conv_id").alias("top"))
    under_split = nodes.where("parent_a is not null").join(tops, ["parent_a", "parent_b"]).withColumn("parent", F.col("top"))

    def named(rows: DataFrame) -> DataFrame:
        ended: Column = F.coalesce("ends", F.sha2(F.lit(""), 256))
        return rows.select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", ended.alias("ends_sha256"))

    return named(nodes.where("parent_a is null")).unionByName(named(under_split))
