"""Removal of passages of 200 bytes that occur more than once, by sorted suffixes.

Sorting the suffix at every byte would move each text many times over. Here a
suffix is taken only at anchors: of all places in a window of 200 bytes where
64 bytes fit, the anchor is the one with the smallest hash. Equal windows have
equal anchors, so two windows can only be equal where suffixes at anchors
share their first 64 bytes.

1. Anchors whose first 64 bytes occur once are set aside by hash.
2. The others' suffixes, each followed by the bytes in front of it that its
   windows reach, are sorted where they lie. Equal ones become one entry with
   its places. Runs are front-coded: each entry holds the length it shares with
   the one before and the rest.
3. Runs meet in a loser tree that keeps, for each run, how much its next entry
   shares with the last one taken; only bytes beyond that are ever compared.
4. In the merged order, entries that share an anchor stand together, and their
   windows are compared.

A removed byte lies in some window that starts at two places at least, in any
documents. Null texts are empty. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Powers, mixed, text_chunks

LENGTH, ANCHOR = 200, 64
#: Bytes of distinct suffixes that a task sorts into one set of runs.
RUN_BYTES = 64 << 20
_U = np.uint64


def _sums(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers.to(len(data) + 1)
    return np.concatenate([np.zeros(1, _U), np.cumsum((data.astype(_U) + _U(1)) * up[: len(data)])]), down


def anchored(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: their first and last start, the anchor, and the hash of its 64 bytes."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U),)
    sums, down = _sums(data, powers)
    grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    least = grams & _U(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=_U)  # equal hashes: the first place
    span, places = 1, LENGTH - ANCHOR + 1
    while 2 * span <= places:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if places > span:
        least = np.minimum(least[: span - places], least[places - span :])
    anchor = (least & _U(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n, bool)
    for end in offsets[1:-1].tolist():  # windows don't reach into the next text
        inside[max(0, end - LENGTH + 1) : end] = False
    first, last = inside.copy(), inside.copy()
    joined = inside[1:] & inside[:-1] & (anchor[1:] == anchor[:-1])
    first[1:] &= ~joined
    last[:-1] &= ~joined
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    return first, last, anchor[first], grams[anchor[first]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            first, _, _, grams = anchored(data, offsets, powers)
            text = np.searchsorted(offsets, first, "right") - 1
            own = pa.array(row + text)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), batch.column("k1").take(own), batch.column("k2").take(own), pa.array(first - offsets[text])], ["gram", "k1", "k2", "at"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash a neighbour has."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        gram = rows.column("gram").to_numpy()
        same = gram[1:] == gram[:-1]
        keep = np.append(False, same) | np.append(same, False)
        # The last two rows wait for what follows; of these the first has been told already.
        told = 0 if held is None else held.num_rows - 1
        keep[:told] = False
        keep[-1] = False
        yield rows.filter(pa.array(keep)).select(["k1", "k2", "at"])
        held = rows.slice(max(0, rows.num_rows - 2))
    if held is not None and held.num_rows == 2 and held.column("gram")[0] == held.column("gram")[1]:
        yield held.slice(1).select(["k1", "k2", "at"])


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    if known >= end or a[known] != b[known]:
        return min(known, end)
    if a[known:end] == b[known:end]:
        return end
    while known < end:
        half = (known + end + 1) // 2
        if a[known:half] == b[known:half]:
            known = half
        else:
            end = half - 1
    return known


Entry = tuple[bytes, int, list[tuple[int, int, int]]]  # suffix and the bytes in front of it, how many those are, places


def write_run(entries: list[Entry]) -> dict[str, list]:
    """Front-codes sorted entries."""
    shared, tails, before = [], [], b""
    for text, _, _ in entries:
        shared.append(_shared(before, text, 0))
        tails.append(text[shared[-1] :])
        before = text
    places = [p for e in entries for p in e[2]]
    return {"shared": shared, "tails": tails, "front": [e[1] for e in entries], "n": [len(e[2]) for e in entries], "k1": [p[0] for p in places], "k2": [p[1] for p in places], "at": [p[2] for p in places]}


def read_run(run: dict[str, list]) -> Iterator[tuple[int, bytes, int, list[tuple[int, int, int]]]]:
    """The entries of a run, each after the length it shares with the one before."""
    text, at, places = b"", 0, list(zip(run["k1"], run["k2"], run["at"]))
    for shared, tail, front, n in zip(run["shared"], run["tails"], run["front"], run["n"]):
        text = text[:shared] + tail
        yield shared, text, front, places[at : at + n]
        at += n


def merge_runs(runs: list[dict[str, list]]) -> Iterator[tuple[int, bytes, int, list[tuple[int, int, int]]]]:
    """All entries in order, each after the length it shares with the one before.

    Every run's head knows what it shares with the entry taken last. The head
    that shares more comes first; only heads that share equally much are
    compared, from there on, and the loser then knows what it shares with the
    winner.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    sources = [read_run(r) for r in runs] + [iter(())] * (size - len(runs))
    heads = [next(s, None) for s in sources]
    known = [0] * size

    def wins(a: int, b: int) -> bool:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        if known[a] != known[b]:
            return known[a] > known[b]
        common = _shared(x[1], y[1], known[a])
        first = x[1][common : common + 1] < y[1][common : common + 1] or x[1] == y[1] and (x[2], a) < (y[2], b)
        known[b if first else a] = common
        return first

    losers, level = [0] * size, list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        above = []
        for k in range(0, len(level), 2):
            a, b = level[k], level[k + 1]
            a, b = (a, b) if wins(a, b) else (b, a)
            losers[node + k // 2] = b
            above.append(a)
        level = above
    best = level[0]
    while heads[best] is not None:
        _, text, front, places = heads[best]
        yield known[best], text, front, places
        heads[best] = next(sources[best], None)
        known[best] = heads[best][0] if heads[best] else 0
        node = (best + size) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _sorted_runs(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["shared", "tails", "front", "n", "k1", "k2", "at"]
    kinds = [pa.list_(t) for t in (pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found, size = Powers(), defaultdict(lambda: defaultdict(list)), 0

        def runs() -> Iterator[pa.RecordBatch]:
            for bucket, entries in found.items():
                coded = write_run([(*e, places) for e, places in sorted(entries.items())])
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *[pa.array([coded[c]], t) for c, t in zip(names, kinds)]], ["bucket", *names])

        for batch in batches:
            k1, k2, wanted = (batch.column(c).to_pylist() for c in ("k1", "k2", "places"))
            for row, data, offsets in text_chunks(batch.column("text")):
                first, last, anchor, grams = anchored(data, offsets, powers)
                starts = np.concatenate([np.array(wanted[row + t], np.int64) + offsets[t] for t in range(len(offsets) - 1)])
                own = np.isin(first, starts)
                raw, text = data.tobytes(), np.searchsorted(offsets, first[own], "right") - 1
                for t, f, l, a, g in zip(text.tolist(), first[own].tolist(), last[own].tolist(), anchor[own].tolist(), (grams[own] % _U(buckets)).tolist()):
                    entry = raw[a : l + LENGTH] + raw[f:a], a - f
                    places = found[g][entry]
                    size += 0 if places else len(entry[0])
                    places.append((k1[row + t], k2[row + t], f - int(offsets[t])))
                if size > RUN_BYTES:
                    yield from runs()
                    found.clear()
                    size = 0
        yield from runs()

    return run


def _repeats(entries: list[list], powers: Powers) -> Iterator[tuple[int, int, int, int]]:
    """(k1, k2, start, end) of repeated windows among entries that hold all equals of each other."""
    raw = b"".join(text[len(text) - front :] + text[: len(text) - front] for text, front, _ in entries)
    sizes = np.array([len(e[0]) for e in entries])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sums, down = _sums(np.frombuffer(raw, np.uint8), powers)
    counts = sizes - LENGTH + 1
    entry = np.repeat(np.arange(len(entries)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    window = starts[entry] + at
    _, which, times = np.unique((sums[window + LENGTH] - sums[window]) * down[window], return_inverse=True, return_counts=True)
    many = (times[which] > 1) | np.array([len(e[2]) > 1 for e in entries])[entry]
    joined = (entry[1:] == entry[:-1]) & many[1:] & many[:-1]
    first, last = many.copy(), many.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    for e, a, b in zip(entry[first].tolist(), at[first].tolist(), at[last].tolist()):
        for k1, k2, place in entries[e][2]:
            yield k1, k2, place + a, place + b + LENGTH


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each bucket's runs and tells which windows are repeated."""
    powers, held, bucket = Powers(), [], None

    def told(runs: list[dict[str, list]]) -> Iterator[pa.RecordBatch]:
        entries: list[list] = []
        size = 0

        def out() -> pa.RecordBatch:
            spans = np.array(list(_repeats(entries, powers)), np.int64).reshape(-1, 4)
            return pa.RecordBatch.from_arrays([pa.array(spans[:, k]) for k in range(4)], ["k1", "k2", "start", "end"])

        for shared, text, front, places in merge_runs(runs):
            if size > 1 << 20 and shared < ANCHOR:  # the next anchor begins
                yield out()
                entries, size = [], 0
            if entries and entries[-1][0] == text and entries[-1][1] == front:
                entries[-1][2].extend(places)
            else:
                entries.append([text, front, list(places)])
                size += len(text)
        if entries:
            yield out()

    for batch in batches:
        for row in batch.to_pylist():
            if held and row["bucket"] != bucket:
                yield from told(held)
                held = []
            bucket = row["bucket"]
            held.append(row)
    if held:
        yield from told(held)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, at, n, out = (text or "").encode(), 0, 0, []
            for start, end in sorted((s["start"], s["end"]) for s in own or ()):
                if start > at or not n:
                    out.append(raw[at:start])
                    n += 1
                at = max(at, end)
            out.append(raw[at:])
            kept.append(b"".join(out))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)], pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: the ``kept`` bytes, and how many bytes in how many runs were removed."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({"k1": F.coalesce("doc_id", F.lit(0)), "k2": F.xxhash64("text", F.col("doc_id").isNull())})
    anchors = texts.select("k1", "k2", "text").mapInArrow(_anchors, "gram long, k1 long, k2 long, at long")
    repeated = anchors.repartition("gram").sortWithinPartitions("gram").mapInArrow(_repeated, "k1 long, k2 long, at long")
    places = repeated.groupBy("k1", "k2").agg(F.collect_list("at").alias("places"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins read the texts dealt by the same keys with the same columns, so Spark moves them once.
    held = texts.hint("merge").join(places, ["k1", "k2"]).select("k1", "k2", "text", "places", "doc_id")
    runs = held.mapInArrow(_sorted_runs(buckets), "bucket int, shared array<int>, tails array<binary>, front array<int>, n array<int>, k1 array<long>, k2 array<long>, at array<long>")
    spans = runs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_merged, "k1 long, k2 long, start long, end long")
    of_text = spans.groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.hint("merge").join(of_text, ["k1", "k2"], "left").select("doc_id", "text", "spans").mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_report(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` with a digest in place of the kept bytes."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
