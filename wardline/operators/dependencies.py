"""Which columns of a table determine others, exactly or nearly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.layout import Layout

TOLERANCE = 0.05
#: Rows that a block of the table holds, and most rows of one value that may share a block.
BLOCK, LARGEST = 100_000, 1_000_000
#: One block in so many is asked first. What breaks a rule there refutes it for the table, if it is enough.
FIRST = 4


def _counted(hashed: DataFrame, sets: list[tuple[int, ...]]) -> tuple[dict[tuple[tuple[int, ...], int], int], int]:
    """For each set of columns and each member: the rows to remove before the other members determine it.

    Every set meets all rows, so their number comes with the answers.

    Rows are counted per distinct combination of a set first. From these counts
    every member's question is answered, so large groups shrink in the tasks that
    read them.
    """
    wanted = F.array(*[F.array(*[F.lit(i) for i in s]) for s in sets])
    rows = hashed.select(F.explode(wanted).alias("columns"), "hashes")
    combined = rows.groupBy("columns", F.transform("columns", lambda i: F.get("hashes", i)).alias("values")).agg(F.count(F.lit(1)).alias("n"))
    members = combined.select("columns", "values", "n", F.explode(F.sequence(F.lit(0), F.size("columns") - 1)).alias("at"))
    others = F.filter("values", lambda _, i: i != F.col("at"))
    groups = members.groupBy("columns", "at", F.xxhash64(others).alias("others")).agg((F.sum("n") - F.max("n")).alias("extra"), F.sum("n").alias("n"))
    found = groups.groupBy("columns", "at").agg(F.sum("extra").alias("rows"), F.sum("n").alias("total")).collect()
    return {(tuple(r.columns[: r.at] + r.columns[r.at + 1 :]), r.columns[r.at]): r.rows for r in found}, max((r.total for r in found), default=0)


def _coded(rows: pa.Table) -> pa.Table:
    """One row for a block: its values as small numbers, column by column."""
    hashes = pc.list_flatten(rows["hashes"]).to_numpy().reshape(rows.num_rows, -1)
    codes = np.stack([np.unique(column, return_inverse=True)[1] for column in hashes.T]).astype("<i4")
    return pa.table({"dealt_by": rows["dealt_by"][:1], "part": rows["part"][:1], "codes": pa.array([codes.tobytes()], pa.binary())})


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _violations(codes: np.ndarray, x: tuple[int, ...], dependents: list[int]) -> Iterator[int]:
    """For each dependent column: the rows of a block to remove before ``x`` determines it."""
    distinct, key, size = codes.max(axis=1).astype(np.int64) + 1, np.zeros(codes.shape[1], np.int64), 1
    for c in x:
        if size * int(distinct[c]) >= 1 << 62:
            values, key = np.unique(key, return_inverse=True)
            size = len(values)
        key, size = key * distinct[c] + codes[c], size * int(distinct[c])
    order = np.argsort(key)
    sizes = np.diff(_starts(key[order]), append=len(order))
    shared = np.repeat(sizes > 1, sizes)  # a row alone in its group breaks nothing
    rows, group = order[shared], np.repeat(np.arange(len(sizes)), sizes)[shared]
    for a in dependents:
        pairs = np.sort(group * distinct[a] + codes[a][rows])
        if not len(pairs):
            yield 0
            continue
        first = _starts(pairs)
        counts = np.diff(first, append=len(pairs))
        yield len(pairs) - int(np.maximum.reduceat(counts, _starts(pairs[first] // distinct[a])).sum())


def _measure(width: int, questions: dict[int, dict[tuple[int, ...], list[int]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dealt_by, block in zip(batch["dealt_by"].to_pylist(), batch["codes"]):
                codes = np.frombuffer(block.as_buffer(), "<i4").reshape(width, -1)
                found = [(x, a, n) for x, dependents in questions.get(dealt_by, {}).items() for a, n in zip(dependents, _violations(codes, x, dependents))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), (pa.list_(pa.int32()), pa.int32(), pa.int64()))], ["x", "a", "n"])

    return run


def column_dependencies(table: DataFrame, tolerance: float = TOLERANCE, block: int = BLOCK, largest: int = LARGEST) -> DataFrame:
    """Smallest sets of columns that determine another column in all but a ``tolerance`` of distinct rows.

    One row for each set (``determinant``, names joined in alphabetical order; empty
    for a nearly constant column) and ``dependent`` column, with the rows that break
    the rule. NULL is a value like any other.

    The rows are dealt once by the values of each column, into blocks of about
    ``block`` rows. Rows equal in a set of columns are equal in its most varied one
    and so share a block, where the set is judged without moving rows again. Sets
    are tried by size; once one determines a column, larger ones around it aren't
    asked about that column. Columns with a value on more than ``largest`` rows deal
    no blocks. Sets of such columns alone come last and are counted over the whole
    table, unless a larger set has failed already.
    """
    names = sorted(table.columns)
    columns = range(len(names))
    layout = Layout.fresh(table.sparkSession, "dependencies")
    path, blocks = layout.path("rows", "hashed"), layout.path("rows", "blocks")
    table.distinct().select(F.array(*[F.xxhash64(F.col(f"`{c}`")) for c in names]).alias("hashes")).write.parquet(path)
    hashed = table.sparkSession.read.parquet(path)
    constant, total = _counted(hashed, [(a,) for a in columns])
    holds: dict[int, dict[frozenset[int], int]] = {a: {} for a in columns}
    fails: dict[int, list[frozenset[int]]] = {a: [] for a in columns}

    def unsettled(sets: Iterator[tuple[int, ...]]) -> dict[tuple[int, ...], list[int]]:
        asked = {x: [a for a in columns if a not in x and not any(h <= {*x} for h in holds[a]) and not any(f >= {*x} for f in fails[a])] for x in sets}
        return {x: dependents for x, dependents in asked.items() if dependents}

    def settle(answers: dict[tuple[tuple[int, ...], int], int]) -> None:
        for (x, a), rows in answers.items():
            if rows <= tolerance * total:
                holds[a][frozenset(x)] = rows
            else:
                fails[a].append(frozenset(x))

    def answered(questions: dict[tuple[int, ...], list[int]]) -> dict[tuple[tuple[int, ...], int], int]:
        """Rows that break each rule; for rules that a part of the blocks already refutes, those of that part."""
        rows = {(x, a): 0 for x, dependents in questions.items() for a in dependents}
        first = F.col("part") % FIRST == 0
        for some in (first, ~first) if total > FIRST * block else (F.lit(True),):
            by_column: dict[int, dict[tuple[int, ...], list[int]]] = {}
            for x, a in [q for q, n in rows.items() if n <= tolerance * total]:
                by_column.setdefault(min(x, key=most.get), {}).setdefault(x, []).append(a)
            if by_column:
                found = table.sparkSession.read.parquet(blocks).where(some & F.col("dealt_by").isin(*by_column)).mapInArrow(_measure(len(names), by_column), "x array<int>, a int, n long")
                for r in found.groupBy("x", "a").agg(F.sum("n").alias("n")).collect():
                    rows[tuple(r.x), r.a] += r.n
        return rows

    if total:
        settle(constant)
        most = {a: total - rows for (_, a), rows in constant.items()}
        dealing = [c for c in columns if most[c] <= largest]
        if dealing:
            dealt = hashed.select(F.explode(F.array(*[F.lit(c) for c in dealing])).alias("dealt_by"), "hashes")
            part = F.pmod(F.xxhash64(F.get("hashes", F.col("dealt_by"))), F.lit(-(-total // block)))
            dealt.withColumn("part", part).groupBy("dealt_by", "part").applyInArrow(_coded, "dealt_by int, part long, codes binary").write.parquet(blocks)
        for size in range(1, len(names)) if dealing else []:
            questions = unsettled(x for x in combinations(columns, size) if not {*x}.isdisjoint(dealing))
            if not questions:
                break
            settle(answered(questions))
        for size in range(1, len(names)):
            asked = unsettled(combinations([c for c in columns if c not in dealing], size))
            if asked:
                answers, _ = _counted(hashed, sorted({tuple(sorted((*x, a))) for x, dependents in asked.items() for a in dependents}))
                settle({(x, a): answers[x, a] for x, dependents in asked.items() for a in dependents})
    out = [
        (",".join(names[i] for i in sorted(x)), names[a], rows, rows / total)
        for a in columns
        for x, rows in holds[a].items()
        if not any(h < x for h in holds[a])
    ]
    return table.sparkSession.createDataFrame(out, "determinant string, dependent string, violating_rows long, violating_share double")
