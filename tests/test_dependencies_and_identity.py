"""Column dependencies against every subset of columns, and people with made-up slips in their names."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from wardline.operators.dependencies import _counted, column_dependencies


def _expected(rows, names, tolerance):
    rows, out = set(rows), {}
    for size in range(len(names)):
        for x in combinations(sorted(names), size):
            for a in set(names) - set(x):
                if any(set(m) <= set(x) and d == a for m, d in out):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[names.index(c)] for c in x)][r[names.index(a)]] += 1
                broken = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if broken <= tolerance * len(rows):
                    out[x, a] = broken
    return {(",".join(x), a, n, n / len(rows)) for (x, a), n in out.items()}


def test_dependencies_match_every_subset(spark):
    pick = random.Random(4)
    names = ["id", "town", "state", "flag", "level"]
    rows = []
    for k in range(160):
        town = pick.choice(["x", "y", "z", None, ""])
        rows.append((k // 2, town, {"x": "n", "y": "n"}.get(town, "s") if k % 40 else "odd", "yes" if k % 50 else None, pick.randrange(4)))
    rows += rows[:30]
    table = spark.createDataFrame(rows, "id long, town string, state string, flag string, level long").repartition(3)
    assert {tuple(r) for r in column_dependencies(table).collect()} == _expected(rows, names, 0.05)
    assert column_dependencies(table.limit(0)).count() == 0
    # Many small blocks; then also columns too even to deal blocks by, and no blocks at all.
    for largest in (1000, 60, 0):
        assert {tuple(r) for r in column_dependencies(table, block=15, largest=largest).collect()} == _expected(rows, names, 0.05)


def test_rows_are_counted_with_the_first_answers(spark):
    hashed = spark.createDataFrame([([1, 5],), ([2, 5],), ([3, 6],)], "hashes array<long>")
    assert _counted(hashed, [(0,), (1,)]) == ({((), 0): 2, ((), 1): 1}, 3)
    assert _counted(hashed, [(0, 1)]) == ({((0,), 1): 0, ((1,), 0): 1}, 3)
    assert _counted(hashed.limit(0), [(0,), (1,)]) == ({}, 0)


def test_a_table_with_keys_and_repeated_rows(spark):
    rows = [(k, k % 5 if k % 7 else None, None) for k in range(60)] * 2
    table = spark.createDataFrame(rows, "id long, town long, note string")
    for block in (15, 1000):
        assert {tuple(r) for r in column_dependencies(table, block=block).collect()} == _expected(rows, ["id", "town", "note"], 0.05)
