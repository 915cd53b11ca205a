"""Readmissions and volume periods against plain brute-force versions."""

import datetime as dt
import math
import random
from collections import defaultdict
from functools import lru_cache
from statistics import median

import pytest

from wardline.operators.episodes import readmissions
from wardline.operators.periods import period_starts, volume_periods

DAY = dt.date(2026, 1, 1)


def _expected_readmissions(stays):
    valid = [(p, a, b or dt.date.max, i, h, b) for i, p, h, a, b in stays if p is not None and isinstance(a, dt.date) and (b is None or isinstance(b, dt.date) and b >= a)]
    found = defaultdict(lambda: [0, 0])
    for patient in {s[0] for s in valid}:
        groups = []
        for stay in sorted(s for s in valid if s[0] == patient):
            touching = [g for g in groups if any(s[1] <= stay[2] and stay[1] <= s[2] for s in g)]
            groups = [g for g in groups if g not in touching] + [[stay, *(s for g in touching for s in g)]]
        groups.sort(key=lambda g: min(s[1] for s in g))
        for k, group in enumerate(groups):
            if all(s[5] for s in group):
                last = max(group, key=lambda s: (s[2], s[1], s[3]))
                found[last[4]][0] += 1
                found[last[4]][1] += k + 1 < len(groups) and (min(s[1] for s in groups[k + 1]) - last[2]).days <= 30
    return {h: (n, back, back / n) for h, (n, back) in found.items()}


def test_readmissions_match_brute_force(spark):
    pick, stays = random.Random(3), []
    for k in range(400):
        start = DAY + dt.timedelta(pick.randrange(300))
        end = pick.choice([None, "2026-02-30", start - dt.timedelta(1)] + [start + dt.timedelta(pick.randrange(9))] * 12)
        stays.append((f"id{k}", pick.choice([None, *range(12)]), pick.choice(["A", "B", None]), start, end))
    stays += [("x1", 99, "A", DAY, DAY), ("x2", 99, "B", DAY + dt.timedelta(1), DAY + dt.timedelta(1)), ("x3", 98, "A", "31/01/2026", None)]
    stays += stays[:5]
    rows = [(i, p, h, str(a), None if b is None else str(b)) for i, p, h, a, b in stays]
    found = readmissions(spark.createDataFrame(rows, "_id string, patient_id int, hospital_name string, admission_date string, discharge_date string").repartition(4))
    assert {r.hospital_name: tuple(r)[1:] for r in found.collect()} == _expected_readmissions(stays)


def _all_splits(values):
    """The best split by trying every set of starts."""
    n, jumps = len(values), [abs(b - a) for a, b in zip(values, values[1:])]
    penalty = 3 * math.log(n) * max(1, median(jumps)) if jumps else 0

    @lru_cache(None)
    def splits(start):
        if start == n:
            return [()]
        ends = [e for e in range(start + 7, n + 1)] or [n]
        return [(start, *rest) for e in ends for rest in splits(e) if e == n or n - e >= 7]

    def cost(starts):
        pieces = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(abs(v - median(p)) for p in pieces for v in p) + penalty * (len(pieces) - 1)

    return min(splits(0), key=lambda s: (round(cost(s), 9), s))


@pytest.mark.parametrize("seed", range(12))
def test_periods_are_the_cheapest_split(seed):
    pick = random.Random(seed)
    levels = [pick.choice([5, 6, 40]) for _ in range(4)]
    values = [levels[k // 8] + pick.randrange(3) for k in range(pick.choice([1, 5, 13, 14, 29, 32]))]
    assert tuple(period_starts(values)) == _all_splits(values)


def test_lasting_shift_is_found_and_one_odd_day_is_not(spark):
    sizes = [10 + k % 2 for k in range(30)] + [30 + k % 2 for k in range(20)]
    sizes[12], sizes[40] = 200, 0
    rows = [(dt.datetime.combine(DAY + dt.timedelta(k), dt.time(23, 59)),) for k, n in enumerate(sizes) for _ in range(n)]
    table = spark.createDataFrame(rows, "at timestamp")
    found = [tuple(r) for r in volume_periods(table, table["at"]).orderBy("first_day").collect()]
    day = lambda k: DAY + dt.timedelta(k)
    assert found == [(day(0), day(29), 11.0, None), (day(30), day(49), 30.5, pytest.approx(100 * 19.5 / 11))]
    assert volume_periods(table.limit(0), table["at"]).count() == 0
