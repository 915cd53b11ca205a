"""Common lines against a plain count, through additions, removals and several passes of filters."""

import random
from collections import Counter

import numpy as np

from wardline.llm import line_dedup
from wardline.llm.line_dedup import LineIndex, contains, delete, insert

SPACES = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def _key(line):
    return line.strip(SPACES).translate(LOWER)


def _expected(texts, counted, limit):
    held = Counter(k for t in counted for k in {_key(x) for x in (t or "").split("\n")} if k)
    cut = [[x for x in (t or "").split("\n")] for t in texts]
    return sorted((len(c), sum(held[_key(x)] >= limit for x in c), "\n".join(x for x in c if held[_key(x)] < limit)) for c in cut)


def _found(cleaned):
    return sorted((r.n_lines, r.n_dropped, r.text) for r in cleaned.collect())


def _texts(seed, n):
    """Made-up texts whose lines come from a small stock, in several spellings, with odd ones."""
    pick, stock = random.Random(seed), ["Home", " home\t", "HOME", "Éa", "éa", "", " \r", " ", "x" * 300, *(f"line {k}" for k in range(60))]
    texts = ["\n".join(pick.choice(stock) for _ in range(pick.randrange(1, 12))) for _ in range(n)]
    return texts + [None, "", "\n", "one\n" * 3000, texts[0], texts[0]]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string").repartition(3)


def test_lines_leave_and_return_with_the_documents_that_share_them(spark, tmp_path, monkeypatch):
    first, second = _texts(1, 60), _texts(2, 60)
    index = LineIndex(spark, str(tmp_path), limit=10)
    index.add(_docs(spark, first))
    assert _found(index.clean(_docs(spark, first))) == _expected(first, first, 10)
    index.add(_docs(spark, second))
    both = _expected(first, first + second, 10)
    assert _found(index.clean(_docs(spark, first))) == both != _expected(first, first, 10)
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 800)  # small enough for several passes
    assert _found(index.clean(_docs(spark, first))) == both
    index.remove(_docs(spark, second))
    assert _found(index.clean(_docs(spark, first))) == _expected(first, first, 10)


def test_empty_table_removes_nothing(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.add(_docs(spark, []))
    assert index.clean(_docs(spark, [])).count() == 0
    assert _found(index.clean(_docs(spark, ["a", None]))) == [(1, 0, ""), (1, 0, "a")]


def test_filter_holds_what_was_added_and_not_deleted():
    lines = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, 3000)
    slots = np.zeros(4096, np.uint16)
    assert insert(slots, lines) and contains(slots, lines).all()
    delete(slots, lines[:2000])
    assert contains(slots, lines[2000:]).all() and contains(slots, lines[:2000]).mean() < 0.01
    assert not insert(slots, np.random.default_rng(6).integers(-(1 << 62), 1 << 62, 5000))
