"""Toxicity by a chain of linear classifiers.

Each category has its own logistic model over the words of a text and over the
log-odds of the categories before it in the chain. For training, those earlier
log-odds come from models that did not see the row (out of fold), so a later
model learns from the errors it will meet on new texts.

The models are fitted on at most ``LABELLED`` labelled documents, each by the
words that set its two classes apart most, and applied to all documents where
they lie. Null texts have no words. A category whose labels are all alike has
that label's value as its probability; one without labels has 0. Repeated rows
get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import MARKS, Powers, text_chunks, word_hashes
from wardline.llm.shared import stored

LABELLED = 20_000
#: Words are told apart by this many hash values; a model reads at most WORDS of them.
BUCKETS, WORDS = 1 << 20, 200
FOLDS = 4
#: The chain in order, each category as a condition on a labelled row.
CATEGORIES: Mapping[str, str] = {"poor": "quality = 0", "toxic": "toxic = 1", "toxic_and_poor": "toxic = 1 and quality = 0"}


@dataclass
class Link:
    """One model of the chain: weights of word buckets, then of earlier log-odds, then a constant."""

    buckets: np.ndarray
    weights: np.ndarray

    def log_odds(self, row: np.ndarray, bucket: np.ndarray, rows: int, earlier: np.ndarray) -> np.ndarray:
        """``row`` and ``bucket`` list the distinct words of ``rows`` texts; ``earlier`` has a column per earlier link."""
        n = len(self.buckets)
        total = earlier @ self.weights[n:-1] + self.weights[-1]
        if n:
            at = np.minimum(np.searchsorted(self.buckets, bucket), n - 1)
            own = self.buckets[at] == bucket
            total = total + np.bincount(row[own], self.weights[at[own]], rows)
        return np.clip(total, -30, 30)


def _fit(row: np.ndarray, bucket: np.ndarray, earlier: np.ndarray, truth: np.ndarray, use: np.ndarray) -> Link:
    """A ridge logistic model over the rows marked in ``use``."""
    k, rows = earlier.shape[1], len(truth)
    yes = truth == 1
    n_yes, n_no = (yes & use).sum(), (~yes & use).sum()
    if not n_yes or not n_no:
        return Link(np.zeros(0, np.int64), np.append(np.zeros(k), 30.0 if n_yes else -30.0))
    with_yes = np.bincount(bucket[(yes & use)[row]], minlength=BUCKETS)
    with_no = np.bincount(bucket[(~yes & use)[row]], minlength=BUCKETS)
    apart = np.abs(np.log((with_yes + 0.5) / (n_yes + 1)) - np.log((with_no + 0.5) / (n_no + 1))) / np.sqrt(1 / (with_yes + 0.5) + 1 / (with_no + 0.5))
    apart[with_yes + with_no < 3] = 0
    buckets = np.sort(np.argsort(-apart, kind="stable")[:WORDS])
    own = np.isin(bucket, buckets)
    x = np.zeros((rows, len(buckets) + k + 1))
    x[row[own], np.searchsorted(buckets, bucket[own])] = 1
    x[:, len(buckets) : -1], x[:, -1] = earlier, 1
    x, y = x[use], truth[use]
    ridge, w = np.append(np.full(x.shape[1] - 1, 1.0), 1e-6), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(buckets, w)


def _words(texts: pa.Array, powers: Powers) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: their number, and their distinct words as (text, bucket)."""
    for _, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets, powers, MARKS)
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        pairs = np.unique(row * BUCKETS + (words[at[0] : at[-1]] % np.uint64(BUCKETS)).astype(np.int64))
        yield len(at) - 1, pairs // BUCKETS, pairs % BUCKETS


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        found = []
        for n, row, bucket in _words(batch.column("text"), powers):
            found += [b.astype(np.int32).tobytes() for b in np.split(bucket, np.searchsorted(row, np.arange(1, n)))]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("truth"), pa.array(found, pa.binary())], ["_id", "truth", "buckets"])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Mapping[str, str] = CATEGORIES, labelled: int = LABELLED) -> list[Link]:
    """The fitted chain; ``labels`` has a row for some ``doc_id`` with the columns that the categories name."""
    truth = F.array(*[F.coalesce(F.expr(rule).cast("double"), F.lit(-1.0)) for rule in categories.values()])
    sample = stored(labels.select(F.col("doc_id").alias("_id"), truth.alias("truth")).orderBy(F.xxhash64("_id")).limit(labelled), "label-sample")
    texts = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id")).select("_id", "truth", "text")
    rows = texts.mapInArrow(_buckets, "_id long, truth array<double>, buckets binary").toArrow().sort_by("_id")
    sets = [np.frombuffer(b, np.int32) for b in rows["buckets"].to_pylist()]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bucket = np.concatenate([np.zeros(0, np.int32), *sets]).astype(np.int64)
    known = np.array(rows["truth"].to_pylist(), float).reshape(len(sets), len(categories))
    chain, earlier, fold = [], np.zeros((len(sets), 0)), np.arange(len(sets)) % FOLDS
    for k in range(len(categories)):
        has = known[:, k] >= 0
        chain.append(_fit(row, bucket, earlier, known[:, k], has))
        unseen = np.zeros(len(sets))
        for f in range(FOLDS if k < len(categories) - 1 else 0):
            unseen[fold == f] = _fit(row, bucket, earlier, known[:, k], has & (fold != f)).log_odds(row, bucket, len(sets), earlier)[fold == f]
        earlier = np.column_stack([earlier, unseen])
    return chain


def _scored(chain: list[Link]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    read = np.zeros(BUCKETS, bool)
    for link in chain:
        read[link.buckets] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = [np.zeros((0, len(chain)))]
            for n, row, bucket in _words(batch.column("text"), powers):
                row, bucket, odds = row[read[bucket]], bucket[read[bucket]], np.zeros((n, 0))
                for link in chain:
                    odds = np.column_stack([odds, link.log_odds(row, bucket, n, odds)])
                found.append(1 / (1 + np.exp(-odds)))
            p = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(p[:, k]) for k in range(len(chain))]], ["doc_id", *[f"p{k}" for k in range(len(chain))]])

    return run


def toxicity_report(docs: DataFrame, labels: DataFrame, categories: Mapping[str, str] = CATEGORIES) -> DataFrame:
    """Per document: the probability ``p_<category>`` of each category, and ``toxic`` where that one is likelier than not."""
    chain = fit_chain(docs, labels, categories)
    columns = ", ".join(f"p{k} double" for k in range(len(chain)))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scored(chain), f"doc_id long, {columns}")
    named = scored.select("doc_id", *[F.round(f"p{k}", 6).alias(f"p_{c}") for k, c in enumerate(categories)])
    return named.withColumn("toxic", F.col("p_toxic") >= 0.5)
