"""Mixing a corpus to target weights with soft domain membership.

A classifier fitted on labelled documents gives every document a probability
for each domain. Each document then gets a rate, the number of times it should
be seen, so that the expected tokens per domain match the targets. The rates
solve a least-squares problem under ``0 <= rate`` by projected gradient steps:
a step needs only a few totals per domain from the whole corpus, and every
document's rate follows from one number per domain, so nothing per document is
ever gathered in one place.

The corpus grows rather than thinning its first domain. A scarce domain is seen
as often as its target asks; a caller who wants to limit that sets ``most_seen``.
Targets out of reach are approached as far as that costs no other domain its
documents, and the share that each domain reaches is returned beside the rates.

Null texts have no words, a rate like any other document of their probabilities
and no effect on the totals. Without labels of two domains every document
counts fully to the first domain. Repeated rows get equal rates. An empty table
gives an empty one; columns beyond ``doc_id`` and ``text`` are carried along
unread, whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import spaced_words, stored

#: Share of the training tokens that each domain should make up.
TARGETS: Mapping[str, float] = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
#: Labelled documents that the classifier is fitted on, at most.
LABELLED = 20_000
BUCKETS = 1 << 14
#: Steps end when every domain is this close to its target, as a share of all tokens.
CLOSE = 1e-4
#: Weight of staying near a rate of one. It moves shares within reach by a few
#: thousandths at most, and keeps documents from being given up for a domain that
#: the corpus hardly has.
CALM = 1e-3
#: Tokens of the first domain after mixing, at least, of those it has.
KEPT = 1.05


def label_domain() -> Column:
    """The domain of a labelled row; toxic outweighs quality."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def domain_probabilities(docs: DataFrame, labels: DataFrame, domains: list[str], labelled: int = LABELLED) -> DataFrame:
    """Adds ``n_tokens`` and ``p``, the probability of each domain in the order given."""
    number = F.create_map(*[x for i, d in enumerate(domains) for x in (F.lit(d), F.lit(float(i)))])
    sample = labels.select(F.col("doc_id").alias("_id"), number[label_domain()].alias("label")).where("label is not null").orderBy(F.xxhash64("_id")).limit(labelled)
    term = HashingTF(inputCol="_words", outputCol="_terms", numFeatures=BUCKETS, binary=True)
    worded = lambda df: df.withColumn("_words", spaced_words(F.lower("text")))
    known = stored(worded(docs.join(stored(sample, "label-sample"), F.col("doc_id") == F.col("_id"))).select("label", "_words"), "labelled-words")
    counted = lambda df: df.withColumn("n_tokens", F.size("_words").cast("long"))
    if known.select("label").distinct().count() < 2:
        return counted(worded(docs)).withColumn("p", F.array(*[F.lit(float(i == 0)) for i in range(len(domains))])).drop("_words")
    model = LogisticRegression(featuresCol="_terms", family="multinomial", maxIter=40, regParam=0.01, probabilityCol="_p", rawPredictionCol="_r", predictionCol="_y").fit(term.transform(known))
    scored = counted(model.transform(term.transform(worded(docs))))
    padded = F.concat(vector_to_array("_p"), F.array_repeat(F.lit(0.0), len(domains) - model.numClasses))
    return scored.withColumn("p", padded).drop("_words", "_terms", "_p", "_r", "_y")


@dataclass(frozen=True)
class Fit:
    """The ``rate`` of a document as an expression of its ``p``, and each domain's share of the tokens under it."""

    rate: Column
    reached: list[float]


def fit_rates(members: DataFrame, targets: list[float], most_seen: float | None = None, calm: float = CALM) -> Fit:
    """Rates under which the domain totals of ``members`` (``n_tokens`` and ``p``) match the targets.

    Of all rates that match best, those nearest to one are ``1 + p * pull``,
    projected on what is allowed, with one ``pull`` per domain. The gradient for the
    pulls is what each domain total lacks. A step follows it, scaled by the Gram
    matrix of the documents whose rate can still move, and is shortened until it gains.
    """
    k = len(targets)
    p, n = [F.col("p")[i] for i in range(k)], F.col("n_tokens")
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    highest = float(most_seen or "inf")

    def free(pull: np.ndarray) -> Column:
        return 1 + sum((float(pull[i]) * p[i] for i in range(1, k)), float(pull[0]) * p[0])

    def rate(pull: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(highest), free(pull)))

    def measured(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What the rates cost, the domain totals and the Gram matrix under ``pull``."""
        rated = members.select("n_tokens", "p", free(pull).alias("free"), rate(pull).alias("rate"))
        moves = F.when((F.col("free") > 0) & (F.col("free") < highest), n).otherwise(0)
        cost = F.sum(n * F.col("rate") * (F.col("free") - F.col("rate") / 2))
        row = rated.agg(cost, *[F.sum(n * F.col("rate") * x) for x in p], *[F.sum(moves * p[i] * p[j]) for i, j in pairs]).first()
        gram = np.zeros((k, k))
        for (i, j), value in zip(pairs, row[k + 1 :]):
            gram[i, j] = gram[j, i] = value
        return row[0], np.array(row[1 : k + 1]), gram

    pull = np.zeros(k)
    whole = members.agg(F.sum("n_tokens")).first()[0]
    if not whole:
        return Fit(rate(pull), [0.0] * k)
    cost, totals, gram = measured(pull)
    shares = np.array(targets) / sum(targets)
    wanted = shares * (max(whole, KEPT * totals[0] / shares[0]) if shares[0] else whole)
    near_one = calm * (gram + np.eye(k) * np.trace(gram) / k)
    gain = lambda pull, cost: pull @ wanted - cost - pull @ near_one @ pull / 2
    while np.abs(lack := wanted - totals - near_one @ pull).max() > CLOSE * whole:
        step, length = np.linalg.solve(gram + near_one, lack), 1.0
        new = measured(pull + step)
        while gain(pull + length * step, new[0]) < gain(pull, cost) + 1e-4 * length * (lack @ step) and length > 1e-6:
            length /= 4
            new = measured(pull + length * step)
        if length <= 1e-6:  # as near as doubles get
            break
        pull, (cost, totals, gram) = pull + length * step, new
    return Fit(rate(pull), (totals / totals.sum()).tolist() if totals.any() else [0.0] * k)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, most_seen: float | None = None) -> DataFrame:
    """Per document: tokens, domain probabilities ``p_<domain>``, its ``rate`` and its whole number of ``copies``.

    ``reached_<domain>`` is the domain's share of all tokens under the rates, the same in every row.
    """
    domains = list(targets)
    members = stored(domain_probabilities(docs.select("doc_id", "text"), labels, domains).select("doc_id", F.xxhash64("text").alias("text_hash"), "n_tokens", "p"), "memberships")
    fit = fit_rates(members, list(targets.values()), most_seen)
    chances = [F.round(F.col("p")[i], 6).alias(f"p_{d}") for i, d in enumerate(domains)]
    reached = [F.lit(round(share, 6)).alias(f"reached_{d}") for d, share in zip(domains, fit.reached)]
    rated = members.withColumn("rate", fit.rate)
    return rated.select("doc_id", "text_hash", "n_tokens", *chances, F.round("rate", 6).alias("rate"), copies(F.col("rate")).alias("copies"), *reached)


def copies(rate: Column) -> Column:
    """The rate as a whole number: its fraction decides by a hash of the document, so reruns agree."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text_hash"), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, most_seen: float | None = None) -> DataFrame:
    """The documents, each as often as its rate says."""
    rows = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    members = domain_probabilities(rows, labels, list(targets))
    rate = fit_rates(stored(members.select("n_tokens", "p"), "memberships"), list(targets.values()), most_seen).rate
    counted = members.withColumn("text_hash", F.xxhash64("text")).withColumn("copies", copies(rate)).where("copies > 0")
    return counted.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
