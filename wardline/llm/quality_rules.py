"""Quality rules whose limits follow each language and source.

Every text gets a few counts. Mergeable quantile sketches of the derived shares
are kept per language and source; a share is too high when it lies far outside
the middle half of its own group, so a source of tables or code is held to its
own habits and a clean source loses nothing to a fixed percentile. The fewer
documents a group has, the more its language counts as well, and everything for
a rare language; no group size switches between them. A few documents show what
is usual in a group, but one bad text among them widens its quartiles, so the
middle follows the group sooner than the spread.

A null or empty text has no words and fails. Null languages and sources form
groups of their own. Repeated rows are judged alike. An empty table gives an
empty one, and further columns are kept unread, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import let, spaced_words, stored

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Fence:
    """How far above the group's upper quartile a share may lie."""

    share: str
    reach: float  # in widths of the middle half
    least: float  # width taken where the middle half is narrower


FENCES = (
    Fence("symbol_share", 3.0, 0.02),
    Fence("dup_line_share", 3.0, 0.12),
    Fence("repeat_share", 3.0, 0.08),
    Fence("word_length", 3.0, 1.5),
)
#: The wider group counts as much as this many own documents, for the median and for the quartiles' distances.
MIDDLE_WEIGHT = 2
SPREAD_WEIGHT = 50


def _repeated_words(words: Column) -> Column:
    """Words inside a window of eight words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        starts = let(placed, lambda s: F.filter(s, lambda x, k: same(F.get(s, k + 1), x) | same(F.get(s, k - 1), x)))
        ordered = F.sort_array(F.transform(starts, lambda x: x["i"]))
        steps = let(ordered, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_counts(text: Column) -> Column:
    """The counts of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda value, name: value.cast("long").alias(name)
    of_words = lambda w: F.struct(count(F.size(w), "n_words"), count(F.length(F.array_join(w, "")), "word_chars"), count(_repeated_words(w), "n_repeat_words"))
    of_lines = lambda x: F.struct(count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))
    both = F.struct(let(spaced_words(text), of_words).alias("w"), let(lines, of_lines).alias("l"), F.regexp_count(text, F.lit(SYMBOLS)).alias("s"))
    return let(both, lambda x: F.struct(
        x["w"]["n_words"].alias("n_words"), x["w"]["word_chars"].alias("word_chars"), count(x["s"], "n_symbols"),
        x["l"]["n_lines"].alias("n_lines"), x["l"]["n_dup_lines"].alias("n_dup_lines"), x["w"]["n_repeat_words"].alias("n_repeat_words"),
    ))


def _shares(counts: DataFrame) -> DataFrame:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns({
        "symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words"),
    })


def base_failed() -> Column:
    """Too short, or mostly repeated passages: fails whatever its group looks like."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fit_fences(counts: DataFrame) -> DataFrame:
    """Upper limits per language and source from quantile sketches: one row per group.

    Only documents that pass the base rules are sketched, so junk can't widen
    the limits that should catch it.
    """
    names = [f.share for f in FENCES]
    shares = _shares(counts.where(~base_failed()))
    groups = stored(shares.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(x, F.lit(800)).alias(x) for x in names]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(x).alias(x) for x in names]]

    def habits(df: DataFrame, keys: list[str], level: str) -> DataFrame:
        quantile = lambda x, q: F.round(F.kll_sketch_get_quantile_double(F.col(x), F.lit(q)), 3)
        spread = lambda x: F.struct(quantile(x, 0.5).alias("middle"), (quantile(x, 0.75) - quantile(x, 0.5)).alias("above"), (quantile(x, 0.75) - quantile(x, 0.25)).alias("width"))
        return df.select(*keys, F.col("n").alias(f"{level}_n"), F.struct(*[spread(x).alias(x) for x in names]).alias(level))

    own = habits(groups, ["lang", "source"], "own")
    by_lang = habits(groups.groupBy("lang").agg(*merged), ["lang"], "wide").withColumnRenamed("lang", "of_lang")
    everything = habits(groups.agg(*merged).where("n is not null"), [], "all").first()

    def blended(share: str, part: str) -> Column:
        weight = MIDDLE_WEIGHT if part == "middle" else SPREAD_WEIGHT
        value = F.lit(everything and everything["all"][share][part]).cast("double")
        for level in ("wide", "own"):
            value = (F.col(f"{level}_n") * F.col(level)[share][part] + weight * value) / (F.col(f"{level}_n") + weight)
        return value

    fence = lambda f: blended(f.share, "middle") + blended(f.share, "above") + f.reach * F.greatest(blended(f.share, "width"), F.lit(f.least))
    limits = F.struct(*[fence(f).alias(f.share) for f in FENCES])
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", limits.alias("limits"))


def judge(counts: DataFrame, fences: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to counted documents; ``fences`` come from :func:`fit_fences`."""
    limits = fences.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    own = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = [F.coalesce(F.col(f.share) <= F.col("_limits")[f.share], F.lit(True)) for f in FENCES]
    verdict = ~F.col("base_failed")
    for ok in within:
        verdict = verdict & ok
    judged = _shares(counts).withColumn("base_failed", base_failed()).join(limits, own, "left")
    return judged.withColumn("kept", verdict).drop("_lang", "_source", "_limits")


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's counts, shares, ``base_failed`` and ``kept``; texts are read once."""
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts"))
    counts = stored(counted.select("doc_id", "lang", "source", "counts.*"), "text-counts")
    return judge(counts, stored(fit_fences(counts), "fences"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only.

    Counting words costs far more than storing a text, so the documents are
    written once with their counts; limits and verdicts read those.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    counted = docs.select(row, docs["lang"].alias("lang"), docs["source"].alias("source"), text_counts(docs["text"]).alias("counts"))
    counts = stored(counted.select("row", "lang", "source", "counts.*"), "counted-documents")
    return judge(counts, stored(fit_fences(counts.drop("row")), "fences")).where("kept").select("row.*")
