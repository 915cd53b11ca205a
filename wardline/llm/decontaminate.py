"""Benchmark decontamination: finds test passages inside training texts.

Windows of ten words of every benchmark item form a hash set that each task
holds as a bit table. Each window of a training text is looked up there; the
few that hit are compared word for word with the benchmark's windows, so no
hash collision is reported. An item of fewer words is one window of its own.

Null texts have no words and hit nothing. Rows that share id and text are
reported once. An empty benchmark leaves every document clean, an empty table
of documents gives an empty result, and further columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import let, stored

WIDTH = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words once A-Z are lower case: every other ASCII character.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Longs in the bit table: one for each window, within 2 MB. A fuller table only
#: sends more windows to the exact comparison.
LEAST_TABLE, MOST_TABLE = 1 << 10, 1 << 18


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS), "")


def _phrase(words: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def item_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the benchmark: its phrase, its length, and the items that hold it."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - (WIDTH - 1), F.lit(1))
    phrases = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        _phrase(F.col("words"), i, WIDTH).alias("phrase"), F.least(F.size("words"), F.lit(WIDTH)).alias("length"), F.xxhash64(F.slice("words", i, WIDTH)).alias("hash")))
    return words.select("item_id", F.explode(phrases).alias("w")).groupBy("w.phrase", "w.length", "w.hash").agg(F.collect_set("item_id").alias("items"))


def _bit_table(windows: DataFrame, longs: int) -> Column:
    """A constant array of longs in which the bit of every window's hash is set."""
    slot = F.col("hash").bitwiseAND(longs * 64 - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    table = [0] * longs
    for at, bits in windows.groupBy((slot / 64).cast("int")).agg(F.bit_or(bit)).collect():  # at most a row for each long
        table[at] = bits
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``n_words``, the word ``spans`` (start, length) that benchmark windows cover, and ``items``."""
    windows = stored(item_windows(items), "benchmark-windows")
    shape = windows.groupBy("length").count().collect()  # ten rows at most
    lengths, n = sorted(r["length"] for r in shape), sum(r["count"] for r in shape)
    longs = min(MOST_TABLE, max(LEAST_TABLE, 1 << max(0, n - 1).bit_length()))
    table = _bit_table(windows, longs)

    def hits(words: Column, bits: Column, length: int) -> Column:
        def known(start: Column) -> Column:
            return let(F.xxhash64(F.slice(words, start, length)).bitwiseAND(longs * 64 - 1), lambda slot: F.call_function(
                "shiftright", F.get(bits, F.call_function("shiftright", slot, F.lit(6)).cast("int")), slot.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1)

        found = F.filter(F.sequence(F.lit(1), F.size(words) - (length - 1)), known)
        return F.when(F.size(words) >= length, F.transform(found, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), _phrase(words, i, length).alias("phrase")))).otherwise(F.array())

    def scan(words: Column) -> Column:
        near = F.concat(*[hits(words, table, k) for k in lengths], F.array().cast("array<struct<start:int,length:int,phrase:string>>"))
        return F.struct(F.size(words).cast("long").alias("n_words"), near.alias("near"))

    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), let(plain_words(F.col("text")), scan).alias("x"))
    near = scanned.select("doc_id", "text_hash", "x.n_words", F.explode_outer("x.near").alias("near"))
    # Clean documents get a phrase that no window has, each its own, or a join by phrase would gather them in one task.
    phrase = F.coalesce("near.phrase", F.concat(F.lit(" "), F.xxhash64("doc_id", "text_hash")))
    near = near.select("doc_id", "text_hash", "n_words", F.struct("near.start", "near.length").alias("span"), phrase.alias("phrase"))
    found = near.join(windows.select("phrase", "items"), "phrase", "left")
    of_hit = lambda c: F.when(F.col("items").isNotNull(), F.col(c))
    return found.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"), F.sort_array(F.collect_set(of_hit("span"))).alias("spans"), F.array_distinct(F.flatten(F.collect_set(of_hit("items")))).alias("items"))


def covered_words(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, s: let(s["start"] + s["length"], lambda end: F.struct(
        (a["n"] + F.greatest(F.lit(0), end - F.greatest(s["start"], a["end"]))).alias("n"), F.greatest(end, a["end"]).alias("end")))
    return F.aggregate(spans, zero, step, lambda a: a["n"])


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, hit words, and the items found, as counts and a digest of their sorted ids."""
    ids = F.array_join(F.sort_array(F.transform("items", lambda x: x.cast("string"))), ",")
    return find_leaks(docs, items).select(
        "doc_id", "n_words", covered_words(F.col("spans")).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, unchanged."""
    leaks = stored(find_leaks(docs, items).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "leaks")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_hash"]), "left_anti")
