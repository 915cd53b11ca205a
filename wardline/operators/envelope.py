"""Operators on the change envelope (``_id``, ``data``, ``_deleted``, ``_synced_at``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.domain import ENVELOPE_COLUMNS


def filter_live(raw: DataFrame, flag: str = "_deleted") -> DataFrame:
    """Rows whose delete flag is false; true and NULL flags are both dropped."""
    return raw.where(~F.col(flag))


def null_payload_rows(raw: DataFrame) -> DataFrame:
    """Rows that carry no payload at all (``data`` is NULL)."""
    return raw.where(F.col("data").isNull())


def empty_payload_rows(raw: DataFrame) -> DataFrame:
    """Rows whose payload is exactly the empty string; blank text is not empty."""
    return raw.where(F.col("data") == "")


def preview_limit(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; which ones is up to the scan order."""
    return df.limit(n)


def version_rank(flag: Column) -> Column:
    """Tie-break rank of the delete flag among versions synced at the same instant.

    A delete (true) beats an update (false), which beats an unknown flag (NULL).
    """
    return F.when(flag, 2).when(~flag, 1).otherwise(0)


def dedup_latest(raw: DataFrame) -> DataFrame:
    """Keeps the latest delivered version of every document of the envelope.

    The winner has the greatest ``_synced_at``; ties go to the higher
    :func:`version_rank`, then to the greater ``data`` (byte order of UTF-8
    equals code point order), a NULL payload lowest. Identical rows are one
    version. The whole rule is one ``max`` of a struct per ``_id``, so Spark
    merges versions map-side before the shuffle: a document id holding a third
    of all rows still sends one row per map task.
    """
    ordering = F.struct(
        F.col("_synced_at").alias("o"),
        version_rank(F.col("_deleted")).alias("r"),
        F.col("data").alias("p"),
    )
    latest = raw.groupBy("_id").agg(F.max(ordering).alias("v"))
    rank = F.col("v.r")
    return latest.select(
        "_id",
        F.col("v.p").alias("data"),
        F.when(rank == 2, True).when(rank == 1, False).alias("_deleted"),
        F.col("v.o").alias("_synced_at"),
    )


def duplicate_key_surplus(raw: DataFrame, keys: Sequence[str] = ("_id",)) -> DataFrame:
    """Rows minus distinct key values; a NULL key counts as one value.

    ``count(DISTINCT struct(keys))`` keeps NULL keys as a value, as
    ``dropDuplicates`` does.
    """
    key = F.struct(*[F.col(k) for k in keys])
    return raw.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_records"))


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows that occur at least twice, with their number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def null_profile(df: DataFrame) -> DataFrame:
    """One wide row: the NULL count of every column under the column's own name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def bronze_profile(raw: DataFrame) -> DataFrame:
    """Envelope profile as (metric, value): counts, distinct rows, NULLs, empties, surplus ids.

    Rows are counted per distinct row, then per id, then in all: each step
    starts from the one before, so the payload is shuffled once at most.
    """
    n, d = F.col("n"), F.col("d")
    rows = raw.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    where = lambda condition, name: F.sum(F.when(condition, n).otherwise(0)).alias(name)
    per_id = rows.groupBy("_id").agg(
        F.sum(n).alias("n"),
        F.count(F.lit(1)).alias("d"),
        where(F.col("data").isNull(), "null_data"),
        where(F.col("_deleted").isNull(), "null_deleted"),
        where(F.col("_synced_at").isNull(), "null_synced_at"),
        where(F.col("data") == "", "empty_data"),
    )
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    stats = per_id.agg(
        total(n, "total_records"),
        total(d, "distinct_records"),
        total(F.when(F.col("_id").isNull(), n), "null_id"),
        *[total(F.col(c), c) for c in ("null_data", "null_deleted", "null_synced_at", "empty_data")],
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    metrics = [
        ("total_records", F.col("total_records")),
        ("distinct_records", F.col("distinct_records")),
        ("duplicate_rows", F.col("total_records") - F.col("distinct_records")),
        ("null_id", F.col("null_id")),
        ("null_data", F.col("null_data")),
        ("null_deleted", F.col("null_deleted")),
        ("null_synced_at", F.col("null_synced_at")),
        ("empty_data", F.col("empty_data")),
        ("duplicate_id_surplus", F.col("total_records") - F.col("distinct_ids")),
    ]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("bigint").alias("value")) for m, v in metrics])
    return stats.select(F.inline(rows))
