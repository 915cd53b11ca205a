"""Small helpers: words of a text, a local name inside an expression, tables in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.layout import workspace_root

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    A plain column alias doesn't promise that: the optimizer may copy its
    expression into a lambda, which then computes it for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder that driver and executors can all reach, under ``spark.checkpoint.dir``.

    A cluster without that setting raises; only a local session gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or workspace_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to shared storage and reads it back: lineage ends here and sizes are known."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
