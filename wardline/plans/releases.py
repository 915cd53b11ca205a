"""Silver and gold tables kept as one set for each run, with one run current.

All tables of a run are written aside first. One manifest row then makes them
visible together; a second kind of row names the run that readers see as current.
Going back to an earlier run is one such row: nothing is copied, and silver and
gold can never come from different runs. A repeated run gets new folders, and its
newest manifest row counts, so it replaces the earlier rows even when it has none.

The manifest has a few small rows for each run and is read by the driver; one
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import GOLD_TABLES, NULL_RATE_ALERT_PCT, SILVER_RULES, SILVER_TABLE, SUMMARY_BY_NAME
from wardline.operators.summaries import summarize
from wardline.plans.layers import run_concurrently
from wardline.sources.tables import read_if_present

STORED, CURRENT = "stored", "current"
_MANIFEST = T.StructType([T.StructField("event", T.StringType()), T.StructField("run", T.LongType()), T.StructField("attempt", T.LongType()), T.StructField("number", T.LongType())])
RELEASE_TABLES = [SILVER_TABLE] + [s.name for s in GOLD_TABLES]


@dataclass
class Releases:
    """Table sets under ``root``, each under the number of its run."""

    spark: SparkSession
    root: str
    parallel_writes: int = 4

    def _events(self) -> list:
        found = read_if_present(self.spark, f"{self.root}/manifest", _MANIFEST)
        return sorted(found.collect(), key=lambda e: e.number) if found is not None else []

    def _note(self, event: str, run: int, attempt: int) -> None:
        number = 1 + max((e.number for e in self._events()), default=0)
        row = self.spark.createDataFrame([(event, run, attempt, number)], _MANIFEST)
        row.write.mode("append").parquet(f"{self.root}/manifest")

    def runs(self) -> dict[int, int]:
        """Every stored run with its newest attempt."""
        return {e.run: e.attempt for e in self._events() if e.event == STORED}

    def _last_published(self):
        return next((e for e in reversed(self._events()) if e.event == CURRENT), None)

    def current_run(self) -> int | None:
        """The run whose tables readers see, or None before any was published."""
        last = self._last_published()
        return None if last is None else last.run

    def store(self, run: int, silver: DataFrame) -> None:
        """Keeps silver and the eight gold tables made from it under ``run``, not yet current."""
        # Numbers of attempts never repeat, so leftovers of a stopped attempt are never read.
        attempt = int(dt.datetime.now().timestamp() * 1_000_000)
        folder = lambda table: f"{self.root}/{table}/run={run}/attempt={attempt}"
        silver.write.parquet(folder(SILVER_TABLE))
        kept = self.spark.read.schema(silver.schema).parquet(folder(SILVER_TABLE))
        run_concurrently([lambda s=s: summarize(kept, s).write.parquet(folder(s.name)) for s in GOLD_TABLES], self.parallel_writes)
        self._note(STORED, run, attempt)

    def publish(self, run: int) -> None:
        """Makes a stored run current: all nine tables change together."""
        attempt = self.runs().get(run)
        if attempt is None:
            raise ValueError(f"run {run} was never stored")
        self._note(CURRENT, run, attempt)

    def _read(self, table: str, attempts: dict[int, int]) -> DataFrame:
        base = f"{self.root}/{table}"
        paths = [f"{base}/run={r}/attempt={a}" for r, a in attempts.items()]
        found = self.spark.read.option("basePath", base).parquet(*paths).drop("attempt")
        return found.withColumn("run", F.col("run").cast("long"))

    def read(self, table: str, run: int) -> DataFrame:
        """A table as a stored run made it, current or not."""
        return self._read(table, {run: self.runs()[run]}).drop("run")

    def current(self, table: str) -> DataFrame | None:
        """The current rows of a table; None while nothing is published."""
        last = self._last_published()
        return None if last is None else self._read(table, {last.run: last.attempt}).drop("run")

    def gold_history(self) -> DataFrame | None:
        """Every figure of every run's gold tables: (run, table_name, dimension, series, measure, value)."""
        runs = self.runs()
        parts = [_figures(self._read(s.name, runs), s.name) for s in GOLD_TABLES] if runs else []
        out = parts[0] if parts else None
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def publish_if_filled(releases: Releases, run: int, most: float = NULL_RATE_ALERT_PCT / 100) -> DataFrame:
    """Publishes a stored run if its silver table has rows and its required columns are filled.

    Returns ``column_name``, ``null_share`` and ``held_back`` for each required
    column: more than ``most`` of its values are missing, or there are no rows (a
    NULL share). If any column holds the run back, readers keep what they had.
    """
    silver = releases.read(SILVER_TABLE, run)
    shares = silver.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in SILVER_RULES.null_columns]).first().asDict()
    report = [(c, share, share is None or share > most) for c, share in shares.items()]
    if not any(held for _, _, held in report):
        releases.publish(run)
    return releases.spark.createDataFrame(report, "column_name string, null_share double, held_back boolean")


def _figures(rows: DataFrame, name: str) -> DataFrame:
    summary = SUMMARY_BY_NAME[name]
    second = F.col(summary.keys[1]) if len(summary.keys) > 1 else F.lit(None)
    measures = F.array(*[F.struct(F.lit(m.name).alias("measure"), F.col(m.name).cast("double").alias("value")) for m in summary.measures])
    return rows.select("run", F.lit(name).alias("table_name"), F.col(summary.keys[0]).alias("dimension"), second.cast("string").alias("series"), F.inline(measures))

