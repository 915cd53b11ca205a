"""The bronze, silver and gold refresh, its checks, and the run that chains them.

Every write is a full overwrite through Spark's commit protocol, so a layer
rerun after a failure at any point rebuilds its table from its input. Each
step reads the previous layer back from storage: lineage stays one layer long
and the JSON parse is never repeated downstream.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import (
    BRONZE_RULES,
    BRONZE_SCHEMA_NAME,
    BRONZE_TABLE,
    ENVELOPE_COLUMNS,
    GOLD_RULES,
    GOLD_SCHEMA_NAME,
    GOLD_TABLES,
    QUALITY_TABLE,
    REJECT_TABLE,
    RUN_LOG_TABLE,
    SILVER_COLUMNS,
    SILVER_RULES,
    SILVER_SCHEMA,
    SILVER_SCHEMA_NAME,
    SILVER_TABLE,
    SILVER_TEXT_COLUMNS,
)
from wardline.operators import quality as Q
from wardline.operators.envelope import bronze_profile
from wardline.operators.refine import accepted_of, classify_live, rejects_of, to_silver
from wardline.operators.summaries import summarize
from wardline.sources.layout import Layout
from wardline.sources.tables import read_if_present

LAYERS = [BRONZE_SCHEMA_NAME, SILVER_SCHEMA_NAME, GOLD_SCHEMA_NAME]
HISTORY_TABLE = "patients_clean_history"
PROFILE_TABLE = "patients_raw_profile"
QUALITY_SCHEMA_NAME = "quality"

#: The tables that a complete refresh writes, by layer.
LAYER_TABLES = [(BRONZE_SCHEMA_NAME, BRONZE_TABLE), (SILVER_SCHEMA_NAME, SILVER_TABLE)] + [(GOLD_SCHEMA_NAME, s.name) for s in GOLD_TABLES]

# Documents that were erased and must not come back.
ERASED_TABLE = "erased_documents"

# Which run wrote which table, and when.
WRITES_TABLE = "table_writes"
WRITES_SCHEMA = T.StructType([T.StructField("written_at", T.TimestampType()), T.StructField("run", T.LongType()), T.StructField("table_name", T.StringType())])
RUN_START = "-"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("task_run_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)


def run_concurrently(steps: list[Callable[[], object]], max_workers: int) -> list[object]:
    """Runs independent Spark actions from a few driver threads; the first failure is raised."""
    if max_workers <= 1 or len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class Refresh:
    """Refreshes the three layers of one :class:`Layout`."""

    spark: SparkSession
    layout: Layout
    parallel_writes: int = 4

    def __post_init__(self) -> None:
        self._run: int | None = None
        # Layers whose stored quality report was written after their last rewrite.
        self._fresh_reports: set[str] = set()

    # ---- tables -------------------------------------------------------------
    def table(self, namespace: str, name: str) -> DataFrame:
        return self.layout.read(self.spark, namespace, name)

    def bronze_table(self) -> DataFrame:
        return self.table(BRONZE_SCHEMA_NAME, BRONZE_TABLE)

    def silver_table(self) -> DataFrame:
        return self.table(SILVER_SCHEMA_NAME, SILVER_TABLE)

    def gold_table(self, name: str) -> DataFrame:
        return self.table(GOLD_SCHEMA_NAME, name)

    def row_count(self, namespace: str, name: str, layer: str | None = None) -> DataFrame:
        """``(layer, table_name, row_count)`` of a written table, read back from storage."""
        counted = self.table(namespace, name).agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(
            F.lit(layer or namespace).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )

    # ---- which run wrote which table ------------------------------------------
    def _writes(self) -> DataFrame | None:
        return read_if_present(self.spark, self.layout.path("ops", WRITES_TABLE), WRITES_SCHEMA, self.layout.fmt)

    def _note(self, table: str) -> None:
        # A folder for each note: tables are written at the same time.
        path = self.layout.path("ops", f"{WRITES_TABLE}/run={self._run}/table_name={table}")
        self.spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("written_at")).write.format(self.layout.fmt).mode("overwrite").save(path)

    def start_run(self) -> int:
        """Begins a run: the layer tables written from now on are noted as its own."""
        writes = self._writes()
        last = writes.agg(F.max("run")).first()[0] if writes is not None else None
        self._run = (last or 0) + 1
        self._note(RUN_START)
        return self._run

    def _write_table(self, df: DataFrame, namespace: str, table: str) -> None:
        self.layout.overwrite(df, namespace, table)
        if self._run is not None:
            self._note(table)

    def table_states(self) -> DataFrame:
        """What the latest run left behind, one row for each table of a complete refresh.

        ``state`` is ``current`` if the latest run wrote the table, ``stale`` if only
        an earlier one did and ``absent`` if this layout has no such table, which has
        no ``row_count`` either. A table that exists but can't be read raises.
        """
        writes = self._writes()
        newest = writes.agg(F.max("run")).first()[0] if writes is not None else None
        current = {r.table_name for r in writes.where(F.col("run") == newest).collect()} if newest else set()
        parts = []
        for layer, table in LAYER_TABLES:
            if self.layout.exists(self.spark, layer, table):
                state = "current" if table in current else "stale"
                parts.append(self.row_count(layer, table).withColumn("state", F.lit(state)))
            else:
                parts.append(self.spark.range(1).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(None).cast("long").alias("row_count"), F.lit("absent").alias("state")))
        return _union_all(parts).select("layer", "table_name", "state", "row_count")

    # ---- bronze -------------------------------------------------------------
    def bronze(self, source: DataFrame) -> DataFrame:
        """Copies the envelope unchanged into ``bronze.patients_raw``: deletes, NULLs and replays stay.

        Only documents that were erased from this layout before are left out.
        """
        erased = read_if_present(self.spark, self.layout.path("ops", ERASED_TABLE), "_id string", self.layout.fmt)
        if erased is not None:
            source = source.join(erased, "_id", "left_anti")
        self.layout.create_schemas(self.spark, LAYERS)
        self._fresh_reports.discard("bronze")
        self._write_table(source.select(*ENVELOPE_COLUMNS), BRONZE_SCHEMA_NAME, BRONZE_TABLE)
        return self.bronze_table()

    def bronze_profile(self) -> DataFrame:
        return bronze_profile(self.bronze_table())

    def bronze_quality(self) -> DataFrame:
        return Q.quality_report(self.bronze_table(), BRONZE_TABLE, BRONZE_RULES)

    def bronze_with_checks(self, source: DataFrame) -> DataFrame:
        """Bronze copy, then its profile and quality report stored beside it."""
        out = self.bronze(source)
        run_concurrently(
            [
                lambda: self.layout.overwrite(self.bronze_profile(), BRONZE_SCHEMA_NAME, PROFILE_TABLE),
                lambda: self.store_report(self.bronze_quality(), "bronze"),
            ],
            self.parallel_writes,
        )
        return out

    # ---- silver -------------------------------------------------------------
    def silver(self, standardize: bool = True, bronze: DataFrame | None = None) -> DataFrame:
        """Parses live bronze rows into ``silver.patients_clean``, replacing rows and schema."""
        source = bronze if bronze is not None else self.bronze_table()
        self._fresh_reports.discard("silver")
        self._write_table(to_silver(source, standardize), SILVER_SCHEMA_NAME, SILVER_TABLE)
        return self.silver_table()

    def silver_quality(self) -> DataFrame:
        return Q.quality_report(self.silver_table(), SILVER_TABLE, SILVER_RULES)

    def silver_with_checks(self, standardize: bool = True) -> DataFrame:
        out = self.silver(standardize)
        self.store_report(self.silver_quality(), "silver")
        return out

    def silver_with_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Quarantines rejected live rows and writes the rest to silver.

        The payload is parsed once into a staging table; silver and the
        quarantine table are then two pruned reads of it.
        """
        staged = classify_live(self.bronze_table())
        self.layout.overwrite(staged, SILVER_SCHEMA_NAME, "_classified")
        classified = self.table(SILVER_SCHEMA_NAME, "_classified")
        self._fresh_reports.discard("silver")
        self.layout.overwrite(rejects_of(classified), SILVER_SCHEMA_NAME, REJECT_TABLE)
        self._write_table(accepted_of(classified), SILVER_SCHEMA_NAME, SILVER_TABLE)
        return self.silver_table(), self.table(SILVER_SCHEMA_NAME, REJECT_TABLE)

    # ---- gold ---------------------------------------------------------------
    def gold(self, tables: list[str] | None = None) -> DataFrame | None:
        """Rebuilds the eight gold tables from silver; returns ``(table_name, row_count)``.

        With ``tables`` only those are rebuilt, and nothing is returned.
        The tables are independent aggregations of the stored silver table, each
        reading only its own columns; they are written as concurrent jobs.
        """
        silver = self.silver_table()
        self._fresh_reports.discard("gold")
        steps = [
            (lambda spec=spec: self._write_table(summarize(silver, spec), GOLD_SCHEMA_NAME, spec.name))
            for spec in GOLD_TABLES
            if tables is None or spec.name in tables
        ]
        run_concurrently(steps, self.parallel_writes)
        return self.gold_counts() if tables is None else None

    def gold_counts(self) -> DataFrame:
        return _union_all([self.row_count(GOLD_SCHEMA_NAME, s.name) for s in GOLD_TABLES]).select(
            "table_name", "row_count"
        )

    def gold_quality(self) -> DataFrame:
        return _union_all([Q.quality_report(self.gold_table(s.name), s.name, GOLD_RULES) for s in GOLD_TABLES])

    def gold_with_checks(self) -> DataFrame:
        out = self.gold()
        self.store_report(self.gold_quality(), "gold")
        return out

    # ---- reports ------------------------------------------------------------
    def store_report(self, report: DataFrame, layer: str) -> None:
        """Writes a layer's quality report to ``quality.quality_report_<layer>``."""
        self.layout.overwrite(report.select(F.lit(layer).alias("layer"), *Q.REPORT_COLUMNS), QUALITY_SCHEMA_NAME, f"{QUALITY_TABLE}_{layer}")
        self._fresh_reports.add(layer)

    def layer_report(self, layer: str) -> DataFrame:
        """A layer's quality report: the stored one when it is current, else computed now."""
        if layer in self._fresh_reports:
            return self.table(QUALITY_SCHEMA_NAME, f"{QUALITY_TABLE}_{layer}").select("layer", *Q.REPORT_COLUMNS)
        compute = {"bronze": self.bronze_quality, "silver": self.silver_quality, "gold": self.gold_quality}[layer]
        return compute().select(F.lit(layer).alias("layer"), *Q.REPORT_COLUMNS)

    def layer_validation(self) -> DataFrame:
        """One report over all layers: presets, schema checks and empty-text checks; stored as a table."""
        bronze = self.bronze_table()
        silver = self.silver_table()
        parts = [
            self.layer_report("bronze"),
            self.layer_report("silver"),
            self.layer_report("gold"),
            Q.schema_checks(bronze, BRONZE_TABLE, ENVELOPE_COLUMNS).select(F.lit("bronze").alias("layer"), *Q.REPORT_COLUMNS),
            Q.schema_checks(silver, SILVER_TABLE, SILVER_COLUMNS).select(F.lit("silver").alias("layer"), *Q.REPORT_COLUMNS),
            Q.empty_string_checks(silver, SILVER_TABLE, SILVER_TEXT_COLUMNS).select(
                F.lit("silver").alias("layer"), *Q.REPORT_COLUMNS
            ),
        ]
        self.layout.overwrite(_union_all(parts), QUALITY_SCHEMA_NAME, QUALITY_TABLE)
        return self.table(QUALITY_SCHEMA_NAME, QUALITY_TABLE)

    def gold_audit(self) -> DataFrame:
        """Per expected gold table: present, rows, and rows with a NULL grouping column."""
        parts = []
        for spec in GOLD_TABLES:
            if not self.layout.exists(self.spark, GOLD_SCHEMA_NAME, spec.name):
                parts.append(
                    self.spark.createDataFrame(
                        [(spec.name, False, 0, 0)],
                        "table_name string, present boolean, row_count bigint, null_dimension_rows bigint",
                    )
                )
                continue
            dims = spec.keys if spec.name == "age_group_analysis" else spec.keys[:1]
            null_dim = F.lit(False)
            for d in dims:
                null_dim = null_dim | F.col(d).isNull()
            parts.append(
                self.gold_table(spec.name).agg(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(True).alias("present"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(null_dim).cast("bigint").alias("null_dimension_rows"),
                )
            )
        return _union_all(parts)

    def reconcile_gold(self) -> DataFrame:
        """Per counted gold table: the sum of its count column against the silver row count."""
        silver_total = self.silver_table().count()
        parts = [
            self.gold_table(s.name).agg(
                F.lit(s.name).alias("table_name"),
                F.coalesce(F.sum(s.count_column), F.lit(0)).cast("bigint").alias("gold_total"),
            )
            for s in GOLD_TABLES
            if s.count_column
        ]
        return _union_all(parts).select(
            "table_name",
            "gold_total",
            F.lit(silver_total).cast("bigint").alias("silver_total"),
            (F.col("gold_total") == F.lit(silver_total)).alias("matches"),
        )

    def reconcile_layers(self, source: DataFrame) -> DataFrame:
        """Row counts of source, bronze (deleted, unflagged) and silver, and whether they agree."""
        src = source.agg(F.count(F.lit(1)).alias("v")).select(F.lit("source_rows").alias("k"), "v")
        b = self.bronze_table().agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col("_deleted")).cast("bigint").alias("deleted_rows"),
            F.count_if(F.col("_deleted").isNull()).cast("bigint").alias("null_flag_rows"),
        )
        bronze_kv = b.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in ("bronze_rows", "deleted_rows", "null_flag_rows")]
                )
            )
        )
        s = self.silver_table().agg(F.count(F.lit(1)).alias("v")).select(F.lit("silver_rows").alias("k"), "v")
        kv = src.unionByName(bronze_kv).unionByName(s)
        names = ["source_rows", "bronze_rows", "deleted_rows", "null_flag_rows", "silver_rows"]
        wide = kv.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).cast("bigint").alias(n) for n in names])
        return wide.select(
            *names,
            (F.col("source_rows") == F.col("bronze_rows")).alias("source_matches"),
            (F.col("silver_rows") == F.col("bronze_rows") - F.col("deleted_rows") - F.col("null_flag_rows")).alias(
                "silver_matches"
            ),
        )

    # ---- history ------------------------------------------------------------
    def silver_for_run(self, source: DataFrame, cutoff) -> DataFrame:
        """Refreshes silver from the envelope rows synced at or before ``cutoff`` and keeps it in history.

        History is one table partitioned by ``run_id`` (the cut-off in epoch
        microseconds); a rerun of the same run replaces only its partition.
        """
        run_id = run_number(cutoff)
        rows = to_silver(source.where(F.col("_synced_at") <= F.lit(cutoff)))
        # The marker row keeps a run without rows a partition of its own, so it replaces an earlier result.
        marker = self.spark.createDataFrame([()], T.StructType([])).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields], F.lit(True).alias("_marker")
        )
        rows = rows.withColumn("_marker", F.lit(False)).unionByName(marker).withColumn("run_id", F.lit(run_id).cast("bigint"))
        (
            rows.write.format(self.layout.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .save(self.layout.path(SILVER_SCHEMA_NAME, HISTORY_TABLE))
        )
        return self.history_run(cutoff)

    def history_run(self, cutoff) -> DataFrame:
        schema = T.StructType(SILVER_SCHEMA.fields + [T.StructField("_marker", T.BooleanType()), T.StructField("run_id", T.LongType())])
        path = self.layout.path(SILVER_SCHEMA_NAME, HISTORY_TABLE)
        history = self.spark.read.format(self.layout.fmt).schema(schema).load(path)
        return history.where((F.col("run_id") == F.lit(run_number(cutoff))) & ~F.col("_marker")).select(*SILVER_COLUMNS)

    def history_cutoffs(self) -> list[dt.datetime]:
        """The cut-offs of all runs kept in history."""
        path = self.layout.path(SILVER_SCHEMA_NAME, HISTORY_TABLE)
        runs = read_if_present(self.spark, path, "_marker boolean, run_id bigint", self.layout.fmt)
        found = [] if runs is None else runs.where("_marker").select("run_id").collect()
        return [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r.run_id) for r in found]

    def restore(self, cutoff) -> DataFrame:
        """Overwrites the current silver table with the rows the run at ``cutoff`` produced."""
        self._fresh_reports.discard("silver")
        self._write_table(self.history_run(cutoff), SILVER_SCHEMA_NAME, SILVER_TABLE)
        return self.silver_table()

    # ---- run log ------------------------------------------------------------
    def record(self, run_id: int, task: str, started: float, succeeded: bool, reason: str | None) -> None:
        """Appends one attempt to ``<root>/ops/run_log``, in the shape the health jobs read."""
        row = (
            uuid.uuid4().int >> 65,
            run_id,
            task,
            1,
            _utc(started),
            float(time.time() - started),
            succeeded,
            reason,
        )
        self.spark.createDataFrame([row], RUN_LOG_SCHEMA).write.format(self.layout.fmt).mode("append").save(
            self.layout.path("ops", RUN_LOG_TABLE)
        )

    def run_all(self, source: DataFrame) -> DataFrame:
        """Bronze, then silver, then gold; a failed layer stops the run.

        Each task's attempt is recorded in the run log. The result has one row
        per written table: ``layer, table_name, row_count``.
        """
        run_id = uuid.uuid4().int >> 65
        self.start_run()
        steps = [
            ("bronze", lambda: self.bronze_with_checks(source)),
            ("silver", lambda: self.silver_with_checks()),
            ("gold", lambda: self.gold_with_checks()),
        ]
        for task, step in steps:
            started = time.time()
            try:
                step()
            except Exception as exc:
                self.record(run_id, task, started, False, f"{type(exc).__name__}: {exc}")
                raise
            self.record(run_id, task, started, True, None)
        parts = [
            self.row_count(BRONZE_SCHEMA_NAME, BRONZE_TABLE, "bronze"),
            self.row_count(SILVER_SCHEMA_NAME, SILVER_TABLE, "silver"),
        ] + [self.row_count(GOLD_SCHEMA_NAME, s.name, "gold") for s in GOLD_TABLES]
        return _union_all(parts)

    def run_log(self) -> DataFrame:
        return self.table("ops", RUN_LOG_TABLE)


def run_number(ts) -> int:
    """The number of the run that ended at a moment: its microseconds since 1970."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = ts - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _utc(seconds: float):
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc)
