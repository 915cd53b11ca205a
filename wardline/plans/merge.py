"""Incremental merge of envelope changes into the current state of live documents.

The state (``_id`` plus the silver columns) is a
:class:`~wardline.plans.state.VersionedState` bucketed by document id. A
merge reads the high-water mark of the newest committed version, takes the
envelope rows synced after it, keeps the latest version of each changed
document, and rewrites only the buckets those documents fall in: the
bucket's current rows minus the changed ids (a left anti join), plus the
changed documents that are live. The new mark is stored in the commit row
that makes the new version visible, so data and mark commit together; a
merge stopped before its commit leaves nothing visible and its rerun
replaces the partial folders.

Rows after the mark are always newer than every row in the state, so the
latest change of a document wins without comparing with the state, and
applying the same changes twice gives the same state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import SILVER_SCHEMA
from wardline.operators.envelope import dedup_latest
from wardline.operators.refine import silver_with_id
from wardline.plans.state import VersionedState

CURRENT_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + list(SILVER_SCHEMA.fields))
CURRENT_COLUMNS = CURRENT_SCHEMA.fieldNames()


@dataclass
class MergeStore:
    """Current live documents under ``path``, bucketed by document id and versioned."""

    spark: SparkSession
    path: str
    buckets: int | None = None
    fmt: str = "parquet"
    state: VersionedState = field(init=False)

    def __post_init__(self) -> None:
        self.state = VersionedState(self.spark, self.path, CURRENT_SCHEMA, "_id", self.buckets, self.fmt)

    def committed_version(self, before: int | None = None) -> int | None:
        return self.state.committed_version(before)

    def high_water_mark(self):
        """The sync time up to which changes are applied; None when nothing is applied yet."""
        return self.state.high_water_mark()

    def current(self, before: int | None = None) -> DataFrame:
        """Live documents of the newest committed versions (below ``before``): ``_id`` plus silver columns."""
        return self.state.read(before).select(*CURRENT_COLUMNS)

    def stage(self, latest: DataFrame, version: int) -> DataFrame:
        """Writes the changed documents of ``version`` once and reads them back.

        Finding the touched buckets and rewriting them both read the change
        set; staging it computes the de-duplication once, and a rerun of the
        version replaces its own staging folder.
        """
        path = f"{self.path}/staging/version={version}"
        latest.write.format(self.fmt).mode("overwrite").save(path)
        return self.spark.read.format(self.fmt).load(path)

    def apply(self, latest: DataFrame, version: int, hwm=None, touched: list[int] | None = None) -> list[int]:
        """Writes and commits ``version``: the latest versions of changed documents replace their old rows.

        ``latest`` holds one envelope row per changed document. Returns the
        buckets rewritten.
        """
        touched = touched if touched is not None else self.state.touched_buckets(latest)
        base = self.state.read(before=version, only=touched)
        kept = base.join(latest.select("_id"), on="_id", how="left_anti").select(*CURRENT_COLUMNS)
        upserts = silver_with_id(latest)
        self.state.write_buckets(kept.unionByName(upserts), touched, version)
        self.state.commit(touched, version, hwm)
        return touched


def merge_changes(store: MergeStore, envelope: DataFrame, until=None) -> DataFrame:
    """Applies the envelope rows synced after the stored mark (and at or before ``until``).

    Returns the new current state. With ``until`` the new mark is ``until``
    itself, otherwise the greatest sync time applied.
    """
    commits = store.state.commits()
    hwm = commits[-1][2] if commits else None
    version = (commits[-1][0] if commits else 0) + 1
    changes = envelope
    if hwm is not None:
        changes = changes.where(F.col("_synced_at") > F.lit(hwm))
    if until is not None:
        changes = changes.where(F.col("_synced_at") <= F.lit(until))
    latest = store.stage(dedup_latest(changes), version)
    if until is not None:
        new_hwm = until
    else:
        # The newest latest version is the newest change: one scan of the staged set.
        newest = latest.agg(F.max("_synced_at")).first()[0]
        new_hwm = newest if newest is not None else hwm
    store.apply(latest, version, new_hwm)
    return store.current()
