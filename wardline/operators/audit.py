"""What each delivered change did to its document, and comparing rows with their predecessors at any skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.domain import PAYLOAD_KEYS
from wardline.operators.envelope import version_rank
from wardline.operators.refine import PARSED, with_payload

#: Bytes of change texts and rows that one task sorts.
TASK_BYTES = 64 << 20
CREATED, DELETED, UPDATED = "created", "deleted", "updated"


def with_previous(
    rows: DataFrame, order: Sequence[str], carried: Sequence[str], path: str, ranges: int | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda dealt: dealt
) -> DataFrame:
    """Adds ``previous``: the ``carried`` columns of the row before, NULL for the first row of all.

    ``order`` must tell all rows apart. Rows are dealt by ranges of the whole
    order, not by a key, so versions of one busy document spread over many
    tasks. Within a range the predecessor is the row before; for the first row
    it is the last one of the range before, which takes one row a range. The
    ranges are stored under ``path``, since both steps need the same ones. With
    their number given, no task of any step sorts more than a few ranges.

    Dealing computes the rows twice, first to find the ranges. ``prepare`` runs
    once, on the rows dealt: it adds costly columns and drops those that only the
    order needs, as stored rows are numbered. It must keep each row in its place.
    """
    spark = rows.sparkSession
    dealt = prepare(rows.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order))
    dealt = dealt.withColumn("_range", F.spark_partition_id()).withColumn("_number", F.monotonically_increasing_id())
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    if ranges:
        dealt = dealt.repartition(ranges, "_range")  # a reading task may hold many small files
    # Whole rows and an outer join: both steps then need the same columns and rows, and Spark reads and deals them once.
    last = dealt.groupBy("_range").agg(F.max_by(F.struct(*dealt.columns), "_number").alias("_last"))
    edges = last.select("_range", F.lag(F.struct(*[F.col(f"_last.{c}") for c in carried])).over(Window.orderBy("_range")).alias("_edge"))
    before = F.lag(F.struct(*carried)).over(Window.partitionBy("_range").orderBy("_number"))
    joined = dealt.withColumn("_before", before).join(F.broadcast(edges), "_range", "left")
    return joined.withColumn("previous", F.coalesce("_before", "_edge")).drop("_range", "_number", "_before", "_edge")


def document_changes(raw: DataFrame, path: str) -> DataFrame:
    """The field-by-field audit trail of the envelope: what each change did to its document.

    Replayed rows count once. A live row leaves a document, any other row leaves
    none; each is compared with what the version before it left. One row tells
    that a document was created or deleted, one row for each differing field
    that it was updated, with both values as text.
    """
    size = raw.agg(F.sum(F.coalesce(F.octet_length("data"), F.lit(0)) + 200)).first()[0] or 0
    ranges = max(raw.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    rows = raw.repartition(ranges, *raw.columns).distinct().withColumn("_rank", version_rank(F.col("_deleted")))
    names = [n for n in PAYLOAD_KEYS if n != "_id"]
    document = F.struct(*[F.col(f"{PARSED}.{n}").cast("string").alias(n) for n in names])

    def parsed(versions: DataFrame) -> DataFrame:
        texts = versions.withColumn("_text", F.when(~F.col("_deleted"), F.col("data")))
        return with_payload(texts, "_text").select("_id", "_synced_at", F.when(~F.col("_deleted"), document).alias("document"))

    compared = with_previous(rows, ["_id", "_synced_at", "_rank", "data"], ["_id", "document"], path, ranges, parsed)
    compared = compared.select("_id", "_synced_at", "document", F.when(F.col("previous._id") == F.col("_id"), F.col("previous.document")).alias("old"))

    def change(kind: str, field=None, old=None, new=None):
        text = lambda c, name: (F.lit(None).cast("string") if c is None else c).alias(name)
        return F.struct(F.lit(kind).alias("change"), text(field, "field"), text(old, "old_value"), text(new, "new_value"))

    differing = F.filter(
        F.array(*[change(UPDATED, F.lit(n), F.col(f"old.{n}"), F.col(f"document.{n}")) for n in names]),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    there, was = F.col("document").isNotNull(), F.col("old").isNotNull()
    changes = F.when(there & was, differing).when(there, F.array(change(CREATED))).when(was, F.array(change(DELETED)))
    return compared.select("_id", F.col("_synced_at").alias("changed_at"), F.inline(changes))
