"""Every dashboard figure kept current from the change feed.

Every micro-batch tells which documents changed, with their old and new version. The
old version's part leaves the running totals and the new one's enters, for all
groupings of the dashboard at once, so updates, deletes and late rows leave every
figure exact.

Totals are additive (rows, sums and numbers of values), one row for each category
and grouping, so a category without documents disappears and averages and the top
disease follow from them at any time. Each batch starts from the totals committed
before it: a batch repeated after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions import age_band, month_number
from wardline.operators import reports as R
from wardline.plans.state import VersionedState
from wardline.streaming.upsert import DocumentSink, run_document_stream

_SUMS = ["n", "age_sum", "age_n", "bill_sum", "bill_n"]
TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("grouping", "dimension", "series")] + [T.StructField(c, T.LongType()) for c in _SUMS]
)

#: Groupings of the dashboard: the category of a silver row, and for age groups a second one.
GROUPINGS = {
    "all": (None, None),
    "city": ("city", None),
    "disease": ("disease", None),
    "gender": ("gender", None),
    "payment_method": ("payment_method", None),
    "hospital_name": ("hospital_name", None),
    "admission_month": ("admission_month", None),
    "age_group": ("gender", "age_group"),
}


def contributions(silver: DataFrame, sign: int) -> DataFrame:
    """What silver rows add to (or with -1 take from) the totals, one row for each category present."""
    text = lambda name: (F.col(name).cast("string") if name else F.lit(None).cast("string"))
    rows = silver.select(
        "city", "disease", "gender", "payment_method", "hospital_name", month_number(F.col("admission_date")).alias("admission_month"),
        age_band(F.col("age")).alias("age_group"), F.col("age").cast("long").alias("age"), F.col("bill_amount").cast("long").alias("bill"),
    )
    groups = F.array(*[F.struct(F.lit(g).alias("grouping"), text(d).alias("dimension"), text(s).alias("series")) for g, (d, s) in GROUPINGS.items()])
    known = lambda c: F.count(c) * sign
    return rows.select(F.inline(groups), "age", "bill").groupBy("grouping", "dimension", "series").agg(
        known(F.lit(1)).alias("n"), (F.sum("age") * sign).alias("age_sum"), known("age").alias("age_n"), (F.sum("bill") * sign).alias("bill_sum"), known("bill").alias("bill_n")
    )


def _added_up(totals: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS]
    return totals.groupBy("grouping", "dimension", "series").agg(*sums).where(F.col("n") != 0)


class DashboardSink(DocumentSink):
    """``foreachBatch`` target that also keeps the dashboard's totals under ``path``."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.totals = VersionedState(self.spark, f"{self.path}/totals", TOTALS_SCHEMA, "grouping", 1)

    def changed(self, before: DataFrame, after: DataFrame, version: int) -> None:
        moves = contributions(before, -1).unionByName(contributions(after, 1))
        totals = self.totals.read(before=version).select(*TOTALS_SCHEMA.fieldNames()).unionByName(moves)
        self.totals.write_buckets(_added_up(totals).withColumn("bucket", F.lit(0)), [0], version)
        self.totals.commit([0], version)


def run_dashboard_stream(
    spark: SparkSession, source: str, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Takes in everything that has arrived in ``source`` and returns the current widgets.

    Progress lies in ``<path>/checkpoint``; running again after a stop goes on from there.
    """
    sink = DashboardSink(spark, path)
    run_document_stream(sink, source, file_glob, max_files_per_trigger)
    return current_widgets(sink.totals.read())


def current_widgets(totals: DataFrame) -> DataFrame:
    """All dashboard widgets from the running totals."""
    mean = lambda total, n: F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))
    some: Column = F.when(F.max("bill_n") > 0, F.max("bill_sum"))

    def dataset(grouping: str, *columns: Column) -> DataFrame:
        dimension = GROUPINGS[grouping][0]
        return totals.where(F.col("grouping") == grouping).select(F.col("dimension").alias(dimension), *columns)

    patients = F.col("n").alias("patient_count")
    kpis = totals.where("grouping = 'all'").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("total_patients"),
        F.round(F.try_divide(F.max("age_sum").cast("double"), F.max("age_n").cast("double")), 1).alias("average_age"),
        some.alias("total_revenue"),
    )
    diseases = dataset("disease", patients)
    return R.dashboard_widgets({
        "kpis": kpis,
        "cities": dataset("city", patients),
        "diseases": diseases,
        "genders": dataset("gender", F.col("n").alias("total_patients")),
        "payments": dataset("payment_method", F.col("n").alias("total_transactions")),
        "top_disease": R.dash_top_disease(diseases),
        "age_groups": dataset("age_group", F.col("series").alias("age_group"), patients),
        "hospitals": dataset("hospital_name", patients, mean("bill_sum", "bill_n").alias("avg_bill")),
        "city_bills": dataset("city", mean("bill_sum", "bill_n").alias("average_bill")),
        "monthly": dataset("admission_month", patients),
    })
