"""Analytics over silver: daily anomalies, monthly trend, bill quantiles, distinct patients, a bill model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import strict_date
from wardline.sources.layout import workspace_root


def admission_anomalies(silver: DataFrame, z_threshold: float = 3.0, key: str = "hospital_name") -> DataFrame:
    """Days on which a hospital's admissions lie more than ``z_threshold`` standard deviations off its mean.

    Counts per (hospital, day) come from a partial aggregation; the mean and
    population deviation then run as a window over that daily grain, whose
    size per hospital is bounded by the calendar, not by the row count.
    Rows without a valid yyyy-MM-dd admission date form a NULL day that the
    statistics skip and the output drops; a hospital with zero deviation
    yields nothing. Filtering only after the window keeps the JSON parse of a
    lazily derived silver frame from being evaluated twice.
    """
    day = strict_date(F.col("admission_date"))
    daily = silver.groupBy(key, day.alias("admission_day")).agg(F.count(F.lit(1)).alias("patient_count"))
    valid_count = F.when(F.col("admission_day").isNotNull(), F.col("patient_count"))
    per_key = Window.partitionBy(key)
    mean = F.avg(valid_count).over(per_key)
    sd = F.stddev_pop(valid_count).over(per_key)
    scored = daily.select(
        key,
        "admission_day",
        "patient_count",
        F.when(sd > 0, (F.col("patient_count") - mean) / sd).alias("z_score"),
    )
    return scored.where(F.col("admission_day").isNotNull() & (F.abs(F.col("z_score")) > z_threshold))


def admission_trend(silver: DataFrame, key: str = "hospital_name") -> DataFrame:
    """Least-squares line through each hospital's monthly admission counts, with next month's forecast.

    Months run from the hospital's first to its last month with admissions,
    empty months counting 0. With x = 0..m-1 the sums over x are closed forms
    and the sums over counts are plain aggregates, so the fit is a single
    partial aggregation per hospital with no calendar to generate. Rows
    without a valid date are skipped by the aggregates themselves.
    """
    day = strict_date(F.col("admission_date"))
    mi = (F.year(day) * 12 + F.month(day) - 1).cast("bigint")
    agg = silver.groupBy(key).agg(
        F.min(mi).alias("first"),
        F.max(mi).alias("last"),
        F.count(mi).cast("double").alias("sy"),
        F.sum(mi).alias("smi"),
    ).where(F.col("first").isNotNull())
    m = (F.col("last") - F.col("first") + 1).cast("double")
    sx = m * (m - 1) / 2
    sxx = (m - 1) * m * (2 * m - 1) / 6
    sxy = (F.col("smi") - F.col("first") * F.col("sy").cast("bigint")).cast("double")
    slope = F.when(m > 1, (m * sxy - sx * F.col("sy")) / (m * sxx - sx * sx))
    intercept = (F.col("sy") - slope * sx) / m
    first_month = F.make_date(
        F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)
    )
    return agg.select(
        key,
        first_month.alias("first_month"),
        m.cast("int").alias("months"),
        slope.alias("slope"),
        (intercept + slope * m).alias("next_month_forecast"),
    )


def bill_percentiles(silver: DataFrame, key: str = "hospital_name", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile bill per hospital.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds the data shuffled regardless of group sizes; with the
    default accuracy the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("bill_amount", [0.5, 0.9], accuracy)
    out = silver.groupBy(key).agg(F.count("bill_amount").alias("n"), q.alias("_q"))
    return out.select(
        key,
        "n",
        F.col("_q")[0].cast("int").alias("p50_bill"),
        F.col("_q")[1].cast("int").alias("p90_bill"),
    )


def distinct_patients_estimate(silver: DataFrame, key: str = "hospital_name", rsd: float = 0.01) -> DataFrame:
    """Admission rows and a HyperLogLog++ estimate of distinct patient ids per hospital."""
    return silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("admission_rows"),
        F.approx_count_distinct("patient_id", rsd).alias("distinct_patients"),
    )


BILL_CATEGORIES = ["hospital_name", "disease", "city", "gender", "payment_method"]
BILL_NUMBERS = ["age", "stay_days", "stay_known"]
#: Columns that categories are hashed to; free text can't widen the model.
BILL_BUCKETS = 1 << 12


def bill_rows(silver: DataFrame) -> DataFrame:
    """Silver rows as inputs of the bill model; ``usable`` marks those with a bill and an age in range."""
    stay = F.datediff(strict_date(F.col("discharge_date")), strict_date(F.col("admission_date")))
    known = F.coalesce(stay >= 0, F.lit(False))
    return silver.select(
        "patient_id",
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in BILL_CATEGORIES],
        F.col("age").cast("double").alias("age"),
        F.when(known, stay).otherwise(0).cast("double").alias("stay_days"),
        known.cast("double").alias("stay_known"),
        F.col("bill_amount").cast("double").alias("label"),
        F.coalesce(F.col("bill_amount").between(0, 1_000_000) & F.col("age").between(0, 120), F.lit(False)).alias("usable"),
    )


def bill_prediction_model(silver: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Trains a linear model of the bill on hospital, disease, city, gender, payment, age and stay.

    Patients are split into training and held-out ones by a hash of their id, so
    all versions and stays of a patient fall on one side, in every run. The
    result is one row of held-out error next to that of always predicting the
    training mean, with the rows left out for want of a bill or age in range.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.regression import LinearRegression

    workspace_root(silver.sparkSession)
    held_out = F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(1000)) < int(test_share * 1000)
    # Stored before any filter, so documents are parsed once.
    rows = bill_rows(silver).withColumn("_holdout", held_out).checkpoint(eager=True)
    train, test = (rows.where(F.col("usable") & side) for side in (~F.col("_holdout"), F.col("_holdout")))
    n_train, n_test, left_out = rows.agg(
        F.count_if(F.col("usable") & ~F.col("_holdout")), F.count_if(F.col("usable") & F.col("_holdout")), F.count_if(~F.col("usable"))
    ).first()
    schema = "model string, n_train bigint, n_test bigint, n_left_out bigint, rmse double, mae double, r2 double, baseline_rmse double"
    counts = ("linear_regression", n_train, n_test, left_out)
    if n_train == 0 or n_test == 0:
        # Nothing to fit or to score: the counts say so and the errors stay NULL.
        return silver.sparkSession.createDataFrame([(*counts, None, None, None, None)], schema)

    hashed = FeatureHasher(inputCols=BILL_CATEGORIES + BILL_NUMBERS, outputCol="features", numFeatures=BILL_BUCKETS)
    model = Pipeline(stages=[hashed, LinearRegression(regParam=0.1, solver="l-bfgs", maxIter=100)]).fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    off = F.col("label") - F.col("prediction")
    errors = model.transform(test).agg(
        F.sqrt(F.avg(off * off)), F.avg(F.abs(off)), 1 - F.sum(off * off) / F.nullif(F.var_pop("label") * F.count("label"), F.lit(0.0)),
        F.sqrt(F.avg((F.col("label") - mean) * (F.col("label") - mean))),
    ).first()
    return silver.sparkSession.createDataFrame([(*counts, *errors)], schema)


def daily_census(stays: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Stays that cover each day up to ``last_day``, per hospital: (hospital_name, day, in_house).

    A stay covers its admission and discharge day and all between; without a
    discharge it lasts to ``last_day``. Stays add one at their first day and
    take it away after their last, so a long stay costs two rows.
    """
    first, last = strict_date(F.col("admission_date")), F.lit(last_day).cast("date")
    end = F.when(F.col("discharge_date").isNull(), last).otherwise(strict_date(F.col("discharge_date")))
    spans = stays.select("hospital_name", first.alias("first"), end.alias("end")).select("hospital_name", F.when(F.col("end") >= F.col("first"), F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add(F.least("end", last), 1).alias("day"), F.lit(-1).alias("change")))).alias("moves"), "first")
    moves = spans.select("hospital_name", "first", F.explode("moves").alias("m")).where(F.col("first") <= last)
    changes = moves.groupBy("hospital_name", "m.day").agg(F.sum("m.change").alias("change"))
    in_order = Window.partitionBy("hospital_name").orderBy("day")
    levels = changes.select("hospital_name", "day", F.sum("change").over(in_order).alias("in_house"), F.lead("day").over(in_order).alias("next"))
    covered = levels.where(F.col("in_house") > 0)
    return covered.select("hospital_name", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "in_house")


def row_count_diff(source: DataFrame, silver: DataFrame, key: str = "patient_id") -> DataFrame:
    """Keys whose number of rows differs between two tables, with both numbers; NULL is a key."""
    side = lambda df, s, t: df.select(F.col(key).cast("bigint").alias(key), F.lit(s).alias("s"), F.lit(t).alias("t"))
    counts = side(source, 1, 0).unionByName(side(silver, 0, 1)).groupBy(key).agg(F.sum("s").alias("source_rows"), F.sum("t").alias("silver_rows"))
    return counts.where(F.col("source_rows") != F.col("silver_rows"))


def length_of_stay(silver: DataFrame) -> DataFrame:
    """Length of stay per hospital and disease from the text admission and discharge dates.

    A stay is valid when both dates are strict yyyy-MM-dd days and discharge is
    not before admission. Rows with a discharge before admission and rows still
    admitted (no discharge) are counted apart, so dirty dates stay visible.
    """
    admit = strict_date(F.col("admission_date"))
    discharge = strict_date(F.col("discharge_date"))
    days = F.datediff(discharge, admit)
    valid = F.when(admit.isNotNull() & discharge.isNotNull() & (days >= 0), days)
    return silver.groupBy("hospital_name", "disease").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count(valid).alias("valid_stays"),
        F.avg(valid).cast("double").alias("avg_stay_days"),
        F.max(valid).cast("int").alias("max_stay_days"),
        F.count_if(days < 0).cast("bigint").alias("discharge_before_admission"),
        F.count_if(F.col("discharge_date").isNull()).cast("bigint").alias("missing_discharge"),
    )
