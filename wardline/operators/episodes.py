"""Hospital episodes of patients and how often they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import strict_date

READMISSION_DAYS = 30
_NEVER = 1 << 30  # later than the day number of any date


def episodes(stays: DataFrame) -> DataFrame:
    """Stays of a patient that share a day, directly or through others, as one episode.

    Result: ``patient_id``, ``first_day`` and ``last_day`` as days since 1970,
    ``hospital_name`` of the stay that ends the episode and ``ended``. Of several
    stays that end it, the one admitted last counts, then the greatest ``_id``. A
    stay without discharge never ends; stays without a patient, with an invalid
    date or a discharge before admission are left out.

    Stays that begin on one day are merged before they are put in order, so a
    patient brings at most one row for each day, however many stays it has.
    """
    first = F.unix_date(strict_date(F.col("admission_date")))
    last = F.when(F.col("discharge_date").isNull(), _NEVER).otherwise(F.unix_date(strict_date(F.col("discharge_date"))))
    valid = stays.select("patient_id", first.alias("first"), last.alias("last"), "_id", "hospital_name").where("patient_id is not null and last >= first")
    ending = F.struct("last", "first", "_id", "hospital_name")
    days = valid.groupBy("patient_id", "first").agg(F.max(ending).alias("end"))
    in_order = Window.partitionBy("patient_id").orderBy("first")
    reach = F.max("end.last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("begins", (reach.isNull() | (F.col("first") > reach)).cast("int"))
    numbered = begins.withColumn("episode", F.sum("begins").over(in_order))
    merged = numbered.groupBy("patient_id", "episode").agg(F.min("first").alias("first_day"), F.max("end").alias("end"))
    return merged.select("patient_id", "first_day", F.col("end.last").alias("last_day"), "end.hospital_name", (F.col("end.last") < _NEVER).alias("ended"))


def readmissions(stays: DataFrame, within: int = READMISSION_DAYS) -> DataFrame:
    """Ended episodes per discharging hospital, and those whose patient is back within ``within`` days, anywhere."""
    following = F.lead("first_day").over(Window.partitionBy("patient_id").orderBy("first_day"))
    found = episodes(stays).withColumn("back", F.coalesce(following - F.col("last_day") <= within, F.lit(False)))
    counted = found.where("ended").groupBy("hospital_name").agg(F.count(F.lit(1)).alias("discharges"), F.count_if("back").alias("readmissions"))
    return counted.withColumn("readmission_rate", F.col("readmissions") / F.col("discharges"))
