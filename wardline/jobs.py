"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``patient_docs.parquet`` (the change envelope),
``admission_extract.parquet`` (the flat source extract) and
``run_log.parquet`` (attempts of refresh tasks). Jobs that write tables use a
fresh :class:`~wardline.sources.layout.Layout` under the session's checkpoint
directory and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import domain as D
from wardline.functions import utc_date
from wardline.operators import analytics as A
from wardline.operators import audit
from wardline.operators import dependencies
from wardline.operators import envelope as E
from wardline.operators import episodes
from wardline.operators import monitor as M
from wardline.operators import periods
from wardline.operators import quality as Q
from wardline.operators import reports as R
from wardline.operators import summaries as S
from wardline.operators.refine import reject_summary as summarise_rejects
from wardline.operators.refine import to_silver
from wardline.plans.layers import Refresh, run_number
from wardline.plans.merge import MergeStore, merge_changes
from wardline.plans.releases import Releases
from wardline.sources.documents import documents_replace, rows_to_documents
from wardline.sources.layout import Layout
from wardline.sources.tables import read_admission_extract, read_envelope, read_run_log, table_path, temp_view_sql
from wardline.streaming.dashboard import run_dashboard_stream
from wardline.streaming.upsert import DocumentSink, HospitalSink, run_document_stream
from wardline.streaming.volume import hourly_volume, run_hourly_volume_stream

log = logging.getLogger(__name__)

# Default parameters of the jobs that need a moment in time.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_HIGH_WATER_MARK = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_MOMENTS = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in range(2, 8)]
DEFAULT_RESTORE_CUTOFF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelope(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver(_raw(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return S.summary(_silver(spark, tables_dir), name)


def _refreshed(spark: SparkSession, tables_dir: str, label: str) -> Refresh:
    """Runs bronze, silver and gold into a fresh layout; checks are left to the jobs that report them."""
    refresh = Refresh(spark, Layout.fresh(spark, label))
    refresh.bronze(_raw(spark, tables_dir))
    refresh.silver()
    refresh.gold()
    return refresh


# ---- sources and layer refreshes ---------------------------------------------


def extract_to_documents(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Loads the flat extract into a landing folder as JSON documents in the change envelope."""
    layout = Layout.fresh(spark, "landing")
    envelope = rows_to_documents(read_admission_extract(spark, tables_dir), load_time)
    path = layout.path("landing", "patient_docs")
    written = documents_replace(envelope, path)
    log.info("wrote %d documents to %s", written, path)
    return spark.read.parquet(path)


def bronze_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies the envelope into bronze, then stores its profile and quality report."""
    refresh = Refresh(spark, Layout.fresh(spark, "bronze"))
    return refresh.bronze_with_checks(_raw(spark, tables_dir))


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze copy, then the typed and standardised silver table with its quality report."""
    refresh = Refresh(spark, Layout.fresh(spark, "silver"))
    refresh.bronze(_raw(spark, tables_dir))
    return refresh.silver_with_checks()


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three layers, then the quality report of the gold tables; returns the row count of each."""
    refresh = Refresh(spark, Layout.fresh(spark, "gold"))
    refresh.bronze(_raw(spark, tables_dir))
    refresh.silver()
    return refresh.gold_with_checks()


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold in order, each after the previous succeeded; rows written per table."""
    refresh = Refresh(spark, Layout.fresh(spark, "refresh"))
    return refresh.run_all(_raw(spark, tables_dir))


def reject_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines live rows with a missing, corrupt or key-less payload; the rest go to silver."""
    refresh = Refresh(spark, Layout.fresh(spark, "rejects"))
    refresh.bronze(_raw(spark, tables_dir))
    _silver_rows, rejects = refresh.silver_with_rejects()
    return rejects


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of every document."""
    return E.dedup_latest(_raw(spark, tables_dir))


def incremental_merge(
    spark: SparkSession, tables_dir: str, high_water_mark: dt.datetime = DEFAULT_HIGH_WATER_MARK
) -> DataFrame:
    """Builds the state up to the mark, then merges every change synced after it."""
    layout = Layout.fresh(spark, "merge")
    store = MergeStore(spark, layout.path(D.SILVER_SCHEMA_NAME, "patients_current"))
    raw = _raw(spark, tables_dir)
    merge_changes(store, raw, until=high_water_mark)
    return merge_changes(store, raw)


def restore_run(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_RESTORE_CUTOFF) -> DataFrame:
    """Keeps an earlier run (cut-off) and the current run in history, then restores the earlier one."""
    refresh = Refresh(spark, Layout.fresh(spark, "restore"))
    raw = _raw(spark, tables_dir)
    refresh.silver_for_run(raw, cutoff)
    latest = raw.agg(F.max("_synced_at")).first()[0]
    if latest is not None:
        refresh.silver_for_run(raw, latest)
        refresh.restore(latest)
    return refresh.restore(cutoff)


def gold_layer_history(spark: SparkSession, tables_dir: str, moments: list[dt.datetime] = DEFAULT_RUN_MOMENTS) -> DataFrame:
    """Keeps silver and gold as they stood at each moment, goes back to the first, and lists every run's gold figures."""
    layout = Layout.fresh(spark, "releases")
    layout = Layout(layout.root, register=False)
    layout.overwrite(_silver(spark, tables_dir), D.SILVER_SCHEMA_NAME, D.SILVER_TABLE)  # parsed once for all runs
    silver = layout.read(spark, D.SILVER_SCHEMA_NAME, D.SILVER_TABLE)
    releases = Releases(spark, layout.path("releases", "runs"))
    for moment in moments:
        releases.store(run_number(moment), silver.where(F.col("loaded_at") <= F.lit(moment)))
    releases.publish(run_number(moments[0]))
    return releases.gold_history().select(F.timestamp_micros("run").alias("run_at"), "table_name", "dimension", "series", "measure", "value")


def document_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered change did to its admission document, field by field."""
    return audit.document_changes(_raw(spark, tables_dir), Layout.fresh(spark, "audit").path("bronze", "versions"))


# ---- streams -----------------------------------------------------------------


def silver_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the envelope into a current table of live documents."""
    sink = DocumentSink(spark, Layout.fresh(spark, "upsert-stream").root)
    run_document_stream(sink, table_path(tables_dir, "patient_docs"))
    return sink.current()


def hospital_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the envelope into per-hospital counts over current live documents."""
    sink = HospitalSink(spark, Layout.fresh(spark, "counts-stream").root)
    run_document_stream(sink, table_path(tables_dir, "patient_docs"))
    return sink.hospitals()


def hourly_sync_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the envelope into changes, deletes and documents per UTC hour."""
    layout = Layout.fresh(spark, "hourly-stream")
    run_hourly_volume_stream(spark, table_path(tables_dir, "patient_docs"), layout.root)
    return hourly_volume(spark, layout.root)


def dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the envelope into every dashboard figure, over current live documents."""
    return run_dashboard_stream(spark, table_path(tables_dir, "patient_docs"), Layout.fresh(spark, "dashboard-stream").root)


# ---- envelope profiling --------------------------------------------------------


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope profile as (metric, value): totals, distinct rows, NULLs per column, empty payloads, surplus ids."""
    return E.bronze_profile(_raw(spark, tables_dir))


def bronze_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quality preset over the envelope: id and payload present, id unique, at least one row."""
    return Q.quality_report(_raw(spark, tables_dir), D.BRONZE_TABLE, D.BRONZE_RULES)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten envelope rows, unchanged, for a quick look at what the connector delivers."""
    return E.preview_limit(_raw(spark, tables_dir), 10)


def duplicate_key_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows minus distinct document ids: how many rows a keep-one-per-id step would drop."""
    return E.duplicate_key_surplus(_raw(spark, tables_dir), ["_id"])


def null_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rows that carry no payload at all."""
    return E.null_payload_rows(_raw(spark, tables_dir))


def empty_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rows whose payload is exactly the empty string."""
    return E.empty_payload_rows(_raw(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every envelope column as one wide row."""
    return E.null_profile(_raw(spark, tables_dir))


def duplicate_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole envelope rows delivered more than once, with how often (replays)."""
    return E.duplicate_row_groups(_raw(spark, tables_dir))


def volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per UTC sync date, with the change against the previous date and an alert above 20%."""
    return M.volume_alerts(_raw(spark, tables_dir), D.VOLUME_CHANGE_ALERT_PCT)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys outside the declared fields, and declared fields missing from documents, with row counts."""
    return M.schema_drift(_raw(spark, tables_dir), D.PAYLOAD_KEYS)


# ---- gold tables and summaries ---------------------------------------------------


def patient_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions and age statistics per standardised gender."""
    return _summary(spark, tables_dir, "patient_demographics")


def city_patient_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions and mean age per standardised city."""
    return _summary(spark, tables_dir, "city_patient_distribution")


def age_group_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions per age band and gender."""
    return _summary(spark, tables_dir, "age_group_analysis")


def disease_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions per standardised disease."""
    return _summary(spark, tables_dir, "disease_analysis")


def hospital_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions and mean bill per hospital."""
    return _summary(spark, tables_dir, "hospital_analysis")


def doctor_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: admissions per doctor name as written."""
    return _summary(spark, tables_dir, "doctor_analysis")


def payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: transactions and mean bill per payment method as written."""
    return _summary(spark, tables_dir, "payment_analysis")


def city_bill_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table: mean bill per standardised city."""
    return _summary(spark, tables_dir, "city_bill_analysis")


# Admissions per city as the silver validation query states it in SQL over the standardised view.
SILVER_CITY_COUNTS_SQL = "SELECT city, count(*) AS total_patients FROM {view} GROUP BY city"


def silver_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions per city, stated in SQL over a temporary view of the standardised silver rows."""
    return temp_view_sql(_silver(spark, tables_dir), SILVER_CITY_COUNTS_SQL)


def disease_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions and mean bill per standardised disease."""
    return _summary(spark, tables_dir, "disease_billing")


def hospital_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, revenue and mean revenue per hospital."""
    return _summary(spark, tables_dir, "hospital_performance")


def doctor_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions and mean bill per doctor."""
    return _summary(spark, tables_dir, "doctor_billing")


def payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, total and mean amount per payment method."""
    return _summary(spark, tables_dir, "payment_totals")


def city_revenue_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, revenue and mean bill per standardised city."""
    return _summary(spark, tables_dir, "city_revenue_analysis")


def payment_city_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and total amount per city and payment method."""
    return _summary(spark, tables_dir, "payment_city_analysis")


def monthly_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions per month of year (1-12) of a valid admission date, years pooled."""
    return S.monthly_admissions(_silver(spark, tables_dir))


def payment_method_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per admission month and payment method."""
    return S.payment_method_trend(_silver(spark, tables_dir))


def average_bill_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall mean bill."""
    return S.average_bill_kpi(_silver(spark, tables_dir))


# ---- rankings ------------------------------------------------------------------


def top_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten admissions with the highest bills, ties to the lowest patient id."""
    return S.top_bills(_silver(spark, tables_dir), 10)


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities by admissions, most first."""
    return S.ranked(city_patient_distribution(spark, tables_dir), "patient_count", "city", ["city", "patient_count"])


def top_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent diseases."""
    return S.top_k(disease_analysis(spark, tables_dir), "patient_count", "disease", 10, ["disease", "patient_count"])


def city_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities by total revenue, highest first."""
    return S.ranked(city_revenue_analysis(spark, tables_dir), "total_revenue", "city")


def hospital_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals by admissions, with revenue, most first."""
    return S.ranked(hospital_performance(spark, tables_dir), "total_patients", "hospital_name")


# ---- dashboard -------------------------------------------------------------------


def dash_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: admissions per age band and gender, in display order."""
    return R.dash_age_groups(age_group_analysis(spark, tables_dir))


def dash_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: transactions per payment method."""
    return R.dash_payments(payment_analysis(spark, tables_dir))


def dash_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: admissions, mean age to one decimal and total revenue."""
    return R.dash_kpis(_silver(spark, tables_dir))


def dash_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: cities by admissions, most first."""
    return R.dash_cities(city_patient_distribution(spark, tables_dir))


def dash_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: diseases by admissions, most first."""
    return R.dash_diseases(disease_analysis(spark, tables_dir))


def dash_top_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: the most frequent disease."""
    return R.dash_top_disease(disease_analysis(spark, tables_dir))


def dash_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: admissions per month of year in month order."""
    return R.dash_monthly(monthly_admissions(spark, tables_dir))


def dash_city_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: cities by mean bill, highest first."""
    return R.dash_city_bills(city_bill_analysis(spark, tables_dir))


def dash_genders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: admissions per gender."""
    return R.dash_genders(patient_demographics(spark, tables_dir))


def dash_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset: hospitals by admissions with mean bill, most first."""
    return R.dash_hospitals(hospital_analysis(spark, tables_dir))


def dashboard_widgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes the layers, then evaluates every widget over datasets read from the stored tables."""
    refresh = _refreshed(spark, tables_dir, "dashboard")
    silver = refresh.silver_table()
    diseases = refresh.gold_table("disease_analysis")
    datasets = {
        "kpis": R.dash_kpis(silver),
        "cities": R.dash_cities(refresh.gold_table("city_patient_distribution")),
        "diseases": R.dash_diseases(diseases),
        "genders": R.dash_genders(refresh.gold_table("patient_demographics")),
        "payments": R.dash_payments(refresh.gold_table("payment_analysis")),
        "top_disease": R.dash_top_disease(diseases),
        "age_groups": R.dash_age_groups(refresh.gold_table("age_group_analysis")),
        "hospitals": R.dash_hospitals(refresh.gold_table("hospital_analysis")),
        "city_bills": R.dash_city_bills(refresh.gold_table("city_bill_analysis")),
        "monthly": R.dash_monthly(S.monthly_admissions(silver)),
    }
    return R.dashboard_widgets(datasets)


# ---- quality -------------------------------------------------------------------


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and short type name of every silver column; needs no scan."""
    return Q.schema_profile(_silver(spark, tables_dir))


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every silver column."""
    return Q.check_nulls(_silver(spark, tables_dir))


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patient ids occur on more than one silver row."""
    return Q.check_duplicate_keys(_silver(spark, tables_dir), ["patient_id"])


def check_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus whole silver rows (rows minus distinct rows)."""
    return Q.check_duplicate_rows(_silver(spark, tables_dir))


def check_empty_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly empty values per silver text column."""
    return Q.check_empty_strings(_silver(spark, tables_dir), D.SILVER_TEXT_COLUMNS)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ages outside 0-120 and bills outside 0-1,000,000."""
    return Q.check_range(_silver(spark, tables_dir), [("age", *D.AGE_RANGE), ("bill_amount", *D.BILL_RANGE)])


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected silver columns that the flat extract lacks."""
    return Q.missing_columns(read_admission_extract(spark, tables_dir), D.SILVER_COLUMNS)


def check_min_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether silver holds at least one row."""
    return Q.check_min_records(_silver(spark, tables_dir), 1)


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-count, NULL, duplicate-key and range rules over the flat extract as one report."""
    return Q.quality_report(read_admission_extract(spark, tables_dir), "admission_extract", D.EXTRACT_RULES)


def silver_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver quality preset: required fields present, patient id unique, age and bill in range, rows present."""
    return Q.quality_report(_silver(spark, tables_dir), D.SILVER_TABLE, D.SILVER_RULES)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver table size and number of failed checks of its quality report."""
    report = silver_quality(spark, tables_dir)
    return Q.quality_summary(report, D.SILVER_TABLE, len(D.SILVER_COLUMNS))


def gold_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold quality preset: each stored gold table holds at least one row."""
    return _refreshed(spark, tables_dir, "gold-quality").gold_quality()


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of filled silver cells in percent, which must exceed 95."""
    return Q.completeness(_silver(spark, tables_dir), None, D.COMPLETENESS_MIN_PCT)


def gold_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each expected gold table: present, rows, rows with a NULL grouping column."""
    return _refreshed(spark, tables_dir, "gold-audit").gold_audit()


def reconcile_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each counted gold table adds up to the silver row count."""
    return _refreshed(spark, tables_dir, "reconcile-gold").reconcile_gold()


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of source, bronze and silver, accounting for deleted and unflagged rows."""
    refresh = _refreshed(spark, tables_dir, "reconcile-layers")
    return refresh.reconcile_layers(_raw(spark, tables_dir))


def layer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored quality report over bronze, silver and gold, with schema and empty-text checks."""
    return _refreshed(spark, tables_dir, "validation").layer_validation()


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of passed checks per table in the layer validation report."""
    return Q.quality_score(layer_validation(spark, tables_dir))


def null_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL percentage of every silver column, alerting above five percent."""
    return M.null_rate_alerts(_silver(spark, tables_dir), D.NULL_RATE_ALERT_PCT)


# ---- run log -----------------------------------------------------------------------


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refresh task: attempts, finished and successful ones, success rate and mean duration."""
    return M.run_health(read_run_log(spark, tables_dir))


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed task attempts per task and normalised failure reason."""
    return M.failure_reasons(read_run_log(spark, tables_dir))


def slow_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh runs whose first start to last finish exceeded fifteen minutes."""
    return M.slow_refresh_runs(read_run_log(spark, tables_dir), D.SLOW_RUN_SECONDS)


# ---- analytics -----------------------------------------------------------------------


def admission_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital days whose admissions lie over three standard deviations from the hospital's mean."""
    return A.admission_anomalies(_silver(spark, tables_dir), D.ANOMALY_Z)


def admission_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly admission trend per hospital by least squares, with next month's forecast."""
    return A.admission_trend(_silver(spark, tables_dir))


def bill_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile bill per hospital."""
    return A.bill_percentiles(_silver(spark, tables_dir))


def distinct_patients_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission rows and an estimate of distinct patients per hospital."""
    return A.distinct_patients_estimate(_silver(spark, tables_dir))


def bill_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A linear bill model trained and scored on a held-out share of silver rows."""
    return A.bill_prediction_model(_silver(spark, tables_dir))


def daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients in house per hospital and day, over the current admissions."""
    last = _raw(spark, tables_dir).agg(F.max(utc_date(F.col("_synced_at")))).first()[0]
    return A.daily_census(incremental_merge(spark, tables_dir), last)


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmissions within 30 days of discharge per hospital, overlapping stays taken as one episode."""
    return episodes.readmissions(incremental_merge(spark, tables_dir))


def volume_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady daily change volume, so that a lasting shift stands apart from one odd day."""
    return periods.volume_periods(_raw(spark, tables_dir), F.col("_synced_at"))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the flat extract determine others, exactly or in all but five percent of its rows."""
    return dependencies.column_dependencies(read_admission_extract(spark, tables_dir))


def source_silver_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose number of admissions differs between the source extract and current silver."""
    return A.row_count_diff(read_admission_extract(spark, tables_dir), incremental_merge(spark, tables_dir))


def length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay lengths of current admissions per hospital and disease, with counts of impossible and open stays."""
    return A.length_of_stay(incremental_merge(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected live rows per reason, as the quarantine would hold them."""
    return summarise_rejects(_raw(spark, tables_dir))
