"""The jobs' results stated in DuckDB SQL over the input tables, as an independent check.

The tables are views named ``patient_docs``, ``admission_extract`` and
``run_log``. The silver rows are rebuilt here without Spark's JSON reader:
``json_each`` lists every key of a valid object with its position, the last
occurrence of a declared key wins, and integer fields keep only JSON integers
within 32 bits.
"""

from __future__ import annotations

# Keys of one admission document, in the order the source writes them.
_TEXT_KEYS = [
    "patient_name",
    "gender",
    "city",
    "disease",
    "doctor_name",
    "hospital_name",
    "admission_date",
    "discharge_date",
    "payment_method",
]
_INT_KEYS = ["patient_id", "age", "bill_amount"]
_SILVER_ORDER = [
    "patient_id",
    "patient_name",
    "age",
    "gender",
    "city",
    "disease",
    "doctor_name",
    "hospital_name",
    "admission_date",
    "discharge_date",
    "bill_amount",
    "payment_method",
    "loaded_at",
    "age_group",
]


def _int_field(key: str) -> str:
    return (
        f"max(CASE WHEN key = '{key}' AND type IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(value AS INTEGER) END) AS {key}"
    )


def _text_field(key: str) -> str:
    return (
        f"max(CASE WHEN key = '{key}' AND type = 'VARCHAR' THEN value ->> '$' "
        f"WHEN key = '{key}' AND type <> 'NULL' THEN CAST(value AS VARCHAR) END) AS {key}"
    )


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _parsed_cte(source: str = "patient_docs", where: str = "_deleted = false") -> str:
    keys = ", ".join(f"'{k}'" for k in _INT_KEYS + _TEXT_KEYS)
    fields = ",\n    ".join([_int_field(k) for k in _INT_KEYS] + [_text_field(k) for k in _TEXT_KEYS])
    return f"""
live AS (
  SELECT row_number() OVER () AS rid, _id, data, _synced_at FROM {source} WHERE {where}
),
objs AS MATERIALIZED (
  SELECT rid, data FROM live
  WHERE data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'
),
kv AS (
  SELECT o.rid, e.key, e.value, e.type, e.id FROM objs o, json_each(o.data) e
),
last_kv AS (
  SELECT rid, key, arg_max(value, id) AS value, arg_max(type, id) AS type
  FROM kv WHERE key IN ({keys}) GROUP BY rid, key
),
wide AS (
  SELECT rid,
    {fields}
  FROM last_kv GROUP BY rid
)"""


def silver_cte(source: str = "patient_docs", where: str = "_deleted = false", with_id: bool = False) -> str:
    """CTEs ending in ``silver``: the standardised silver rows of the live envelope rows."""
    id_col = "l._id, " if with_id else ""
    return f"""WITH {_parsed_cte(source, where)},
silver AS (
  SELECT {id_col}w.patient_id, w.patient_name, w.age, upper(w.gender) AS gender,
    {_title('w.city')} AS city, {_title('w.disease')} AS disease,
    w.doctor_name, w.hospital_name, w.admission_date, w.discharge_date, w.bill_amount, w.payment_method,
    CAST(l._synced_at AS TIMESTAMPTZ) AS loaded_at,
    CASE WHEN w.age < 18 THEN 'Child' WHEN w.age < 60 THEN 'Adult' ELSE 'Senior Citizen' END AS age_group
  FROM live l LEFT JOIN wide w USING (rid)
)
"""


def _strict_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def _age_band(x: str) -> str:
    return (
        f"CASE WHEN {x} < 18 THEN '0-17' WHEN {x} < 30 THEN '18-29' WHEN {x} < 45 THEN '30-44' "
        f"WHEN {x} < 60 THEN '45-59' ELSE '60+' END"
    )


S = silver_cte()

PATIENT_DEMOGRAPHICS = S + """SELECT gender, count(*)::BIGINT AS total_patients, avg(age)::DOUBLE AS avg_age,
  min(age)::INTEGER AS min_age, max(age)::INTEGER AS max_age FROM silver GROUP BY gender"""
CITY_PATIENT_DISTRIBUTION = S + """SELECT city, count(*)::BIGINT AS patient_count, avg(age)::DOUBLE AS avg_age
  FROM silver GROUP BY city"""
AGE_GROUP_ANALYSIS = S + f"""SELECT {_age_band('age')} AS age_group, gender, count(*)::BIGINT AS patient_count
  FROM silver GROUP BY 1, 2"""
DISEASE_ANALYSIS = S + "SELECT disease, count(*)::BIGINT AS patient_count FROM silver GROUP BY disease"
HOSPITAL_ANALYSIS = S + """SELECT hospital_name, count(*)::BIGINT AS patient_count, avg(bill_amount)::DOUBLE AS avg_bill
  FROM silver GROUP BY hospital_name"""
DOCTOR_ANALYSIS = S + "SELECT doctor_name, count(*)::BIGINT AS patient_count FROM silver GROUP BY doctor_name"
PAYMENT_ANALYSIS = S + """SELECT payment_method, count(*)::BIGINT AS total_transactions,
  avg(bill_amount)::DOUBLE AS avg_bill FROM silver GROUP BY payment_method"""
CITY_BILL_ANALYSIS = S + "SELECT city, avg(bill_amount)::DOUBLE AS average_bill FROM silver GROUP BY city"
MONTHLY_ADMISSIONS = S + f"""SELECT CAST(month({_strict_date('admission_date')}) AS INTEGER) AS admission_month,
  count(*)::BIGINT AS patient_count FROM silver GROUP BY 1"""
SILVER_CITY_COUNTS = S + "SELECT city, count(*)::BIGINT AS total_patients FROM silver GROUP BY city"
DISEASE_BILLING = S + """SELECT disease, count(*)::BIGINT AS patient_count, avg(bill_amount)::DOUBLE AS avg_bill
  FROM silver GROUP BY disease"""
HOSPITAL_PERFORMANCE = S + """SELECT hospital_name, count(*)::BIGINT AS total_patients,
  sum(bill_amount)::BIGINT AS total_revenue, avg(bill_amount)::DOUBLE AS avg_revenue_per_patient
  FROM silver GROUP BY hospital_name"""
DOCTOR_BILLING = S + """SELECT doctor_name, count(*)::BIGINT AS patient_count, avg(bill_amount)::DOUBLE AS avg_bill
  FROM silver GROUP BY doctor_name"""
PAYMENT_TOTALS = S + """SELECT payment_method, count(*)::BIGINT AS transaction_count,
  sum(bill_amount)::BIGINT AS total_amount, avg(bill_amount)::DOUBLE AS avg_amount FROM silver GROUP BY payment_method"""
CITY_REVENUE_ANALYSIS = S + """SELECT city, count(*)::BIGINT AS patient_count, sum(bill_amount)::BIGINT AS total_revenue,
  avg(bill_amount)::DOUBLE AS avg_bill FROM silver GROUP BY city"""
PAYMENT_CITY_ANALYSIS = S + """SELECT city, payment_method, count(*)::BIGINT AS transaction_count,
  sum(bill_amount)::BIGINT AS total_amount FROM silver GROUP BY city, payment_method"""
AVERAGE_BILL_KPI = S + "SELECT avg(bill_amount)::DOUBLE AS avg_bill FROM silver"
PAYMENT_METHOD_TREND = S + f"""SELECT CAST(date_trunc('month', {_strict_date('admission_date')}) AS DATE) AS month_start,
  payment_method, count(*)::BIGINT AS transaction_count, sum(bill_amount)::BIGINT AS total_amount
  FROM silver GROUP BY 1, 2"""

TOP_BILLS = S + f"""SELECT {', '.join(_SILVER_ORDER)} FROM silver
  ORDER BY bill_amount DESC NULLS LAST, patient_id ASC NULLS LAST LIMIT 10"""
CITY_RANKING = S + """SELECT city, count(*)::BIGINT AS patient_count FROM silver GROUP BY city
  ORDER BY patient_count DESC, city ASC NULLS LAST"""
TOP_DISEASES = S + """SELECT disease, count(*)::BIGINT AS patient_count FROM silver GROUP BY disease
  ORDER BY patient_count DESC, disease ASC NULLS LAST LIMIT 10"""
CITY_REVENUE_RANKING = CITY_REVENUE_ANALYSIS + " ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS LAST"
HOSPITAL_LEADERBOARD = HOSPITAL_PERFORMANCE + " ORDER BY total_patients DESC, hospital_name ASC NULLS LAST"

DASH_AGE_GROUPS = AGE_GROUP_ANALYSIS + " ORDER BY age_group ASC NULLS FIRST, gender ASC NULLS FIRST"
DASH_PAYMENTS = S + "SELECT payment_method, count(*)::BIGINT AS total_transactions FROM silver GROUP BY payment_method"
DASH_KPIS = S + """SELECT count(*)::BIGINT AS total_patients, round(avg(age), 1)::DOUBLE AS average_age,
  sum(bill_amount)::BIGINT AS total_revenue FROM silver"""
DASH_CITIES = CITY_RANKING
DASH_DISEASES = S + """SELECT disease, count(*)::BIGINT AS patient_count FROM silver GROUP BY disease
  ORDER BY patient_count DESC, disease ASC NULLS LAST"""
DASH_TOP_DISEASE = S + """SELECT disease, count(*)::BIGINT AS patient_count FROM silver GROUP BY disease
  ORDER BY patient_count DESC, disease ASC NULLS LAST LIMIT 1"""
DASH_MONTHLY = MONTHLY_ADMISSIONS + " ORDER BY admission_month ASC NULLS FIRST"
DASH_CITY_BILLS = CITY_BILL_ANALYSIS + " ORDER BY average_bill DESC NULLS LAST, city ASC NULLS LAST"
DASH_GENDERS = S + "SELECT gender, count(*)::BIGINT AS total_patients FROM silver GROUP BY gender"
DASH_HOSPITALS = HOSPITAL_ANALYSIS + " ORDER BY patient_count DESC, hospital_name ASC NULLS LAST"

_WIDGETS = f""", kpis AS (
  SELECT count(*) AS total_patients, round(avg(age), 1) AS average_age, sum(bill_amount) AS total_revenue FROM silver
), top AS (
  SELECT disease FROM silver GROUP BY disease ORDER BY count(*) DESC, disease ASC NULLS LAST LIMIT 1
), hosp AS (
  SELECT hospital_name, count(*) AS n, avg(bill_amount) AS b FROM silver GROUP BY hospital_name
)
SELECT 'total_patients' AS widget, NULL::VARCHAR AS dimension, NULL::VARCHAR AS series, 'total_patients' AS measure,
  total_patients::DOUBLE AS value FROM kpis
UNION ALL SELECT 'average_age', NULL, NULL, 'average_age', average_age::DOUBLE FROM kpis
UNION ALL SELECT 'total_revenue', NULL, NULL, 'total_revenue', total_revenue::DOUBLE FROM kpis
UNION ALL SELECT 'cities', city, NULL, 'patient_count', count(*)::DOUBLE FROM silver GROUP BY city
UNION ALL SELECT 'diseases', disease, NULL, 'patient_count', count(*)::DOUBLE FROM silver GROUP BY disease
UNION ALL SELECT 'genders', gender, NULL, 'total_patients', count(*)::DOUBLE FROM silver GROUP BY gender
UNION ALL SELECT 'payments', payment_method, NULL, 'total_transactions', count(*)::DOUBLE FROM silver GROUP BY payment_method
UNION ALL SELECT 'top_disease', disease, NULL, 'disease', NULL::DOUBLE FROM top
UNION ALL SELECT 'age_groups', gender, {_age_band('age')}, 'patient_count', count(*)::DOUBLE FROM silver GROUP BY 2, 3
UNION ALL SELECT 'hospitals', hospital_name, NULL, 'patient_count', n::DOUBLE FROM hosp
UNION ALL SELECT 'hospitals', hospital_name, NULL, 'avg_bill', b::DOUBLE FROM hosp
UNION ALL SELECT 'city_bills', city, NULL, 'average_bill', avg(bill_amount)::DOUBLE FROM silver GROUP BY city
UNION ALL SELECT 'monthly', CAST(month({_strict_date('admission_date')}) AS VARCHAR), NULL, 'patient_count',
  count(*)::DOUBLE FROM silver GROUP BY 2"""
DASHBOARD_WIDGETS = S + _WIDGETS

# The silver table itself and the checks over it.
SILVER_REFRESH = S + f"SELECT {', '.join(_SILVER_ORDER)} FROM silver"
CHECK_NULLS = S + "SELECT column_name, null_count FROM (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in _SILVER_ORDER
) + " FROM silver) UNPIVOT (null_count FOR column_name IN (" + ", ".join(_SILVER_ORDER) + "))"
CHECK_DUPLICATE_KEYS = S + """SELECT count(*)::BIGINT AS duplicate_keys, count(*) = 0 AS passed
  FROM (SELECT patient_id FROM silver GROUP BY patient_id HAVING count(*) > 1)"""
CHECK_DUPLICATE_ROWS = S + f"""SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM silver)))::BIGINT
  AS duplicate_rows, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM silver)) AS passed FROM silver"""
CHECK_EMPTY_STRINGS = S + "SELECT column_name, empty_count FROM (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} = '')::BIGINT AS {c}" for c in _TEXT_KEYS
) + " FROM silver) UNPIVOT (empty_count FOR column_name IN (" + ", ".join(_TEXT_KEYS) + "))"
CHECK_RANGE = S + """SELECT 'age' AS column_name, 0::BIGINT AS min_val, 120::BIGINT AS max_val,
  count(*) FILTER (WHERE age < 0 OR age > 120)::BIGINT AS out_of_range,
  count(*) FILTER (WHERE age < 0 OR age > 120) = 0 AS passed FROM silver
UNION ALL SELECT 'bill_amount', 0, 1000000, count(*) FILTER (WHERE bill_amount < 0 OR bill_amount > 1000000),
  count(*) FILTER (WHERE bill_amount < 0 OR bill_amount > 1000000) = 0 FROM silver"""
CHECK_MIN_RECORDS = S + "SELECT count(*)::BIGINT AS total_records, count(*) >= 1 AS passed FROM silver"
COMPLETENESS = S + "SELECT pct AS completeness_pct, coalesce(pct > 95, false) AS passed FROM (SELECT " + (
    "100.0 * (" + " + ".join(f"count({c})" for c in _SILVER_ORDER) + ") / NULLIF(count(*) * 14, 0) AS pct FROM silver)"
)
NULL_RATE_ALERTS = S + "SELECT column_name, null_pct, coalesce(null_pct > 5, false) AS alert FROM (SELECT " + ", ".join(
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / NULLIF(count(*), 0) AS {c}" for c in _SILVER_ORDER
) + " FROM silver) UNPIVOT INCLUDE NULLS (null_pct FOR column_name IN (" + ", ".join(_SILVER_ORDER) + "))"
SCHEMA_PROFILE = """SELECT * FROM (VALUES """ + ", ".join(
    f"({i + 1}, '{c}', '{t}')"
    for i, (c, t) in enumerate(
        zip(
            _SILVER_ORDER,
            ["int", "string", "int"] + ["string"] * 7 + ["int", "string", "timestamp", "string"],
        )
    )
) + ") AS t(position, column_name, data_type) WHERE (SELECT count(*) FROM patient_docs) >= 0"


def _report(table: str, source: str, nulls: list[str], key: str, ranges: bool) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'min_records' AS check_name, NULL::VARCHAR AS column_name, "
        f"count(*)::BIGINT AS observed, count(*) >= 1 AS passed FROM {source}"
    ]
    for c in nulls:
        parts.append(
            f"SELECT '{table}', 'nulls', '{c}', count(*) FILTER (WHERE {c} IS NULL), "
            f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM {source}"
        )
    parts.append(
        f"SELECT '{table}', 'duplicate_keys', '{key}', count(*), count(*) = 0 "
        f"FROM (SELECT {key} FROM {source} GROUP BY {key} HAVING count(*) > 1)"
    )
    if ranges:
        for c, lo, hi in (("age", 0, 120), ("bill_amount", 0, 1000000)):
            parts.append(
                f"SELECT '{table}', 'range', '{c}', count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}), "
                f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) = 0 FROM {source}"
            )
    return "\nUNION ALL ".join(parts)


BRONZE_QUALITY = _report("patients_raw", "patient_docs", ["_id", "data"], "_id", False)
SILVER_QUALITY = S + _report(
    "patients_clean", "silver", ["patient_id", "patient_name", "age", "gender", "city", "disease"], "patient_id", True
)
QUALITY_SUITE = _report("admission_extract", "admission_extract", ["patient_id", "age", "gender", "city"], "patient_id", True)
QUALITY_SUMMARY = S + f"""SELECT 'patients_clean' AS table_name, (SELECT count(*) FROM silver)::BIGINT AS total_records,
  14 AS total_columns, count(*) FILTER (WHERE NOT passed)::BIGINT AS issue_count,
  count(*) FILTER (WHERE NOT passed) > 0 AS has_issues FROM (
  {_report("patients_clean", "silver", ["patient_id", "patient_name", "age", "gender", "city", "disease"], "patient_id", True)})"""
CHECK_SCHEMA = """SELECT column_name FROM (VALUES """ + ", ".join(f"('{c}')" for c in _SILVER_ORDER) + """) AS e(column_name)
  WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE admission_extract))"""

# Envelope profiles.
ENVELOPE = "_id, data, _deleted, _synced_at"
NULL_PAYLOAD_ROWS = f"SELECT {ENVELOPE} FROM patient_docs WHERE data IS NULL"
EMPTY_PAYLOAD_ROWS = f"SELECT {ENVELOPE} FROM patient_docs WHERE data = ''"
DUPLICATE_KEY_SURPLUS = """SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT _id FROM patient_docs)))::BIGINT
  AS duplicate_records FROM patient_docs"""
DUPLICATE_ROW_GROUPS = f"""SELECT {ENVELOPE}, count(*)::BIGINT AS count FROM patient_docs
  GROUP BY ALL HAVING count(*) > 1"""
NULL_PROFILE = """SELECT count(*) FILTER (WHERE _id IS NULL)::BIGINT AS _id, count(*) FILTER (WHERE data IS NULL)::BIGINT AS data,
  count(*) FILTER (WHERE _deleted IS NULL)::BIGINT AS _deleted,
  count(*) FILTER (WHERE _synced_at IS NULL)::BIGINT AS _synced_at FROM patient_docs"""
BRONZE_PROFILE = """WITH t AS (SELECT count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_docs)) AS dist,
  count(*) FILTER (WHERE _id IS NULL) AS n_id, count(*) FILTER (WHERE data IS NULL) AS n_data,
  count(*) FILTER (WHERE _deleted IS NULL) AS n_del, count(*) FILTER (WHERE _synced_at IS NULL) AS n_sync,
  count(*) FILTER (WHERE data = '') AS empty, (SELECT count(*) FROM (SELECT DISTINCT _id FROM patient_docs)) AS ids
  FROM patient_docs)
SELECT metric, value::BIGINT AS value FROM t, (VALUES ('total_records'), ('distinct_records'), ('duplicate_rows'),
  ('null_id'), ('null_data'), ('null_deleted'), ('null_synced_at'), ('empty_data'), ('duplicate_id_surplus')) m(metric),
  LATERAL (SELECT CASE metric WHEN 'total_records' THEN total WHEN 'distinct_records' THEN dist
    WHEN 'duplicate_rows' THEN total - dist WHEN 'null_id' THEN n_id WHEN 'null_data' THEN n_data
    WHEN 'null_deleted' THEN n_del WHEN 'null_synced_at' THEN n_sync WHEN 'empty_data' THEN empty
    ELSE total - ids END AS value)"""
BRONZE_REFRESH = f"SELECT {ENVELOPE} FROM patient_docs"
DEDUP_LATEST = f"""SELECT {ENVELOPE} FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _synced_at DESC,
  CASE WHEN _deleted THEN 2 WHEN NOT _deleted THEN 1 ELSE 0 END DESC, data DESC NULLS LAST) AS rn
  FROM patient_docs) WHERE rn = 1"""
INCREMENTAL_MERGE = silver_cte(
    f"({DEDUP_LATEST})", "_deleted = false", with_id=True
) + f"SELECT _id, {', '.join(_SILVER_ORDER)} FROM silver"
SILVER_UPSERT_STREAM = INCREMENTAL_MERGE
HOSPITAL_COUNTS_STREAM = silver_cte(f"({DEDUP_LATEST})", "_deleted = false") + """SELECT hospital_name,
  count(*)::BIGINT AS patient_count, avg(bill_amount)::DOUBLE AS avg_bill FROM silver GROUP BY hospital_name"""
_DOCUMENT_FIELDS = [c for c in _SILVER_ORDER if c not in ("loaded_at", "age_group")]
DOCUMENT_AUDIT_TRAIL = f"""WITH versions AS (SELECT DISTINCT {ENVELOPE} FROM patient_docs), {_parsed_cte('versions')},
documents AS (
  SELECT l._id, l._synced_at, l.data, [{', '.join(f'{c}::VARCHAR' for c in _DOCUMENT_FIELDS)}] AS fields
  FROM live l LEFT JOIN wide USING (rid)
),
compared AS (
  SELECT v._id, v._synced_at, d.fields, lag(d.fields) OVER (PARTITION BY v._id ORDER BY v._synced_at,
    CASE WHEN v._deleted THEN 2 WHEN NOT v._deleted THEN 1 ELSE 0 END, v.data NULLS FIRST) AS old
  FROM versions v LEFT JOIN documents d ON v._deleted = false AND d._id = v._id AND d._synced_at = v._synced_at
    AND d.data IS NOT DISTINCT FROM v.data
)
SELECT _id, _synced_at::TIMESTAMPTZ AS changed_at, CASE WHEN old IS NULL THEN 'created' ELSE 'deleted' END AS change,
  NULL::VARCHAR AS field, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM compared WHERE (old IS NULL) <> (fields IS NULL)
UNION ALL
SELECT _id, _synced_at::TIMESTAMPTZ, 'updated', name, old[i], fields[i]
FROM compared, (SELECT unnest({_DOCUMENT_FIELDS}) AS name, unnest(range(1, {len(_DOCUMENT_FIELDS) + 1})) AS i)
WHERE old IS NOT NULL AND fields IS NOT NULL AND old[i] IS DISTINCT FROM fields[i]"""
DASHBOARD_STREAM = silver_cte(f"({DEDUP_LATEST})") + _WIDGETS
_FIGURES = [
    ("patient_demographics", "gender", None, {"total_patients": "count(*)", "avg_age": "avg(age)", "min_age": "min(age)", "max_age": "max(age)"}),
    ("city_patient_distribution", "city", None, {"patient_count": "count(*)", "avg_age": "avg(age)"}),
    ("age_group_analysis", _age_band("age"), "gender", {"patient_count": "count(*)"}),
    ("disease_analysis", "disease", None, {"patient_count": "count(*)"}),
    ("hospital_analysis", "hospital_name", None, {"patient_count": "count(*)", "avg_bill": "avg(bill_amount)"}),
    ("doctor_analysis", "doctor_name", None, {"patient_count": "count(*)"}),
    ("payment_analysis", "payment_method", None, {"total_transactions": "count(*)", "avg_bill": "avg(bill_amount)"}),
    ("city_bill_analysis", "city", None, {"average_bill": "avg(bill_amount)"}),
]
GOLD_LAYER_HISTORY = S + """, runs AS (SELECT unnest(range(2, 8)) AS m), kept AS (
  SELECT make_timestamptz(2026, m, 1, 0, 0, 0, 'UTC') AS run_at, silver.* FROM runs, silver
  WHERE loaded_at <= make_timestamptz(2026, m, 1, 0, 0, 0, 'UTC')
) """ + " UNION ALL ".join(
    f"SELECT run_at, '{table}' AS table_name, {first} AS dimension, {second or 'NULL::VARCHAR'} AS series, '{name}' AS measure, "
    f"({value})::DOUBLE AS value FROM kept GROUP BY run_at, {first}{', ' + second if second else ''}"
    for table, first, second, measures in _FIGURES
    for name, value in measures.items()
)
HOURLY_SYNC_VOLUME_STREAM = """SELECT to_timestamp(floor(epoch_us(_synced_at) / 3600000000) * 3600) AS window_start,
  count(*)::BIGINT AS changes, count(*) FILTER (WHERE _deleted)::BIGINT AS deletes, count(DISTINCT _id)::BIGINT AS documents
  FROM patient_docs GROUP BY 1"""
VOLUME_ALERTS = """SELECT batch_date, row_count, change_pct, coalesce(abs(change_pct) > 20, false) AS alert FROM (
  SELECT batch_date, row_count, 100.0 * (row_count - lag(row_count) OVER (ORDER BY batch_date))
    / lag(row_count) OVER (ORDER BY batch_date) AS change_pct FROM (
    SELECT CAST(to_timestamp(floor(epoch_us(_synced_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS batch_date,
      count(*)::BIGINT AS row_count FROM patient_docs GROUP BY 1))"""
SCHEMA_DRIFT = """WITH objs AS (SELECT row_number() OVER () AS rid, data FROM patient_docs
  WHERE data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'),
keys AS (SELECT DISTINCT o.rid, e.key FROM objs o, json_each(o.data) e),
declared AS (SELECT unnest(['patient_id', 'patient_name', 'age', 'gender', 'city', '_id', 'disease', 'doctor_name',
  'hospital_name', 'admission_date', 'discharge_date', 'bill_amount', 'payment_method']) AS field)
SELECT key AS field, 'unexpected' AS drift_kind, count(*)::BIGINT AS row_count FROM keys
  WHERE key NOT IN (SELECT field FROM declared) GROUP BY key
UNION ALL
SELECT d.field, 'missing', count(*)::BIGINT FROM objs o CROSS JOIN declared d
  WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.rid = o.rid AND k.key = d.field) GROUP BY d.field"""

RESTORE_RUN = silver_cte(
    "patient_docs", "_deleted = false AND _synced_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'"
) + f"SELECT {', '.join(_SILVER_ORDER)} FROM silver"

REJECT_CORRUPT = f"""WITH {_parsed_cte()},
bad AS (
  SELECT DISTINCT rid FROM kv
  WHERE (key IN ('patient_id', 'age', 'bill_amount')) AND type <> 'NULL' AND id = (
    SELECT max(k2.id) FROM kv k2 WHERE k2.rid = kv.rid AND k2.key = kv.key)
    AND NOT (type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647)
)
SELECT l._id, l.data, l._synced_at, CASE
    WHEN l.data IS NULL OR trim(l.data, ' \t\n\r') = '' THEN 'missing_payload'
    WHEN l.rid NOT IN (SELECT rid FROM objs) OR l.rid IN (SELECT rid FROM bad) THEN 'corrupt_payload'
    ELSE 'missing_key' END AS reason
FROM live l LEFT JOIN wide w USING (rid)
WHERE l.data IS NULL OR trim(l.data, ' \t\n\r') = '' OR l.rid NOT IN (SELECT rid FROM objs)
  OR l.rid IN (SELECT rid FROM bad) OR w.patient_id IS NULL"""

# Refresh-run log.
RUN_HEALTH = """SELECT task, count(*)::BIGINT AS attempts, count(succeeded)::BIGINT AS finished,
  count(*) FILTER (WHERE succeeded)::BIGINT AS succeeded_attempts,
  count(*) FILTER (WHERE NOT succeeded)::BIGINT AS failed_attempts,
  (count(*) FILTER (WHERE succeeded))::DOUBLE / NULLIF(count(succeeded), 0) AS success_rate,
  avg(duration_s) FILTER (WHERE succeeded IS NOT NULL)::DOUBLE AS avg_duration_s
  FROM (SELECT DISTINCT * FROM run_log) GROUP BY task"""
FAILURE_REASONS = """SELECT task, CASE WHEN failure_reason IS NULL THEN NULL
    ELSE lower(regexp_replace(regexp_extract(failure_reason, '^[^\\r\\n]*'), '^\\s+|\\s+$', '', 'g')) END AS reason,
  count(*)::BIGINT AS failures FROM (SELECT DISTINCT * FROM run_log) WHERE succeeded = false GROUP BY 1, 2"""
SLOW_REFRESH_RUNS = """SELECT run_id, first_start, elapsed_s, attempts, completed FROM (
  SELECT run_id, min(started_at) AS first_start,
    (max(epoch_us(started_at) + duration_s * 1e6) FILTER (WHERE duration_s IS NOT NULL)
      - epoch_us(min(started_at))) / 1e6 AS elapsed_s,
    count(*)::BIGINT AS attempts, coalesce(bool_or(task = 'gold' AND succeeded), false) AS completed
  FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id) WHERE elapsed_s > 900"""

# Analytics with exact answers.
ADMISSION_ANOMALIES = S + f""", daily AS (
  SELECT hospital_name, {_strict_date('admission_date')} AS admission_day, count(*)::BIGINT AS patient_count
  FROM silver WHERE {_strict_date('admission_date')} IS NOT NULL GROUP BY 1, 2
), stats AS (
  SELECT hospital_name, avg(patient_count) AS m, stddev_pop(patient_count) AS sd FROM daily GROUP BY hospital_name
)
SELECT d.hospital_name, d.admission_day, d.patient_count, (d.patient_count - s.m) / s.sd AS z_score
FROM daily d JOIN stats s ON d.hospital_name IS NOT DISTINCT FROM s.hospital_name
WHERE s.sd > 0 AND abs((d.patient_count - s.m) / s.sd) > 3"""
ADMISSION_TREND = S + f""", monthly AS (
  SELECT hospital_name, CAST(date_trunc('month', {_strict_date('admission_date')}) AS DATE) AS mon, count(*) AS n
  FROM silver WHERE {_strict_date('admission_date')} IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT hospital_name, min(mon) AS first_month, max(mon) AS last_month FROM monthly GROUP BY hospital_name
), grid AS (
  SELECT s.hospital_name, s.first_month, CAST(g.mon AS DATE) AS mon,
    (year(g.mon) - year(s.first_month)) * 12 + month(g.mon) - month(s.first_month) AS x
  FROM span s, LATERAL generate_series(s.first_month, s.last_month, INTERVAL 1 MONTH) AS g(mon)
), filled AS (
  SELECT g.hospital_name, g.first_month, g.x, coalesce(m.n, 0) AS y FROM grid g
  LEFT JOIN monthly m ON m.hospital_name IS NOT DISTINCT FROM g.hospital_name AND m.mon = g.mon
)
SELECT hospital_name, first_month, count(*)::INTEGER AS months,
  CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) > 1 THEN regr_intercept(y, x) + regr_slope(y, x) * count(*) END AS next_month_forecast
FROM filled GROUP BY hospital_name, first_month"""

LENGTH_OF_STAY = silver_cte(f"({DEDUP_LATEST})") + f""", stays AS (
  SELECT hospital_name, disease, discharge_date,
    datediff('day', {_strict_date('admission_date')}, {_strict_date('discharge_date')}) AS days FROM silver
)
SELECT hospital_name, disease, count(*)::BIGINT AS admissions, count(*) FILTER (WHERE days >= 0)::BIGINT AS valid_stays,
  avg(days) FILTER (WHERE days >= 0)::DOUBLE AS avg_stay_days, max(days) FILTER (WHERE days >= 0)::INTEGER AS max_stay_days,
  count(*) FILTER (WHERE days < 0)::BIGINT AS discharge_before_admission,
  count(*) FILTER (WHERE discharge_date IS NULL)::BIGINT AS missing_discharge
FROM stays GROUP BY hospital_name, disease"""
REJECT_SUMMARY = f"""SELECT reason, count(*)::BIGINT AS rejected_rows, count(DISTINCT _id)::BIGINT AS documents
FROM ({REJECT_CORRUPT}) GROUP BY reason"""

_GOLD_GROUPS = [
    ("patient_demographics", "gender", "gender IS NULL"),
    ("city_patient_distribution", "city", "city IS NULL"),
    ("age_group_analysis", f"{_age_band('age')}, gender", "gender IS NULL"),
    ("disease_analysis", "disease", "disease IS NULL"),
    ("hospital_analysis", "hospital_name", "hospital_name IS NULL"),
    ("doctor_analysis", "doctor_name", "doctor_name IS NULL"),
    ("payment_analysis", "payment_method", "payment_method IS NULL"),
    ("city_bill_analysis", "city", "city IS NULL"),
]


def _gold_groups() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE nd)::BIGINT AS null_dims "
        f"FROM (SELECT bool_or({nd}) AS nd FROM silver GROUP BY {keys})"
        for t, keys, nd in _GOLD_GROUPS
    ]
    return "gold AS (" + " UNION ALL ".join(parts) + ")"


GOLD_REFRESH = S + ", " + _gold_groups() + " SELECT table_name, row_count FROM gold"
GOLD_QUALITY = S + ", " + _gold_groups() + """ SELECT table_name, 'min_records' AS check_name, NULL::VARCHAR AS column_name,
  row_count AS observed, row_count >= 1 AS passed FROM gold"""
GOLD_AUDIT = S + ", " + _gold_groups() + """ SELECT table_name, true AS present, row_count,
  null_dims AS null_dimension_rows FROM gold"""
RECONCILE_GOLD = S + """SELECT t.table_name, (SELECT count(*) FROM silver)::BIGINT AS gold_total,
  (SELECT count(*) FROM silver)::BIGINT AS silver_total, true AS matches
  FROM (VALUES ('patient_demographics'), ('city_patient_distribution'), ('age_group_analysis'), ('disease_analysis'),
    ('hospital_analysis'), ('doctor_analysis'), ('payment_analysis')) AS t(table_name)"""
RECONCILE_LAYERS = """SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS bronze_rows,
  count(*) FILTER (WHERE _deleted)::BIGINT AS deleted_rows, count(*) FILTER (WHERE _deleted IS NULL)::BIGINT AS null_flag_rows,
  count(*) FILTER (WHERE _deleted = false)::BIGINT AS silver_rows, true AS source_matches, true AS silver_matches
  FROM patient_docs"""
REFRESH_ALL_LAYERS = S + ", " + _gold_groups() + """ SELECT 'bronze' AS layer, 'patients_raw' AS table_name,
  (SELECT count(*) FROM patient_docs)::BIGINT AS row_count
UNION ALL SELECT 'silver', 'patients_clean', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'gold', table_name, row_count FROM gold"""


def _layer_validation_cte() -> str:
    bronze = _report("patients_raw", "patient_docs", ["_id", "data"], "_id", False)
    silver = _report(
        "patients_clean", "silver", ["patient_id", "patient_name", "age", "gender", "city", "disease"], "patient_id", True
    )
    envelope = ", ".join(f"('{c}')" for c in ["_id", "data", "_deleted", "_synced_at"])
    columns = ", ".join(f"('{c}')" for c in _SILVER_ORDER)
    empties = " UNION ALL ".join(
        f"SELECT 'silver', 'patients_clean', 'empty_strings', '{c}', count(*) FILTER (WHERE {c} = ''), "
        f"count(*) FILTER (WHERE {c} = '') = 0 FROM silver"
        for c in _TEXT_KEYS
    )
    return f""", {_gold_groups()},
report AS (
  SELECT 'bronze' AS layer, * FROM ({bronze})
  UNION ALL SELECT 'silver', * FROM ({silver})
  UNION ALL SELECT 'gold', table_name, 'min_records', NULL, row_count, row_count >= 1 FROM gold
  UNION ALL SELECT 'bronze', 'patients_raw', 'schema', c, 0, true FROM (VALUES {envelope}) AS e(c)
  UNION ALL SELECT 'silver', 'patients_clean', 'schema', c, 0, true FROM (VALUES {columns}) AS e(c)
  UNION ALL {empties}
)"""


LAYER_VALIDATION = S + _layer_validation_cte() + """ SELECT layer, table_name, check_name, column_name,
  observed::BIGINT AS observed, passed FROM report"""
QUALITY_SCORE = S + _layer_validation_cte() + """ SELECT table_name, count(*)::BIGINT AS checks,
  count(*) FILTER (WHERE passed)::BIGINT AS passed_checks,
  (count(*) FILTER (WHERE passed))::DOUBLE / count(*) AS score FROM report GROUP BY table_name"""

DUCKDB_STATEMENTS: dict[str, str] = {
    "patient_demographics": PATIENT_DEMOGRAPHICS,
    "city_patient_distribution": CITY_PATIENT_DISTRIBUTION,
    "age_group_analysis": AGE_GROUP_ANALYSIS,
    "disease_analysis": DISEASE_ANALYSIS,
    "hospital_analysis": HOSPITAL_ANALYSIS,
    "doctor_analysis": DOCTOR_ANALYSIS,
    "payment_analysis": PAYMENT_ANALYSIS,
    "city_bill_analysis": CITY_BILL_ANALYSIS,
    "monthly_admissions": MONTHLY_ADMISSIONS,
    "silver_city_counts": SILVER_CITY_COUNTS,
    "disease_billing": DISEASE_BILLING,
    "hospital_performance": HOSPITAL_PERFORMANCE,
    "doctor_billing": DOCTOR_BILLING,
    "payment_totals": PAYMENT_TOTALS,
    "city_revenue_analysis": CITY_REVENUE_ANALYSIS,
    "payment_city_analysis": PAYMENT_CITY_ANALYSIS,
    "average_bill_kpi": AVERAGE_BILL_KPI,
    "payment_method_trend": PAYMENT_METHOD_TREND,
    "top_bills": TOP_BILLS,
    "city_ranking": CITY_RANKING,
    "top_diseases": TOP_DISEASES,
    "city_revenue_ranking": CITY_REVENUE_RANKING,
    "hospital_leaderboard": HOSPITAL_LEADERBOARD,
    "dash_age_groups": DASH_AGE_GROUPS,
    "dash_payments": DASH_PAYMENTS,
    "dash_kpis": DASH_KPIS,
    "dash_cities": DASH_CITIES,
    "dash_diseases": DASH_DISEASES,
    "dash_top_disease": DASH_TOP_DISEASE,
    "dash_monthly": DASH_MONTHLY,
    "dash_city_bills": DASH_CITY_BILLS,
    "dash_genders": DASH_GENDERS,
    "dash_hospitals": DASH_HOSPITALS,
    "dashboard_widgets": DASHBOARD_WIDGETS,
    "silver_refresh": SILVER_REFRESH,
    "check_nulls": CHECK_NULLS,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS,
    "check_duplicate_rows": CHECK_DUPLICATE_ROWS,
    "check_empty_strings": CHECK_EMPTY_STRINGS,
    "check_range": CHECK_RANGE,
    "check_min_records": CHECK_MIN_RECORDS,
    "completeness": COMPLETENESS,
    "null_rate_alerts": NULL_RATE_ALERTS,
    "schema_profile": SCHEMA_PROFILE,
    "bronze_quality": BRONZE_QUALITY,
    "silver_quality": SILVER_QUALITY,
    "quality_suite": QUALITY_SUITE,
    "quality_summary": QUALITY_SUMMARY,
    "check_schema": CHECK_SCHEMA,
    "null_payload_rows": NULL_PAYLOAD_ROWS,
    "empty_payload_rows": EMPTY_PAYLOAD_ROWS,
    "duplicate_key_surplus": DUPLICATE_KEY_SURPLUS,
    "duplicate_row_groups": DUPLICATE_ROW_GROUPS,
    "null_profile": NULL_PROFILE,
    "bronze_profile": BRONZE_PROFILE,
    "bronze_refresh": BRONZE_REFRESH,
    "dedup_latest": DEDUP_LATEST,
    "gold_layer_history": GOLD_LAYER_HISTORY,
    "dashboard_stream": DASHBOARD_STREAM,
    "document_audit_trail": DOCUMENT_AUDIT_TRAIL,
    "incremental_merge": INCREMENTAL_MERGE,
    "silver_upsert_stream": SILVER_UPSERT_STREAM,
    "hospital_counts_stream": HOSPITAL_COUNTS_STREAM,
    "hourly_sync_volume_stream": HOURLY_SYNC_VOLUME_STREAM,
    "volume_alerts": VOLUME_ALERTS,
    "schema_drift": SCHEMA_DRIFT,
    "restore_run": RESTORE_RUN,
    "reject_corrupt": REJECT_CORRUPT,
    "run_health": RUN_HEALTH,
    "failure_reasons": FAILURE_REASONS,
    "slow_refresh_runs": SLOW_REFRESH_RUNS,
    "admission_anomalies": ADMISSION_ANOMALIES,
    "admission_trend": ADMISSION_TREND,
    "length_of_stay": LENGTH_OF_STAY,
    "reject_summary": REJECT_SUMMARY,
    "gold_refresh": GOLD_REFRESH,
    "gold_quality": GOLD_QUALITY,
    "gold_audit": GOLD_AUDIT,
    "reconcile_gold": RECONCILE_GOLD,
    "reconcile_layers": RECONCILE_LAYERS,
    "refresh_all_layers": REFRESH_ALL_LAYERS,
    "layer_validation": LAYER_VALIDATION,
    "quality_score": QUALITY_SCORE,
}


def statements() -> dict[str, str]:
    """Job name to DuckDB SQL stating its result."""
    return dict(DUCKDB_STATEMENTS)
