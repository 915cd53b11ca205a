"""Data-quality checks that return DataFrames instead of printing.

A rule list (:class:`wardline.domain.Rules`) becomes one report with the
columns ``table_name, check_name, column_name, observed, passed``. All
row-level counts of a suite are fused into a single aggregation; each
duplicate-key rule adds one ``groupBy`` on its keys. Nothing is collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.domain import Rules

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "observed", "passed"]


def _row(table: str, check: str, column: str | None, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("bigint").alias("observed"),
        passed.alias("passed"),
    )


def out_of_range(col: Column, lo: int, hi: int) -> Column:
    """True for a non-NULL value outside the inclusive bounds; NaN counts as outside."""
    return col.isNotNull() & ~col.between(lo, hi)


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``duplicate_keys``: distinct key values (NULL one value) found on two or more rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"))


def _row_counts(rules: Rules) -> list[tuple[str, Column]]:
    counts = [("_rows", F.count(F.lit(1)))]
    counts += [(f"_null_{c}", F.count_if(F.col(c).isNull())) for c in rules.null_columns]
    counts += [(f"_range_{c}", F.count_if(out_of_range(F.col(c), lo, hi))) for c, lo, hi in rules.ranges]
    return counts


def quality_report(df: DataFrame, table_name: str, rules: Rules) -> DataFrame:
    """Runs a rule list over ``df`` as one report, in the order min-records, NULLs, duplicates, ranges.

    With a duplicate-key rule the counts are taken per key first and summed
    after, so the whole suite is one shuffle on the key with map-side partial
    aggregation; without one it is a single global aggregation.
    """
    counts = _row_counts(rules)
    if rules.duplicate_keys:
        per_key = df.groupBy(*rules.duplicate_keys).agg(*[c.alias(n) for n, c in counts])
        stats = per_key.agg(
            *[F.sum(n).cast("bigint").alias(n) for n, _ in counts],
            F.count_if(F.col("_rows") > 1).cast("bigint").alias("_dups"),
        )
    else:
        stats = df.agg(*[c.cast("bigint").alias(n) for n, c in counts])
    # An empty input leaves the per-key sums NULL; the observed counts are 0 then.
    stats = stats.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in stats.columns])

    rows: list[Column] = []
    if rules.min_records is not None:
        rows.append(_row(table_name, "min_records", None, F.col("_rows"), F.col("_rows") >= rules.min_records))
    for c in rules.null_columns:
        obs = F.col(f"_null_{c}")
        rows.append(_row(table_name, "nulls", c, obs, obs == 0))
    if rules.duplicate_keys:
        obs = F.col("_dups")
        rows.append(_row(table_name, "duplicate_keys", ",".join(rules.duplicate_keys), obs, obs == 0))
    for c, _lo, _hi in rules.ranges:
        obs = F.col(f"_range_{c}")
        rows.append(_row(table_name, "range", c, obs, obs == 0))
    return stats.select(F.inline(F.array(*rows))).select(*REPORT_COLUMNS)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_records``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row: ``distinct_records``, the number of distinct whole rows (NULLs equal)."""
    return df.agg(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_records"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position (1-based), name and short type name of every column; reads no data."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def check_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column (all columns when ``columns`` is None): ``column_name, null_count``."""
    cols = list(columns) if columns is not None else df.columns
    stats = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return stats.select(F.inline(pairs))


def check_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values exactly equal to '' per text column; blanks and NULLs pass."""
    stats = df.agg(*[F.count_if(F.col(c) == "").cast("bigint").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("empty_count")) for c in columns])
    return stats.select(F.inline(pairs))


def check_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``duplicate_keys, passed``: number of repeated key values and whether there are none."""
    dup = duplicate_key_count(df, keys)
    return dup.select("duplicate_keys", (F.col("duplicate_keys") == 0).alias("passed"))


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    """``duplicate_rows, passed``: rows minus distinct whole rows (NULLs equal)."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    out = df.agg((F.count(F.lit(1)) - F.count_distinct(whole)).alias("duplicate_rows"))
    return out.select("duplicate_rows", (F.col("duplicate_rows") == 0).alias("passed"))


def check_range(df: DataFrame, ranges: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Per column: the bounds and the number of non-NULL values outside them."""
    stats = df.agg(*[F.count_if(out_of_range(F.col(c), lo, hi)).cast("bigint").alias(c) for c, lo, hi in ranges])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(lo).cast("bigint").alias("min_val"),
                F.lit(hi).cast("bigint").alias("max_val"),
                F.col(c).alias("out_of_range"),
                (F.col(c) == 0).alias("passed"),
            )
            for c, lo, hi in ranges
        ]
    )
    return stats.select(F.inline(rows))


def check_schema(columns: Sequence[str], expected: Sequence[str]) -> list[str]:
    """Expected names absent from ``columns``, compared case-sensitively, in expected order."""
    present = set(columns)
    return [c for c in expected if c not in present]


def missing_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per expected column that ``df`` lacks: ``column_name``."""
    missing = check_schema(df.columns, expected)
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in missing], "column_name string")


def schema_checks(df: DataFrame, table_name: str, expected: Sequence[str]) -> DataFrame:
    """Report rows 'schema': per expected column, observed 1 when absent else 0."""
    present = set(df.columns)
    rows = [(table_name, "schema", c, 0 if c in present else 1, c in present) for c in expected]
    return df.sparkSession.createDataFrame(rows, "table_name string, check_name string, column_name string, observed bigint, passed boolean")


def empty_string_checks(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Report rows 'empty_strings': per text column, observed = values equal to ''."""
    counts = check_empty_strings(df, columns)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit("empty_strings").alias("check_name"),
        F.col("column_name"),
        F.col("empty_count").alias("observed"),
        (F.col("empty_count") == 0).alias("passed"),
    )


def check_min_records(df: DataFrame, minimum: int = 1) -> DataFrame:
    """``total_records, passed``: the row count and whether it reaches the minimum."""
    out = df.agg(F.count(F.lit(1)).alias("total_records"))
    return out.select("total_records", (F.col("total_records") >= minimum).alias("passed"))


def completeness(df: DataFrame, columns: Sequence[str] | None = None, threshold_pct: float = 95.0) -> DataFrame:
    """Share of non-NULL cells in percent and whether it exceeds the threshold; '' is filled."""
    cols = list(columns) if columns is not None else df.columns
    filled = sum((F.count(F.col(c)) for c in cols), F.lit(0))
    stats = df.agg(filled.cast("double").alias("_filled"), F.count(F.lit(1)).alias("_rows"))
    pct = F.try_divide(F.col("_filled") * 100.0, (F.col("_rows") * len(cols)).cast("double"))
    return stats.select(pct.alias("completeness_pct")).select(
        "completeness_pct", F.coalesce(F.col("completeness_pct") > threshold_pct, F.lit(False)).alias("passed")
    )


def quality_summary(report: DataFrame, table_name: str, total_columns: int) -> DataFrame:
    """One row: table size (the report's min-records count), columns and failed checks."""
    is_size = F.col("check_name") == "min_records"
    out = report.where(F.col("table_name") == table_name).agg(
        F.max(F.when(is_size, F.col("observed"))).alias("total_records"),
        F.count_if(~F.col("passed")).cast("bigint").alias("issue_count"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "total_records",
        F.lit(total_columns).cast("int").alias("total_columns"),
        "issue_count",
        (F.col("issue_count") > 0).alias("has_issues"),
    )


def quality_score(report: DataFrame) -> DataFrame:
    """Per table: checks, passed checks and their share."""
    return report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed_checks"),
    ).withColumn("score", F.col("passed_checks") / F.col("checks"))
