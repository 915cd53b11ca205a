"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest
from compare import duckdb_rows, multiset_diff, normalise, spark_rows

from wardline import jobs
from wardline.duckdb_sql import statements

STATEMENTS = statements()

# Jobs whose row order is part of the result.
ORDERED = [
    "top_bills",
    "city_ranking",
    "top_diseases",
    "city_revenue_ranking",
    "hospital_leaderboard",
    "dash_age_groups",
    "dash_cities",
    "dash_diseases",
    "dash_monthly",
    "dash_city_bills",
    "dash_hospitals",
]


def _check(spark, tables_dir, name):
    scols, srows = spark_rows(getattr(jobs, name)(spark, tables_dir))
    dcols, drows = duckdb_rows(tables_dir, STATEMENTS[name])
    assert scols == dcols
    extra, missing = multiset_diff(srows, drows)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    return srows, drows


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_odd(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", ORDERED)
def test_order_matches_duckdb(spark, sf001, name):
    srows, drows = _check(spark, sf001, name)
    if name == "top_bills":
        # Rows tied on both sort keys may come in either order; compare the keys.
        srows = [(r[10], r[0]) for r in srows]
        drows = [(r[10], r[0]) for r in drows]
    assert normalise(srows) == normalise(drows)
