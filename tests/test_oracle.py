"""Every job with a SQL statement of its result matches DuckDB on that statement."""

import os

import pytest

from compare import diff, duck_connection
from patronage.plans import jobs
from patronage.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    expected = duck_connection(sf001).execute(ORACLE_SQL[name]).fetchall()
    assert diff(got, expected) == []


@pytest.mark.parametrize("name", ["customer_features", "cleaning_audit", "line_quality_report",
                                  "redelivery_report", "cohort_retention", "country_demand",
                                  "pareto_table", "ntile_segments", "monthly_rfm_snapshots",
                                  "cohort_revenue_retention", "contact_calendar"])
def test_matches_oracle_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    got = getattr(jobs, name)(spark, odd).collect()
    expected = duck_connection(odd).execute(ORACLE_SQL[name]).fetchall()
    assert diff(got, expected) == []
