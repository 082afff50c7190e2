"""Physical plans: no Python in the hot path, no single-task window over customers."""

import pytest

from patronage.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_base_features", "cohort_retention", "rfm_as_of",
                                  "line_quality_report", "redelivery_report", "country_demand",
                                  "monthly_rfm_snapshots"])
def test_no_python_udfs(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["customer_features", "pareto_curve", "pareto_table",
                                  "ntile_segments", "loyal_quintiles", "ideal_customer_profile"])
def test_customer_rows_never_meet_in_one_window_task(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    # Windows with no partition key run in one task; only per-partition offset
    # tables (one row per partition) may use them, and those are broadcast.
    for line in plan.splitlines():
        if "Window" in line and "partitionBy" not in line:
            assert "_pid" in line or "Window [" not in line


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(jobs.rfm_as_of(spark, sf0001))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "description" not in scan and "country" not in scan
    assert "PushedFilters" in scan and "quantity" in scan


def test_transition_rates_of_a_segment_add_up_to_one(spark, sf001):
    sums = {}
    for r in jobs.segment_transition_matrix_rates(spark, sf001).collect():
        assert r.transition_rate == r.customers / r.from_customers
        sums[r.from_segment] = sums.get(r.from_segment, 0) + r.transition_rate
    assert len(sums) > 2 and all(abs(x - 1) < 1e-9 for x in sums.values())


def test_scores_send_no_table_of_customers_through_the_driver(spark, sf0001, fresh_store):
    from patronage.plans.jobs import _ctx
    ctx = _ctx(spark, sf0001)
    scored = ctx.compute_features(ctx.dated_invoices())
    scored.collect()
    assert "BroadcastHashJoin [customer_id" not in scored._jdf.queryExecution().executedPlan().toString()
