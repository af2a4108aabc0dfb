"""Plan shape: the substring and word matches and the crosswalk are equi-joins, never cross products."""

from __future__ import annotations

import pytest

from questlog.operators import resolve
from questlog.plans import identity_jobs, report_jobs
from questlog.plans.context import Landing


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("make", [
    lambda spark, d: identity_jobs.match_by_url(spark, d),
    lambda spark, d: resolve.match_by_title(Landing(spark, d).console_title_names, Landing(spark, d).catalog_games),
    lambda spark, d: Landing(spark, d).id_mapping,
])
def test_no_cross_products(spark, sf001, make):
    plan = physical_plan(make(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("report", [report_jobs.account_library_summary, report_jobs.completed_games])
def test_reports_read_no_store_pages(spark, sf001, report):
    plan = physical_plan(report(spark, sf001))
    assert "raw_achievements.parquet" in plan and "raw_store_pages.parquet" not in plan
