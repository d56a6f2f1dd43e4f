"""Physical plans keep their scale properties: no Python in the hot path, filters
pushed into scans, group limits before shuffles, the hot-reader branch broadcast."""

from __future__ import annotations

import os

from shelfwise.plans import reports
from shelfwise.plans.silver import silver
from shelfwise.sources.tables import raw_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, small):
    return raw_tables(spark, small)


def test_silver_plan_is_jvm_only_with_pushed_filters(spark, small):
    plan = _plan(silver(*_tables(spark, small)))
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(user_id)" in plan or "isnotnull(user_id" in plan
    assert "BroadcastHashJoin" in plan


def test_top_titles_limit_groups_before_the_shuffle(spark, small):
    books, users, ratings = _tables(spark, small)
    top = reports.top_titles_by_age_group(reports.banded(reports.raw_joined(books, users, ratings)))
    plan = _plan(top)
    assert "WindowGroupLimit" in plan and "EvalPython" not in plan
