"""Planning courses for groups."""

from __future__ import annotations

from conftest import made_up_sessions, physical_plan

from uptake.plans.courses import plan_courses


def test_groups_are_brought_together_once(spark):
    assert physical_plan(plan_courses(made_up_sessions(spark, 20000))).count("hashpartitioning(") == 1
