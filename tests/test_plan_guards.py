"""Guards on every batch job's physical plan: shapes that do not survive large inputs."""

from __future__ import annotations

import pytest

from trackwise.__main__ import JOBS

# Plan nodes that pair every row with every row, or run Python one row at a time.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_unscalable_nodes(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}\n{plan}"
