"""Every ready-made job plans without cross products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import inspect

import pytest

from conftest import data_dir
from tidemill.jobs import change_checks, landing_checks, loads, request_checks, source_checks

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    out = []
    for module in (loads, source_checks, landing_checks, change_checks, request_checks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and str(sig.return_annotation) == "DataFrame":
                out.append(fn)
    return out


JOBS = _jobs()


def test_every_job_is_covered():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_job_plan_is_clean(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{job.__name__}: {found}"
