"""Plan shape: no cartesian products, nested-loop joins or row-at-a-time Python in any read-only job."""

from __future__ import annotations

import inspect

import pytest

from martkit.plans import calendars, lookups, patterns, reports, views

# Jobs that write files or iterate eagerly are left out; the rest only build a plan.
EAGER = {"run_referral_chain_roots", "run_customer_orders_daily_extract", "run_date_dimension"}
RUNNERS = [
    (name, fn)
    for mod in (reports, lookups, patterns, views, calendars)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == mod.__name__ and name not in EAGER
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name,run", RUNNERS, ids=[n for n, _ in RUNNERS])
def test_plan_has_no_pairing_or_python_rows(spark, root, capsys, name, run):
    run(spark, root).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan
    assert not [k for k in FORBIDDEN if k in plan]
