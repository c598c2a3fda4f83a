"""Every report with a reference SQL query returns exactly the same result as that query.

Each report runs on the sample tables, and on edge-case tables with hot-key handling enabled. The
query plans for its result and any intermediate writes must not contain operators that scale poorly.
"""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.plans.catalog import discover_reports
from shoptrail.runtime import settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    LABEL_SETTING,
    assert_matches_sql,
    get_executed_plan,
    written_plans,
)

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
ALLOWED_PLAN_NODES = {"search_suggestions_job": {"EvalPython"}}


def _get_reference_sql(name: str) -> str | None:
    module = f"{discover_reports()[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def _check_report(
    spark, name: str, data_dir: str, overrides: dict, written: dict
) -> None:
    session = spark.newSession()
    label = f"{name} on {data_dir}"
    with settings(session, {**overrides, LABEL_SETTING: label}):
        result = discover_reports()[name](session, data_dir)
        plans = "".join([*written.pop(label, []), get_executed_plan(result)])
        assert {
            node for node in FORBIDDEN_PLAN_NODES if node in plans
        } == ALLOWED_PLAN_NODES.get(name, set())
        assert_matches_sql(result, data_dir, _get_reference_sql(name))


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir):
    """Run the selected checks concurrently, since one report on small tables leaves most cores idle."""
    inputs = {
        "sample": (str(data_root / "sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_DATA_SETTINGS),
    }
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    with written_plans() as written:
        yield {
            (name, tables): pool.submit(
                _check_report, spark, name, *inputs[tables], written
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name in discover_reports() if _get_reference_sql(name)]
)
def test_report_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
