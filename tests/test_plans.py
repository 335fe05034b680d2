"""Physical plans of every reading job: JVM-only expressions and no all-pairs joins."""

from __future__ import annotations

import inspect
import json

import pytest

from salesmart import jobs

# Jobs that write tables, train models or run streams; their plans are checked elsewhere.
WRITERS = {"build_star", "build_snowflake", "build_keyed", "merge_new_products", "run_star_reports",
           "run_snowflake_reports", "ingest_sales_files", "ingest_sales_stream",
           "streaming_daily_revenue", "load_returns", "staging_quality_report",
           "return_risk_model", "table_roundtrip", "fact_star"}

READERS = sorted(name for name, fn in vars(jobs).items()
                 if inspect.isfunction(fn) and not name.startswith("_")
                 and fn.__module__ == jobs.__name__ and name not in WRITERS)


@pytest.mark.parametrize("name", READERS)
def test_plan_shape(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    # A window without partition keys runs in one task; the only one allowed
    # numbers the per-range offsets of dense ids, one row per range.
    for node in json.loads(df._jdf.queryExecution().optimizedPlan().toJSON()):
        if node.get("class", "").endswith("logical.Window") and not node.get("partitionSpec"):
            assert "_range" in json.dumps(node.get("orderSpec")), f"{name}: unpartitioned window"
