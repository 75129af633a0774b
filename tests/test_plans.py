"""Physical plans: the batch operators stay in the JVM and never window without a partition key."""

from __future__ import annotations

import os
import re

from lotwise.operators import board, events as ev, lifecycle as lc
from lotwise.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_are_partitioned(plan: str) -> bool:
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    return all(not s.strip().startswith(("specifiedwindowframe", "RowFrame", "RangeFrame")) for s in specs)


def test_lifecycle_plan_has_no_python_and_partitioned_windows(spark, data_dir):
    env = queries.event_envelope(spark, os.path.join(data_dir, "sf0.001"))
    rows = lc.lifecycle_rows(ev.valid_events(env, dedupe=False), hot=lc.hot_plates(env))
    plan = _plan(rows)
    assert not any(node in plan for node in PYTHON_NODES)
    assert _windows_are_partitioned(plan)
    # The events are shuffled once, by plate and chunk; the rest is the small summary.
    assert len(re.findall(r"Exchange hashpartitioning\(license_plate#\d+, _chunk#\d+L?, \d+\)", plan)) >= 1


def test_board_scan_plan_has_no_python_and_partitioned_windows(spark, data_dir):
    valid = queries.valid_result_rows(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(board.location_scan(board.acting_rows(valid, queries.PERIOD_END)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert _windows_are_partitioned(plan)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = queries.valid_events(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # Only the columns the decoder needs are read; the key and timestamps are pruned.
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in scan
