"""Plan shape of every read-only job, checked on its physical plan.

* Python runs only in the ordered stock fold; everything else stays in the JVM.
* No Cartesian product or nested-loop join, except the customs-code matrix,
  which is defined as every country with every product category (two
  catalogues, not facts).
* No window without a partition key, except the numbering operator's offset
  table, which holds one row per partition.
"""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import os
import re

import pytest

MODULES = ["booking", "checks", "costing", "maintenance", "orders", "sales", "supply"]

PYTHON_ALLOWED = {"supply.stock_posting_batch"}
CARTESIAN_ALLOWED = {"supply.customs_code_matrix", "supply.assign_customs_code"}

PYTHON_NODE = re.compile(r"^\(\d+\) (\w*(Python|Pandas|InArrow)\w*)", re.M)
CARTESIAN_NODE = re.compile(r"^\(\d+\) (CartesianProduct|BroadcastNestedLoopJoin)", re.M)
WINDOW_NODE = re.compile(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", re.M)


def _jobs():
    found = []
    for name in MODULES:
        module = importlib.import_module(f"lucro.jobs.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fn_name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.append((f"{name}.{fn_name}", fn))
    return found


JOBS = _jobs()


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _first_argument(text: str) -> str:
    """Text of the first top-level argument of a call whose '(' was just consumed."""
    depth = 0
    for i, ch in enumerate(text):
        if ch in "([":
            depth += 1
        elif ch in ")]":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specifications without a partition key.

    ``windowspecdefinition(partition keys, order keys, frame)`` leaves out
    empty parts, so the window has no partition key exactly when its first
    argument is already an order key or the frame.
    """
    bad = []
    for args in WINDOW_NODE.findall(plan):
        for spec in args.split("windowspecdefinition(")[1:]:
            first = _first_argument(spec).strip()
            if first.startswith("specifiedwindowframe") or re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", first):
                bad.append(spec)
    return bad


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, sf_small, name, job):
    plan = physical_plan(job(spark, sf_small))
    python_nodes = [m[0] for m in PYTHON_NODE.findall(plan)]
    if name not in PYTHON_ALLOWED:
        assert not python_nodes, f"{name} evaluates Python: {python_nodes}"
    if name not in CARTESIAN_ALLOWED:
        assert not CARTESIAN_NODE.findall(plan), f"{name} plans a Cartesian product"
    windows = [w for w in unpartitioned_windows(plan) if "_pid" not in w]
    assert not windows, f"{name} has a window without partition key: {windows}"


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    from lucro.jobs import sales

    plan = physical_plan(sales.country_margin(spark, sf_small))
    schemas = re.findall(r"Location: .*order_lines\.parquet.*\n(?:.*\n)*?ReadSchema: (.*)", plan)
    assert schemas, "order_lines is not scanned"
    for schema in schemas:
        assert "created_at" not in schema and "modified_at" not in schema, schema


def test_plan_checks_cover_every_job_module(sf_small):
    assert os.path.isdir(sf_small)
    names = {n for n, _ in JOBS}
    assert "sales.unify_sales_mart" in names and "supply.stock_posting_batch" in names


def test_detectors_fire(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(physical_plan(ranked))
    pairs = spark.range(10).crossJoin(spark.range(5).withColumnRenamed("id", "j"))
    assert CARTESIAN_NODE.findall(physical_plan(pairs))
    mapped = spark.range(10).mapInPandas(lambda it: it, "id long")
    assert PYTHON_NODE.findall(physical_plan(mapped))
