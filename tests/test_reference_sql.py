"""Each job against its reference SQL, run by DuckDB over the same input tables."""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import folder
from oracle import compare, duck

from creditdrift import jobs

SQL_MODULES = [
    importlib.import_module(m)
    for m in (
        "creditdrift.operators.staging_sql",
        "creditdrift.operators.periods_sql",
        "creditdrift.operators.metrics_sql",
        "creditdrift.operators.ratios_sql",
        "creditdrift.operators.ranking_sql",
        "creditdrift.operators.serving_sql",
        "creditdrift.operators.quality_sql",
        "creditdrift.sources.landing_sql",
        "creditdrift.plans.ingest_sql",
        "creditdrift.plans.build_sql",
    )
]


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, found by the constant named after the job."""
    out = {}
    for name in dir(jobs):
        fn = getattr(jobs, name)
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        for mod in SQL_MODULES:
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                out[name] = sql
                break
    return out


REFERENCE = reference_sql()
FLAGSHIP = ["stress_ranking", "credit_metrics", "quarterly_metrics", "discrete_quarters", "flatten_facts", "quality_report"]


def test_every_sql_backed_job_is_found():
    assert len(REFERENCE) >= 70


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_on_odd_rows(spark, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    src = folder("odd")
    if not os.path.isdir(src):
        pytest.skip("no odd-rows folder")
    ok, msg = compare(getattr(jobs, name)(spark, src), duck(src), REFERENCE[name])
    assert ok, msg


@pytest.mark.parametrize("name", FLAGSHIP)
def test_job_matches_reference_at_small_scale(spark, name):
    src = folder("sf0.001")
    ok, msg = compare(getattr(jobs, name)(spark, src), duck(src), REFERENCE[name])
    assert ok, msg
