"""Every job that has a plain-SQL statement of its result is compared with DuckDB."""

import importlib

import pytest

import support
from tracemill.plans.statements import statement_sql, statement_names

MODULES = [
    "tracemill.plans.construction",
    "tracemill.plans.profiling",
    "tracemill.plans.cohorts",
    "tracemill.plans.process_maps",
    "tracemill.plans.models",
    "tracemill.streaming.census",
    "tracemill.streaming.log_append",
]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


# The odd tables carry nulls, repeated rows and repeated keys.
ODD_JOBS = [
    "enter_events", "discharge_events", "triage_events", "vitalsign_events", "medrecon_events", "pyxis_events",
    "ed_event_log_clean", "invalid_cases", "lost_discharges", "repeated_source_rows", "case_table",
    "traces", "directly_follows", "peak_concurrency", "transition_times", "dependency_graph",
]


@pytest.mark.parametrize("name", statement_names())
def test_matches_sql_statement_small(spark, name):
    base = support.data_dir("sf0.001")
    got = support.spark_rows(job(name)(spark, base))
    want = support.duck_rows(support.duck(base), statement_sql(name))
    assert got == want, support.diff(got, want)
