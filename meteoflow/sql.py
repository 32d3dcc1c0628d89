"""Reference SQL (DuckDB dialect) stating what a job returns, over the input tables
registered as views under their names.  Each statement is a constant beside its job's
code; this module only gathers them.  Tests compare each job with its statement, leaving
out the columns that hold the run's clock."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from meteoflow.jobs import checks, loads, marts, raw, reports
    out: dict[str, str] = {}
    for mod in (raw, loads, marts, reports, checks):
        out.update(mod.REFERENCE_SQL)
    return out
