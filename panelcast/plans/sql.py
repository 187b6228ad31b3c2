"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``<name>.sql`` file beside this module states in plain SQL what the job of
the same name returns, by the rules in its docstring, independently of how the
Spark job computes it. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("panelcast.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files("panelcast.plans").iterdir() if p.name.endswith(".sql")
    )
