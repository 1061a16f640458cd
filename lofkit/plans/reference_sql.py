"""Collects the reference SQL written beside each job.

A job module may define top-level ``<NAME>_SQL`` constants: DuckDB SQL over the input tables
(registered as views under their table names) that states what the job returns with its
default parameters. Tests run both and compare.
"""

from __future__ import annotations

import importlib

MODULES = ["customers", "catalog", "csv", "lists", "points", "requests"]


def all_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job that has reference SQL."""
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"lofkit.plans.{m}")
        for name, val in vars(mod).items():
            if name.endswith("_SQL") and isinstance(val, str) and not name.startswith("_"):
                out[name[: -len("_SQL")].lower()] = val
    return out
