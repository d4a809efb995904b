"""Reference SQL for checking jobs against an independent engine.

Each ``<job>.sql`` file beside this module states in plain SQL what a job returns, over the input
tables registered as views under their own names. Files may use ``{clean}``, which expands to the
SQL of the clean area table, so the cleaning rules are written once.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with the clean-table expansion applied."""
    text = _read(name)
    if "{clean}" in text:
        text = text.replace("{clean}", "(" + _read("snapshot_clean") + ")")
    return text


# Jobs whose SQL states every column except these (they need functions the SQL engine lacks).
OMITTED_COLUMNS = {
    "simple_regression": ["p_value"],
    "pairwise_student": ["p_value", "sig"],
    "pairwise_welch": ["p_value", "adj_p", "sig"],
    "anova_oneway": ["p_value", "sig"],
}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(os.path.join(_HERE, "sql")) if f.endswith(".sql"))


def complete() -> list[str]:
    """Names of the jobs whose reference SQL states the whole result."""
    return [n for n in available() if n not in OMITTED_COLUMNS]
