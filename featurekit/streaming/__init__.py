"""Structured Streaming jobs over rating events, with restartable progress.

As with the batch jobs, a ``<job>.sql`` file beside the code states the
result a job reaches once its whole input has been consumed.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
