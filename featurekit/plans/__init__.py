"""End-to-end jobs over the input tables; each takes (spark, data_dir) and returns a DataFrame.

Some jobs have a plain SQL statement of their result beside their code
(``<job>.sql``), written for an embedded SQL engine over the same tables; the
test suite checks each such job against its statement.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result, if it has one."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
