"""DuckDB statements that state what several jobs return.

Each job with a statement has a ``<job>.sql`` file in the ``sql`` folder
beside its code (``plans/sql`` for batch jobs, ``streaming/sql`` for the
streaming ones); the tests run it with DuckDB over the same Parquet tables
and compare results.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    out = {}
    for package in ("shelfwise.plans", "shelfwise.streaming"):
        folder = resources.files(package) / "sql"
        out.update({p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")})
    return out
