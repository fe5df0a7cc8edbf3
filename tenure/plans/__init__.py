"""Project jobs: each function takes a session and an input folder and returns a DataFrame.

The input folder holds one Parquet dataset per table (``pull_requests``,
``pr_pages``, ``pr_events``, ``repositories``, ``orders``, ``events``). Jobs
that must persist results write them under the session's shared folder (see
:mod:`tenure.session`).
"""

import os as _os

SQL_DIR = _os.path.join(_os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """SQL (DuckDB dialect) stating what the job ``name`` returns, used to check it."""
    with open(_os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def sql_names() -> list[str]:
    """Jobs whose result is also stated as SQL."""
    return sorted(f[:-4] for f in _os.listdir(SQL_DIR) if f.endswith(".sql"))
