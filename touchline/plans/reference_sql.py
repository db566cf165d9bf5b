"""Reference SQL for DuckDB that states what some queries return.

Each query with a reference has its own ``sql/<query>.sql`` file.  A first
line ``-- uses: a b key=value`` names shared parts (``sql/a.sql``) that are
placed in front of it, and values for ``{key}`` slots in those parts (``~``
stands for a space inside a value).  A file whose first line is
``-- same as: other`` states that its query returns what ``other`` returns,
as a live reader's final sink does for its batch job.  The
statements run over the tables registered as views under their own names
(``raw_log``, ``insight_log``, ``reader_commits``); tests compare them with
the Spark results.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
SHARED = {"decoded_raw_log", "pressure_walk", "decoded_insight_log", "reader_positions", "decoded_match_files"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as f:
        return f.read()


def statement(query: str) -> str:
    """The complete DuckDB statement for ``query``."""
    text = _read(query)
    first, _, body = text.partition("\n")
    if first.startswith("-- same as:"):
        return statement(first[len("-- same as:"):].strip())
    if not first.startswith("-- uses:"):
        return text
    words = first[len("-- uses:"):].split()
    values = dict(w.split("=", 1) for w in words if "=" in w)
    parts = []
    for w in words:
        if "=" in w:
            continue
        part = _read(w)
        for k, v in values.items():
            part = part.replace("{" + k + "}", v.replace("~", " "))
        parts.append(part)
    return "\n".join(parts) + "\n" + body


def by_query() -> dict:
    """Query name -> DuckDB statement, for every query with a reference file."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in SHARED)
    return {n: statement(n) for n in names}
