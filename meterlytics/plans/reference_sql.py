"""Reference SQL kept beside the queries it describes.

Some queries have a statement of their result in plain SQL over the stored tables, each
table a view under its own name.  Each lives in a ``<query name>.sql`` file next to the
module that computes it; tests run the SQL with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("meterlytics.operators", "meterlytics.sources", "meterlytics.plans")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the library."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
