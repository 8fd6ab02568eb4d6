"""Reference statements for DuckDB that state what some queries return.

Each ``<query>.sql`` file lies beside the code of its query and reads the
views ``price_lines``, ``asset_files`` and ``screen_runs``. Tests run them on
small tables and compare with the Spark results. ``{<query>}`` in a statement stands
for the whole statement of another query.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("bourse.sources", "bourse.functions", "bourse.operators", "bourse.plans")


def available() -> list[str]:
    """Names of all queries that have a reference statement."""
    names = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    for pkg in _PACKAGES:
        entry = resources.files(pkg) / f"{name}.sql"
        if entry.is_file():
            return re.sub(r"\{([a-z_]+)\}", lambda m: reference_sql(m[1]).rstrip().rstrip(";"), entry.read_text())
    raise KeyError(name)
