"""Reference SQL statements (DuckDB dialect) that state what jobs return.

A statement may read another job's result by its name, as in ``FROM
partner_politician``; :func:`reference_sql` puts the statements it needs in front.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ["procurisk.operators", "procurisk.streaming"]


def statements() -> dict[str, str]:
    """Every statement by name, as written."""
    files = [p for package in PACKAGES for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return {p.name.removesuffix(".sql"): p.read_text() for p in sorted(files, key=lambda p: p.name)}


def reference_sql(name: str) -> str:
    """The statement ``name`` over the loaded tables alone."""
    written, parts = statements(), {}

    def add(n: str) -> None:
        for other in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", written[n]):
            if other in written and other != n and other not in parts:
                add(other)
        parts[n] = f"{n} AS MATERIALIZED (\n{written[n]})"

    add(name)
    return written[name] if len(parts) == 1 else "WITH " + ",\n".join(parts.values()) + f"\nSELECT * FROM {name}"
