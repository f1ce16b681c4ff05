"""DuckDB statements stating what the named queries return, used to check them.

Each ``<name>.sql`` file beside this module computes one query over the landed tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map query name to its DuckDB SQL text."""
    folder = resources.files("millrace.plans") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in folder.iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    }
