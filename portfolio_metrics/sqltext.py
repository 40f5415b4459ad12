"""Access to the SQL files shipped beside the reports."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside a package folder of this library."""
    return (resources.files(package) / f"{name}.sql").read_text(encoding="utf-8")
