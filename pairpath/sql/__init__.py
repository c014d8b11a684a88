"""DuckDB SQL stating what a query returns, one file per query, used to check the Spark
jobs independently. Each file reads the base tables as views named after them."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``<name>.sql`` beside this module."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
