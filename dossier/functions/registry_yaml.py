"""A YAML registry file (``datasources: [{name, description}]``) to rows, applied on the executors.

Shipped to Python workers by value, like the TOML converter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle


def registry_entries(text: str, location: str) -> list[tuple[str, str | None]]:
    """(name, description) of each listed datasource; raises naming ``location`` on bad YAML."""
    import yaml

    try:
        doc = yaml.safe_load(text) or {}
    except yaml.YAMLError as err:
        raise ValueError(f"invalid YAML in {location}: {err}") from err
    rows = []
    for entry in doc.get("datasources") or []:
        if isinstance(entry, dict) and entry.get("name") is not None:
            description = entry.get("description")
            rows.append((str(entry["name"]), None if description is None else str(description)))
    return rows


def convert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map batches of (path, value) whole-file texts to (name, description) rows."""
    for batch in batches:
        rows = [r for path, value in zip(batch["path"], batch["value"]) for r in registry_entries(value, path)]
        yield pd.DataFrame(rows, columns=["name", "description"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
