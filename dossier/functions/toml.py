"""TOML documents to JSON text, applied to Arrow batches on the executors.

This module is shipped to Python workers by value, so executors need no
installed copy of the package.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import sys
import tomllib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle


def _jsonable(value):
    if isinstance(value, dict):
        return {k: _jsonable(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_jsonable(v) for v in value]
    if isinstance(value, (_dt.datetime, _dt.date, _dt.time)):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    return value


def toml_to_json(content: str, location: str) -> str:
    """One TOML document as compact JSON text; raises naming ``location`` when it does not parse."""
    try:
        doc = tomllib.loads(content)
    except tomllib.TOMLDecodeError as err:
        raise ValueError(f"invalid TOML in {location}: {err}") from err
    return json.dumps(_jsonable(doc), ensure_ascii=False, separators=(",", ":"))


def _parses(content: str | None) -> bool:
    try:
        tomllib.loads(content)
    except (tomllib.TOMLDecodeError, RecursionError, TypeError):
        return False
    return True


def check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``readable``: whether the text is TOML; nothing is raised."""
    for batch in batches:
        yield batch.assign(readable=[_parses(text) for text in batch["text"]])


def convert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map batches of (datasource, path, content) to (datasource, path, config_json)."""
    for batch in batches:
        converted = [
            toml_to_json(content, path if path is not None else str(datasource))
            for datasource, path, content in zip(batch["datasource"], batch["path"], batch["content"])
        ]
        yield pd.DataFrame(
            {"datasource": batch["datasource"], "path": batch["path"], "config_json": converted}
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
