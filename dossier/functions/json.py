"""JSON helpers built on Spark's variant type.

A JSON text column is parsed once into a variant; fields are then read by path.
Reading a collection as ``map<string,variant>`` or ``array<variant>`` doubles as
a shape guard: a value of any other shape reads as NULL, so exploding it gives
no rows.  Subtrees are emitted with ``to_json``: an absent field is SQL NULL and
a JSON null is the text ``null``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_KEY = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")


def path(*keys: str) -> str:
    """A variant path for literal object keys, e.g. ``path("meta", "title")``."""
    parts = ["$"]
    for key in keys:
        if _PLAIN_KEY.match(key):
            parts.append(f".{key}")
        elif "'" not in key:
            parts.append(f"['{key}']")
        else:
            raise ValueError(f"unsupported key in a JSON path: {key!r}")
    return "".join(parts)


def parse(col: str | Column) -> Column:
    """Parse JSON text into a variant; NULL stays NULL, malformed text fails the job."""
    return F.parse_json(F.col(col) if isinstance(col, str) else col)


def text(v: Column, *keys: str) -> Column:
    """A field as text: strings unquoted, numbers and booleans as written, NULL when absent or null."""
    return F.try_variant_get(v, path(*keys), "string")


def node(v: Column, *keys: str) -> Column:
    """A field as a variant (JSON null stays a variant null)."""
    return F.try_variant_get(v, path(*keys), "variant")


def subtree_json(v: Column, *keys: str) -> Column:
    """A field re-serialised as compact JSON text; SQL NULL when absent."""
    return F.to_json(node(v, *keys))


def entries(v: Column, *keys: str) -> Column:
    """A field as ``map<string,variant>``, NULL unless it is a JSON object."""
    return F.try_variant_get(v, path(*keys), "map<string,variant>")


def elements(v: Column, *keys: str) -> Column:
    """A field as ``array<variant>``, NULL unless it is a JSON array."""
    return F.try_variant_get(v, path(*keys), "array<variant>")


def integer(v: Column, *keys: str) -> Column:
    """A field as an integer, NULL when absent or not convertible."""
    return F.try_variant_get(v, path(*keys), "int")


def canonical(json_text: Column) -> Column:
    """Re-serialise JSON text compactly; NULL stays NULL."""
    return F.to_json(F.parse_json(json_text))
