"""Helpers for safely embedding identifiers and literals in Spark SQL strings."""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterable, Mapping
from typing import Any

_SAFE_LITERAL_PATTERN = re.compile(r"[\w ,./:()\[\]+-]*", re.ASCII)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | None) -> str:
    """Format a value as a SQL literal, hex-encoding unsafe strings to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    return str(value)


def literals(values: Iterable[str | float | int | None]) -> str:
    return ", ".join(map(literal, values))


def constant_array(values: Iterable[Any], element_type: str) -> str:
    """Build a constant lookup array that is a single query plan node regardless of its length."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def lookup_keys(tables: Iterable[Mapping[str, int]], keys: Iterable[str]) -> str:
    """Look up each string key in its corresponding table, returning an array with null for misses.

    Spark map lookups are linear scans, so each table is split into small hash buckets by CRC32.
    """
    buckets = constant_array(map(_bucket_by_checksum, tables), "array<map<string,int>>")
    lookup = "maps[int(crc32(key) % size(maps))][key]"
    return f"zip_with({buckets}, array({', '.join(keys)}) :: array<string>, (maps, key) -> {lookup})"


def _bucket_by_checksum(table: Mapping[str, int]) -> list[dict[str, int]]:
    buckets: list[dict[str, int]] = [{} for _ in range(len(table) + 1)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return buckets
