"""SQL expressions for parsing raw string cells and detecting missing or malformed values."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from roadrisk.functions.sql import literal, literals

# Only these tokens count as missing. Others, such as "null" or "NA", are regular values.
MISSING_TOKENS = ("", "nan", "NaN", "NULL")

# Validate before casting, as Spark also accepts "1d", "Infinity", "2021-1" and time zone suffixes.
_ISO_DATE_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
)
_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DIGITS_PATTERN = r"^\d{0,300}\z"

# Supported Spark datetime pattern fields, mapped to the regex that each one must match.
_DATE_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "hh": "0[1-9]|1[0-2]",
    "mm": r"\d\d",
    "ss": r"[0-5]\d",
    "a": "AM|PM",
}
_DATE_FIELD_PATTERN = re.compile(f"({'|'.join(_DATE_FIELDS)})")


def is_present(cell: str) -> str:
    return f"({cell} IS NOT NULL AND {cell} NOT IN ({literals(MISSING_TOKENS)}))"


def null_if_missing(cell: str) -> str:
    return f"IF({cell} IN ({literals(MISSING_TOKENS)}), NULL, {cell})"


def parse_date(cell: str, formats: Sequence[str] = ()) -> str:
    """Parse a cell as ``TIMESTAMP_NTZ``, returning null if it is missing or malformed.

    ISO dates are always accepted, as are exact matches for any of the additional ``formats``, such
    as ``MM/dd/yyyy hh:mm:ss a``. Parsing is independent of the session time zone and locale.
    """
    iso = f"try_cast(IF({cell} RLIKE r'{_ISO_DATE_PATTERN}', {cell}, NULL) AS TIMESTAMP_NTZ)"
    fallbacks = [_parse_formatted_date(cell, date_format) for date_format in formats]
    return f"coalesce({', '.join([iso, *fallbacks])})" if fallbacks else iso


def _parse_formatted_date(cell: str, date_format: str) -> str:
    parts = _DATE_FIELD_PATTERN.split(date_format)
    fields = parts[1::2]
    if not {"yyyy", "MM", "dd"} <= set(fields) or ("hh" in fields) != ("a" in fields):
        raise ValueError(
            f"A date format needs yyyy, MM and dd, and a with hh: {date_format!r}"
        )
    regexes = (
        f"({_DATE_FIELDS[part]})" if part in fields else re.escape(part)
        for part in parts
    )
    pattern = literal(rf"^ *{''.join(regexes)} *\z")
    field_exprs = _extract_date_fields(cell, date_format)
    int_exprs = {name: f"int({expr})" for name, expr in field_exprs.items()}
    if "hh" in field_exprs:
        int_exprs["HH"] = (
            f"{int_exprs['hh']} % 12 + IF({field_exprs['a']} = 'PM', 12, 0)"
        )
    ts_args = ", ".join(
        int_exprs.get(name, "0") for name in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    )
    return f"IF({cell} RLIKE {pattern}, try_make_timestamp_ntz({ts_args}), NULL)"


def _extract_date_fields(cell: str, date_format: str) -> dict[str, str]:
    """Return a substring expression for each date field, assuming the cell matches the format.

    Fields are fixed-width, so no regex extraction is needed.
    """
    field_exprs, position = {}, 1
    for part in _DATE_FIELD_PATTERN.split(date_format.lstrip(" ")):
        width = len("AM" if part == "a" else part)
        if part in _DATE_FIELDS:
            field_exprs[part] = f"substr(ltrim({cell}), {position}, {width})"
        position += width
    return field_exprs


def parse_number(cell: str) -> str:
    """Parse a cell as a finite double, returning null if it is missing or malformed."""
    number = f"try_cast(IF({cell} RLIKE r'{_NUMBER_PATTERN}', {cell}, NULL) AS DOUBLE)"
    return f"IF(abs({number}) < {literal(math.inf)}, {number}, NULL)"


def is_malformed(cell: str, parsed: str) -> str:
    """Check whether a cell has a non-missing value that failed to parse."""
    return f"({parsed} IS NULL AND {is_present(cell)})"


def any_malformed_number(cells: Sequence[str]) -> str:
    """Check whether any of the cells is a malformed number.

    Nearly all rows contain only digits, so a single regex match is the fast path. Other rows loop
    over the cells, as inlining a check per cell generates a method too large for the JVM to compile.
    """
    cell_list = ", ".join(cells)
    return (
        f"(concat_ws('', {cell_list}) NOT RLIKE r'{_DIGITS_PATTERN}' "
        f"AND exists(array({cell_list}), cell -> {is_malformed('cell', parse_number('cell'))}))"
    )


def digest(cells: Sequence[str]) -> str:
    """Compute a 64-bit hash of the cells, treating nulls and all missing-value tokens as equal."""
    normalized = f"IF(cell NOT IN ({literals(MISSING_TOKENS)}), cell, '')"
    return f"xxhash64(transform(array({', '.join(cells)}), cell -> {normalized}))"


def timestamp_literal(text: str) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. A date without a time defaults to midnight."""
    return f"TIMESTAMP_NTZ {literal(text)}"
