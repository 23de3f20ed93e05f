"""Helpers for parsing typed values from CSV strings.

They return SQL strings rather than Columns because they are applied to dozens of columns at once.
Passing Spark one string is much faster than building the same expression through many Py4J calls.
"""

from __future__ import annotations

# Strings that represent a missing value.
_NULL_MARKERS = "('', 'NA', 'NaN', 'null')"

_INTEGER_PATTERN = r"^ *([+-]?\d+)(?:\.0*)? *\z"
_FLOAT_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"


def null_if_missing(expr: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    return f"if({expr} IN {_NULL_MARKERS}, NULL, {expr})"


def safe_cast(expr: str, data_type: str) -> str:
    """Return SQL that casts a string expression to ``data_type``, yielding null if invalid.

    A plain cast would reject ``6.0`` as an integer, yet accept ``1f`` and ``1e999`` as doubles and
    a bare year as a date.
    """
    if data_type == "string":
        return expr
    if data_type in ("int", "bigint"):
        return f"try_cast(nullif(regexp_extract({expr}, r'{_INTEGER_PATTERN}', 1), '') AS {data_type})"
    if data_type == "date":
        return (
            f"if({expr} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({expr} AS date), NULL)"
        )
    if data_type == "double":
        parsed = f"try_cast({expr} AS double)"
        is_valid = f"{expr} RLIKE r'{_FLOAT_PATTERN}' AND abs({parsed}) < double('inf')"
        return f"if({is_valid}, {parsed}, NULL)"
    return f"try_cast({expr} AS {data_type})"
