"""Column expressions shared by the operators; all are built-in JVM expressions."""

from creditpanel.functions.columns import (
    class_weight,
    draw_hash,
    half_precision,
    is_missing,
    nan_to_null,
    parse_statement_date,
    prefix_number,
)

__all__ = [
    "class_weight",
    "draw_hash",
    "half_precision",
    "is_missing",
    "nan_to_null",
    "parse_statement_date",
    "prefix_number",
]
