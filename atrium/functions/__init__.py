"""Column-level helpers: text cleanup, figure parsing, grades."""
from atrium.functions.quantity import report_year, visitor_count
from atrium.functions.text import (
    ascii_digits,
    blank_to_null,
    normalize_header,
    normalize_key,
    split_compound,
    strip_citations,
    unicode_trim,
    whole_number,
)

__all__ = [
    "ascii_digits",
    "blank_to_null",
    "normalize_header",
    "normalize_key",
    "report_year",
    "split_compound",
    "strip_citations",
    "unicode_trim",
    "visitor_count",
    "whole_number",
]
