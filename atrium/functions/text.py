"""Column expressions for cleaning free text.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
Java regular expressions run with ``(?U)`` so that ``\\s`` and ``\\d`` follow Unicode:
white space includes tabs, newlines and the no-break space, and digits include every
Unicode decimal digit (Arabic-Indic, Devanagari, full-width, ...).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_CITATION = r"(?U)\[\d+\]"


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (general category Nd) beside its ASCII value.

    Built from the Unicode database at import time rather than listed, since there are
    several hundred such characters.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _unicode_digit_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def ascii_digits(c: Column | str) -> Column:
    """Map every Unicode decimal digit to its ASCII digit, leaving other characters alone."""
    return F.translate(_col(c), UNICODE_DIGITS, ASCII_DIGITS)


def strip_citations(c: Column | str) -> Column:
    """Drop numeric citation markers such as ``[12]`` anywhere, then trim Unicode white space.

    Markers holding letters (``[a]``, ``[in 2024]``) stay.  Markers that appear once others are gone, as in
    ``[1[2]3]``, go too, so cleaning a cleaned text changes nothing.
    """
    once = F.regexp_replace(_col(c), _CITATION, "")
    brackets = F.length(once) - F.length(F.replace(once, F.lit("[")))
    left = F.aggregate(F.sequence(F.lit(1), brackets), once, lambda text, _: F.regexp_replace(text, _CITATION, ""))
    return unicode_trim(F.when(once.rlike(_CITATION), left).otherwise(once))


def normalize_key(c: Column | str) -> Column:
    """Place-key normalisation: outer Unicode white space removed, then lower-cased."""
    return F.lower(unicode_trim(c))


def normalize_header(c: Column | str) -> Column:
    """Header text to a column name: trim Unicode white space, lower-case, each space to ``_``.

    Runs of spaces are kept, so ``'Visitors  in 2024'`` becomes ``'visitors__in_2024'``.
    """
    return F.replace(F.lower(unicode_trim(c)), F.lit(" "), F.lit("_"))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; any other text is returned unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def split_compound(c: Column | str) -> Column:
    """Comma-separated parts of a place name, each trimmed, empty parts dropped."""
    parts = F.transform(F.split(_col(c), ","), lambda p: unicode_trim(p))
    return F.filter(parts, lambda p: p != "")


def whole_number(c: Column | str, target: str = "bigint") -> Column:
    """Text read as a decimal number whose fraction is zero (``'2000000.0'`` gives 2000000).

    Outer white space is ignored; anything else (``'n/a'``, ``'NaN'``, ``'1.5'``, empty, NULL)
    gives NULL.
    """
    text = unicode_trim(c)
    dec = text.try_cast("decimal(38,18)")  # rounds a longer fraction, so its digits are tested as text
    return F.when((dec == F.floor(dec)) & ~text.rlike(r"\.\d*[1-9]\d*$"), dec.try_cast(target))


def computed_once(df, columns: dict[str, Column]):
    """``df`` with ``columns`` added by a one-row generator (``inline`` of a one-element array).

    Filters on derived columns are normally pushed below the projection that computes them,
    with the expression substituted in, so an expensive parse runs once in the filter and
    again in the projection.  Predicates on a generator's output stay above it, so these
    columns are evaluated exactly once per row.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
