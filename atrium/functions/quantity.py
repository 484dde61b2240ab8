"""Parsers for the visitor figures written in attendance tables.

A figure looks like ``2,825,000``, ``1.3 million``, ``2,5 million [in 2024]``,
``1,000,000 (2023)`` or ``Invalid Data``.  The rules:

* The text is cleaned with :func:`strip_citations` (numeric ``[n]`` markers, outer space).
* The report year is the first ``(dddd)`` group; text without one gets the default year.
* A figure for another year has no count.
* The count is read from the first run of digits, commas and dots.  When the text says
  ``million`` (any case) a comma in the run is a decimal mark and the value is scaled by
  10^6; otherwise commas are thousands separators.  ``billion`` is not recognised.
* The run must form a decimal number; the value is truncated toward zero, computed exactly
  from its digits so ``4.1 million`` gives 4100000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atrium.functions.text import ascii_digits, computed_once, strip_citations

DEFAULT_YEAR = 2024
_YEAR_IN_PARENS = r"(?U)\((\d{4})\)"
_NUMBER_RUN = r"(?U)[\d,.]+"
_WHOLE_AND_FRACTION = r"^(?=.*\d)(\d*)\.?(\d*)$"


def clean_figure(c: Column | str) -> Column:
    """The figure text as both parsers read it: citations removed, outer space trimmed."""
    return strip_citations(c)


def year_of_clean(text: Column, default_year: int = DEFAULT_YEAR) -> Column:
    """Report year of a figure already passed through :func:`clean_figure`."""
    found = F.regexp_extract(text, _YEAR_IN_PARENS, 1)
    year = F.when(found != "", ascii_digits(found).try_cast("int"))
    return F.coalesce(year, F.lit(default_year))


def count_of_clean(text: Column, year_col: Column, year: int = DEFAULT_YEAR) -> Column:
    """Visitor count of a cleaned figure whose report year is ``year_col``."""
    run = ascii_digits(F.regexp_extract(text, _NUMBER_RUN, 0))
    is_million = F.lower(text).contains("million")
    number_text = F.when(is_million, F.translate(run, ",", ".")).otherwise(F.translate(run, ",", ""))
    # Cutting the text truncates exactly, however long the fraction; for millions the point moves by six digits.
    whole, fraction = (F.regexp_extract(number_text, _WHOLE_AND_FRACTION, i) for i in (1, 2))
    digits = F.when(is_million, F.concat(whole, F.rpad(fraction, 6, "0"))).otherwise(F.concat(F.lit("0"), whole))
    return F.when((year_col == year) & number_text.rlike(_WHOLE_AND_FRACTION), digits.try_cast("bigint"))


def report_year(c: Column | str, default_year: int = DEFAULT_YEAR) -> Column:
    """The year written as ``(dddd)`` in a figure, else ``default_year``; NULL text gives the default."""
    return year_of_clean(clean_figure(c), default_year)


def visitor_count(c: Column | str, year: int = DEFAULT_YEAR) -> Column:
    """Whole visitor count of a figure for ``year``; NULL if unparsable or for another year."""
    text = clean_figure(c)
    return count_of_clean(text, year_of_clean(text, year), year)


def with_parsed_figure(df, column: str = "raw", year: int = DEFAULT_YEAR):
    """``df`` with ``visitors_year`` and ``visitors_count`` parsed from ``column``.

    The figure is cleaned once in its own projection and both values are read from it.
    """
    cleaned = computed_once(df, {"_fig": clean_figure(column)})
    with_year = computed_once(cleaned, {"visitors_year": year_of_clean(F.col("_fig"), year)})
    parsed = computed_once(with_year, {
        "visitors_count": count_of_clean(F.col("_fig"), F.col("visitors_year"), year)})
    return parsed.drop("_fig")
