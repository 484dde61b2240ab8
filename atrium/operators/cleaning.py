"""Cleaning of extracted attendance tables into museum rows with parsed counts.

Input has the shape of ``raw_rows``: one row per table row with ``page_id, table_idx,
row_idx, header, cells``.  Each table is cleaned on its own terms (its header decides the
measure column and the name/city/country positions), all within one narrow projection.

Repeated deliveries of a row are identical, so filters run first and de-duplication
runs on what is left: the shuffle only carries surviving rows.  Because copies are equal
in every column, ``distinct()`` over the output columns removes them with a hash
aggregate (``dropDuplicates`` on the key would need a sort-based ``first``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.quantity import DEFAULT_YEAR, clean_figure, report_year, with_parsed_figure
from atrium.functions.text import strip_citations
from atrium.operators.headers import ROW_KEY, TABLE_KEY, with_layout

DEFAULT_MINIMUM = 1_250_000


def measure_cells(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of tables that have a measure column, with the figure text in ``raw``.

    A row shorter than the measure position has a NULL figure.
    """
    laid = with_layout(raw, year)
    return laid.filter(F.col("measure_position").isNotNull()).withColumn(
        "raw", F.get(F.col("cells"), F.col("measure_position"))
    )


def parsed_rows(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Measure rows with ``visitors_count`` and ``visitors_year`` parsed from the figure."""
    return with_parsed_figure(measure_cells(raw, year), "raw", year)


def parse_report_year(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per distinct figure text (NULL included) with the report year read from it."""
    texts = measure_cells(raw, year).select("raw").distinct()
    return texts.select("raw", report_year("raw", year).alias("visitors_year"))


def parse_visitor_count(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per distinct figure text (NULL included) with its count and report year."""
    texts = measure_cells(raw, year).select("raw").distinct()
    return with_parsed_figure(texts, "raw", year).select("raw", "visitors_count", "visitors_year")


def drop_unparsed(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct rows whose figure parses to a count for ``year`` (other years are dropped)."""
    parsed = parsed_rows(raw, year).filter(F.col("visitors_count").isNotNull())
    return parsed.select(*ROW_KEY, "visitors_count", "visitors_year").distinct()


def filter_year(parsed: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows whose report year equals ``year``."""
    return parsed.filter(F.col("visitors_year") == year)


def filter_min_count(parsed: DataFrame, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Rows whose count is strictly above ``minimum``."""
    return parsed.filter(F.col("visitors_count") > minimum)


def filter_min_visitors(raw: DataFrame, year: int = DEFAULT_YEAR, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Parsed rows for ``year`` with a count strictly above ``minimum``."""
    return filter_min_count(filter_year(drop_unparsed(raw, year), year), minimum)


def clean_table(raw: DataFrame, year: int = DEFAULT_YEAR, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Clean extracted rows into museum rows for ``year`` with more than ``minimum`` visitors.

    ``name`` and ``country`` are the cells at their bound positions, unchanged; ``city`` has
    its citation markers stripped.  An unbound role or a short row gives NULL.
    """
    parsed = parsed_rows(raw, year)
    kept = parsed.filter(
        F.col("visitors_count").isNotNull()
        & (F.col("visitors_year") == year)
        & (F.col("visitors_count") > minimum)
    )
    out = kept.select(
        *ROW_KEY,
        F.get(F.col("cells"), F.col("name_position")).alias("name"),
        strip_citations(F.get(F.col("cells"), F.col("city_position"))).alias("city"),
        F.get(F.col("cells"), F.col("country_position")).alias("country"),
        "visitors_count",
        "visitors_year",
    )
    return out.distinct()


def cleaning_funnel(raw: DataFrame, year: int = DEFAULT_YEAR, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """Per table with a measure column: distinct rows in, unparsed, after the year filter, after the minimum.

    Rows are de-duplicated by their full key, then counted per table with partial sums, so a
    table that holds much of the input is spread over many tasks.
    """
    parsed = parsed_rows(raw, year).select(*ROW_KEY, "visitors_count", "visitors_year")
    per_row = parsed.groupBy(*ROW_KEY).agg(
        F.any_value("visitors_count").alias("visitors_count"),
        F.any_value("visitors_year").alias("visitors_year"),
    )
    parsed_ok = F.col("visitors_count").isNotNull() & (F.col("visitors_year") == year)
    return per_row.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~parsed_ok).alias("rows_unparsed"),
        F.count_if(parsed_ok).alias("rows_after_year"),
        F.count_if(parsed_ok & (F.col("visitors_count") > minimum)).alias("rows_after_minimum"),
    )


def unparsed_text_census(raw: DataFrame, year: int = DEFAULT_YEAR, top: int = 20) -> DataFrame:
    """The ``top`` figure texts (NULL included) that fail to parse for ``year``, by row count.

    Texts naming another year are excluded.  Ties at the cut go to the text that sorts
    first in binary order, NULL first.
    """
    parsed = parsed_rows(raw, year)
    failing = parsed.filter(F.col("visitors_count").isNull() & (F.col("visitors_year") == year))
    rows = failing.select(*ROW_KEY, "raw").distinct()
    counts = rows.groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.orderBy(F.col("n_rows").desc(), F.col("raw").asc_nulls_first()).limit(top)


def header_variant_census(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per distinct header array: tables and distinct rows using it, and how it binds."""
    per_table = raw.select(*ROW_KEY, "header").groupBy(*TABLE_KEY).agg(
        F.any_value("header").alias("header"),
        F.count_distinct("row_idx").alias("n_rows"),
    )
    laid = with_layout(per_table, year)
    return laid.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.sum("n_rows").alias("n_rows"),
        F.any_value("measure_column").alias("measure_column"),
        F.any_value("measure_position").alias("measure_position"),
        F.any_value("name_position").alias("name_position"),
        F.any_value("city_position").alias("city_position"),
        F.any_value("country_position").alias("country_position"),
    ).select("header", "n_tables", "n_rows", "measure_column", "name_position", "city_position",
             "country_position")


def strip_city_citations(raw: DataFrame) -> DataFrame:
    """One row per distinct non-NULL city cell text with its cleaned form."""
    laid = with_layout(raw)
    cities = laid.select(F.get(F.col("cells"), F.col("city_position")).alias("raw")).filter(
        F.col("raw").isNotNull()).distinct()
    return cities.select("raw", strip_citations("raw").alias("cleaned"))


__all__ = [
    "clean_figure",
    "report_year",
    "clean_table",
    "cleaning_funnel",
    "drop_unparsed",
    "filter_min_count",
    "filter_min_visitors",
    "filter_year",
    "header_variant_census",
    "measure_cells",
    "parse_report_year",
    "parse_visitor_count",
    "parsed_rows",
    "strip_city_citations",
    "unparsed_text_census",
]
