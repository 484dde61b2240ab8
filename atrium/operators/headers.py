"""Header handling for extracted tables: column names, the measure column and role binding.

Every extracted row carries its table's header array, so a table's layout is a pure
function of that array.  The layout is therefore computed per row with array
higher-order functions: no shuffle and no join back to a per-table result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.quantity import DEFAULT_YEAR
from atrium.functions.text import computed_once, normalize_header

TABLE_KEY = ["page_id", "table_idx"]
ROW_KEY = ["page_id", "table_idx", "row_idx"]
ROLE_TARGETS = ("name", "city", "country")


def header_names(header: Column | str = "header") -> Column:
    """Normalised column names of a header array."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(h, lambda x: normalize_header(x))


def _zero_based(pos_1: Column) -> Column:
    return F.when(pos_1 > 0, (pos_1 - 1).cast("int"))


def _first_true(arr: Column) -> Column:
    return F.array_position(arr, F.lit(True))


def _names_col(header: Column | str, names: Column | None) -> Column:
    return header_names(header) if names is None else names


def measure_position(header: Column | str = "header", year: int = DEFAULT_YEAR,
                     names: Column | None = None) -> Column:
    """0-based position of the visitor-figure column for ``year``, or NULL.

    Exactly ``visitors_in_<year>``, else exactly ``visitors``, else the leftmost name holding
    ``visitors`` together with ``<year>`` or ``year``.  ``names`` may pass header names
    already normalised.
    """
    names = _names_col(header, names)
    exact_year = F.array_position(names, f"visitors_in_{year}")
    exact_plain = F.array_position(names, "visitors")
    fuzzy = _first_true(F.transform(
        names,
        lambda n: n.contains("visitors") & (n.contains(str(year)) | n.contains("year")),
    ))
    pos = F.when(exact_year > 0, exact_year).when(exact_plain > 0, exact_plain).otherwise(fuzzy)
    return _zero_based(pos)


def role_position(target: str, header: Column | str = "header", names: Column | None = None) -> Column:
    """0-based position bound to a role: exact name, else first name containing it, else NULL."""
    names = _names_col(header, names)
    exact = F.array_position(names, target)
    contains = _first_true(F.transform(names, lambda n: n.contains(target)))
    return _zero_based(F.when(exact > 0, exact).otherwise(contains))


def with_layout(df: DataFrame, year: int = DEFAULT_YEAR, header: str = "header") -> DataFrame:
    """Add measure_position, measure_column and the name/city/country positions to each row.

    The header names are normalised once per row in their own projection; the positions
    then only compare strings.
    """
    named = computed_once(df, {"_names": header_names(header)})
    names = F.col("_names")
    mp = measure_position(header, year, names)
    laid = named.select(
        "*",
        mp.alias("measure_position"),
        *[role_position(t, header, names).alias(f"{t}_position") for t in ROLE_TARGETS],
    )
    return laid.withColumn("measure_column", F.get(F.col("_names"), F.col("measure_position"))).drop("_names")


def distinct_tables(raw: DataFrame) -> DataFrame:
    """One row per extracted table with its header (the header is the same on all its rows)."""
    return raw.select(*TABLE_KEY, "header").distinct()


def normalize_headers(raw: DataFrame) -> DataFrame:
    """One row per header cell of each table: position, original text and column name."""
    tables = distinct_tables(raw)
    return tables.select(*TABLE_KEY, F.posexplode("header").alias("position", "header")).select(
        *TABLE_KEY,
        F.col("position").cast("int").alias("position"),
        "header",
        normalize_header("header").alias("column_name"),
    )


def resolve_measure_column(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per table, the position and normalised name of the visitor-figure column."""
    tables = distinct_tables(raw)
    mp = measure_position("header", year)
    return tables.select(
        *TABLE_KEY,
        mp.alias("measure_position"),
        F.get(header_names("header"), mp).alias("measure_column"),
    )


def select_canonical_columns(raw: DataFrame) -> DataFrame:
    """Per table, the header positions bound to the name, city and country roles."""
    tables = distinct_tables(raw)
    return tables.select(*TABLE_KEY, *[role_position(t).alias(f"{t}_position") for t in ROLE_TARGETS])
