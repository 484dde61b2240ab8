"""Figure parsing, citation stripping and header normalisation on hand-made rows."""

from __future__ import annotations

import pytest
from atrium.functions.quantity import report_year, visitor_count
from atrium.functions.text import normalize_header, split_compound, strip_citations, whole_number

FIGURES = [
    ("2,825,000", 2825000, 2024),
    ("1.3 million", 1300000, 2024),
    ("2,5 million [in 2024]", 2500000, 2024),
    ("1,000,000 (2024)", 1000000, 2024),
    ("2,000,000 (2023)", None, 2023),
    ("1,500,000 (2025)", None, 2025),
    ("Invalid Data", None, 2024),
    ("4.1 million", 4100000, 2024),
    ("1999999.9999999999999999999", 1999999, 2024),
    ("1.99999999999999999999999999 million", 1999999, 2024),
    (".5 million", 500000, 2024),
    (".", None, 2024),
    ("99999999999999999999", None, 2024),
    ("1,200 million", 1200000, 2024),
    ("3,000,000[12]", 3000000, 2024),
    ("[1]2,000,000", 2000000, 2024),
    ("(2024) 3,000,000", 2024, 2024),
    ("2 500 000", 2, 2024),
    ("1.5 billion", 1, 2024),
    ("approx. 2,000,000", None, 2024),
    ("1.234.567", None, 2024),
    ("2,000,000 (FY 2023)", 2000000, 2024),
    ("2,000,000 (2023-24)", 2000000, 2024),
    ("\t1,600,000 ", 1600000, 2024),
    ("١٬٥٠٠٬٠٠٠ (٢٠٢٤)", 1, 2024),
    ("١,٥٠٠,٠٠٠", 1500000, 2024),
    ("1,500,000 visitors (2024)", 1500000, 2024),
    ("0.00 billion", 0, 2024),
    ("", None, 2024),
    (None, None, 2024),
    ("n/a", None, 2024),
    ("—", None, 2024),
]


def test_visitor_figures(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FIGURES], "raw string")
    got = {r["raw"]: (r["c"], r["y"]) for r in
           df.select("raw", visitor_count("raw").alias("c"), report_year("raw").alias("y")).collect()}
    for text, count, year in FIGURES:
        assert got[text] == (count, year), text


def test_other_report_year(spark):
    df = spark.createDataFrame([("2,000,000 (2023)",), ("1,000,000",), ("5,000,000 (2024)",)], "raw string")
    rows = df.select(visitor_count("raw", 2023).alias("c"), report_year("raw", 2023).alias("y")).collect()
    assert [(r["c"], r["y"]) for r in rows] == [(2000000, 2023), (1000000, 2023), (None, 2024)]


@pytest.mark.parametrize("raw,cleaned", [
    ("Paris[1]", "Paris"), ("  Orlavik[3] ", "Orlavik"), ("Rome [a]", "Rome [a]"),
    ("X[in 2024]", "X[in 2024]"), ("\tOld Quarter, Orlavik ", "Old Quarter, Orlavik"),
    ("A[٣]B", "AB"), ("", ""), ("Paris[1[2]3]", "Paris"), ("[[[1]2]3] Rome [4", "Rome [4"), ("A[1[[2]]]", "A[1[]]"),
])
def test_strip_citations(spark, raw, cleaned):
    row = spark.createDataFrame([(raw,)], "c string").select(strip_citations("c").alias("x")).first()
    assert row["x"] == cleaned
    again = spark.createDataFrame([(cleaned,)], "c string").select(strip_citations("c").alias("x")).first()
    assert again["x"] == cleaned


@pytest.mark.parametrize("header,name", [
    ("Museum Name", "museum_name"), ("  City  ", "city"), ("COUNTRY", "country"),
    ("visitors_in_2024", "visitors_in_2024"), ("Visitors  in 2024", "visitors__in_2024"),
    ("Visitors in 2024[a]", "visitors_in_2024[a]"), (" Extra Column\t", "extra_column"),
])
def test_normalize_header(spark, header, name):
    row = spark.createDataFrame([(header,)], "h string").select(normalize_header("h").alias("n")).first()
    assert row["n"] == name


def test_split_compound(spark):
    df = spark.createDataFrame([("South Kensington, London",), ("A,, B ,",), ("",), ("Lyon",)], "c string")
    got = [r["p"] for r in df.select(split_compound("c").alias("p")).collect()]
    assert got == [["South Kensington", "London"], ["A", "B"], [], ["Lyon"]]


def test_whole_number(spark):
    df = spark.createDataFrame([("2000000.0",), (" 123 ",), ("1.5",), ("n/a",), ("NaN",), ("",), (None,)], "s string")
    got = [r["v"] for r in df.select(whole_number("s").alias("v")).collect()]
    assert got == [2000000, 123, None, None, None, None, None]


def test_layout_binds_roles(spark):
    from atrium.operators.headers import with_layout

    rows = [(["Museum Name", "  City  ", "COUNTRY", "visitors_in_2024", "Extra Column"],),
            (["Name", "Capacity", "Country", "Visitors per year"],),
            (["Name", "Location", "Country", "Annual visitors (2024)"],),
            (["Rank", "Museum", "Change"],)]
    df = spark.createDataFrame(rows, "header array<string>")
    got = [tuple(r) for r in with_layout(df).select("measure_position", "name_position", "city_position",
                                                    "country_position").collect()]
    assert got == [(3, 0, 1, 2), (3, 0, 1, 2), (3, 0, None, 2), (None, None, None, None)]


def test_whole_number_rejects_tiny_fractions(spark):
    df = spark.createDataFrame([("2000000.0000001",), ("7.000",), ("1.0000000000000000001",),
                                ("2e6",), ("-3.", )], "s string")
    assert [r["v"] for r in df.select(whole_number("s").alias("v")).collect()] == [None, 7, None, 2000000, -3]
