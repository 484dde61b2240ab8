"""Alias rules, compound cities and gazetteer lookups on a small gazetteer."""

from __future__ import annotations

from atrium.operators import enrichment

RULES = [
    (1, 10, "vatican", "vatican", "Rome", "Italy"),
    (2, 20, "london", None, "London", "United Kingdom"),
    (3, 20, "south kensington", None, "London", "United Kingdom"),
]

# Small gazetteer; duplicated names differ in case and padding on purpose.
GAZETTEER = [
    (1, "Lyon", "France", 500000),
    (2, "Rome", "Italy", 12345),
    (3, "London", "United Kingdom", 9000000),
    (4, " london ", "united kingdom", 8000000),
    (5, "Paris", "France", 2000000),
    (6, "Test City", "Test Country", 1234567),
    (7, "Nowhere", "Far Away", None),
    (8, "Nowhere", "Far Away", -1),
    (9, "Castle Hill", "Far Away", 0),
]


def _frames(spark):
    rules = spark.createDataFrame(RULES, "rule_id int, priority int, city_contains string, "
                                         "country_contains string, target_city string, target_country string")
    gaz = spark.createDataFrame(GAZETTEER, "geo_id bigint, name string, country string, population bigint")
    return rules, gaz


def test_place_lookups(spark):
    rules, gaz = _frames(spark)
    keys = spark.createDataFrame([
        ("Lyon", "France"), ("Vatican City", "Vatican City"), ("South Kensington, London", "United Kingdom"),
        ("Paris, Some Other Place", "France"), ("Obscure Town, Nonexistent Region", "Far Away"),
        ("", "Country"), (" ,  ", "Country"), ("Test City", "Test Country"), ("Failed City", "Failed Country"),
        ("Nowhere", "Far Away"), ("Castle Hill, Nowhere", "Far Away"), ("  LYON ", "france"),
    ], "city string, country string")
    got = {(r["city"], r["country"]): (r["population"], r["status"])
           for r in enrichment.resolve_keys(keys, rules, gaz).collect()}
    assert got == {
        ("Lyon", "France"): (500000, "OK"),
        ("Vatican City", "Vatican City"): (12345, "OK"),
        ("South Kensington, London", "United Kingdom"): (9000000, "OK"),
        ("Paris, Some Other Place", "France"): (2000000, "OK"),
        ("Obscure Town, Nonexistent Region", "Far Away"): (None, "NO_DATA_FOR_COMPOUND_CITY"),
        ("", "Country"): (None, "NO_DATA_FOR_COMPOUND_CITY"),
        (" ,  ", "Country"): (None, "NO_DATA_FOR_COMPOUND_CITY"),
        ("Test City", "Test Country"): (1234567, "OK"),
        ("Failed City", "Failed Country"): (None, "FETCH_ERROR"),
        ("Nowhere", "Far Away"): (None, "NO_DATA_FOR_CITY"),
        ("Castle Hill, Nowhere", "Far Away"): (None, "NO_DATA_FOR_COMPOUND_CITY"),
        ("  LYON ", "france"): (500000, "OK"),
    }


def test_enrichment_keeps_rows_and_marks_missing(spark):
    rules, gaz = _frames(spark)
    cleaned = spark.createDataFrame([
        (1, 0, 0, "A", "Lyon", "France", 2000000, 2024),
        (1, 0, 1, "B", "Lyon", "France", 3000000, 2024),
        (1, 0, 2, "C", None, "France", 3000000, 2024),
        (1, 0, 3, "D", "Atlantis", None, 3000000, 2024),
        (1, 0, 4, "E", "Failed City", "Failed Country", 3000000, 2024),
    ], "page_id bigint, table_idx int, row_idx int, name string, city string, country string, "
       "visitors_count bigint, visitors_year int")
    enriched = enrichment.enrich_population(cleaned, rules, gaz)
    rows = {r["row_idx"]: (r["population"], r["status"]) for r in enriched.collect()}
    assert rows == {0: (500000, "OK"), 1: (500000, "OK"), 2: (None, "MISSING"), 3: (None, "MISSING"),
                    4: (None, "FETCH_ERROR")}
    summary = enrichment.enrichment_summary(enriched).first().asDict()
    assert summary == {"total_rows": 5, "with_population": 2, "failure_code": 1, "no_value": 2, "missing_total": 3}
    stored = enrichment.nullify_failures(enriched)
    assert "status" not in stored.columns and stored.count() == 5


def test_hot_key_and_null_keys_keep_every_row(spark):
    rules, gaz = _frames(spark)
    # One key holds a third of the rows, another third has no city: made-up skewed input.
    rows = []
    for i in range(300):
        if i % 3 == 0:
            rows.append((1, 0, i, f"M{i}", "Lyon", "France", 2000000 + i, 2024))
        elif i % 3 == 1:
            rows.append((1, 0, i, f"M{i}", None, "France", 2000000 + i, 2024))
        else:
            rows.append((1, 0, i, f"M{i}", f"Town {i}", "Far Away", 2000000 + i, 2024))
    cleaned = spark.createDataFrame(rows, "page_id bigint, table_idx int, row_idx int, name string, city string, "
                                          "country string, visitors_count bigint, visitors_year int").repartition(7)
    enriched = enrichment.enrich_population(cleaned, rules, gaz)
    got = {r["row_idx"]: (r["population"], r["status"]) for r in enriched.collect()}
    assert len(got) == 300
    for i, (pop, status) in got.items():
        expected = {0: (500000, "OK"), 1: (None, "MISSING"), 2: (None, "FETCH_ERROR")}[i % 3]
        assert (pop, status) == expected
