"""The composed jobs on hand-made pages: each stage alone gives what the stages give together."""

from __future__ import annotations

import json
import os

from atrium.plans import jobs
from atrium.operators.warehouse import Warehouse
from atrium.sources.tables import API_RESPONSES, CITIES, GAZETTEER, MUSEUMS, PLACE_RULES, nullable
from compare import diff

# Made-up museums: an odd name, padded text, a missing country, two rows of one museum, and one stored already.
ROWS = {
    2: [("Glass, \"Old\"\nHall", "Aville", "Xland", "2,000,000"), ("Boats", " Bville", "Xland", "1.5 million"), ("Nowhere", "Aville", "", "3,000,000")],
    1: [("Boats", " Bville", "Xland", "1.6 million"), ("Coins", "Aville", "Xland", "9,000,000"), ("Small", "Aville", "Xland", "10")],
}


def tables(spark):
    def page(rows):
        cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
        return f"<table><tr><th>Name<th>City<th>Country<th>Visitors in 2024</tr>{cells}</table>"

    responses = [(i, i, "t", None, 200, json.dumps({"parse": {"text": {"*": page(rows)}}})) for i, rows in ROWS.items()]
    places = [(1, "aville", 0.0, 0.0, "", "", "Xland", "PPL", "", 5000, 0, [], None)]
    return [spark.createDataFrame(rows, nullable(schema)) for rows, schema in (
        (responses, API_RESPONSES), (places, GAZETTEER), ([], PLACE_RULES),
        ([(7, "Aville", "Xland", 4000), (8, "Cville", "Xland", 9000)], CITIES),
        ([(70, "Coins", 1, 2024, 7), (71, "Coins", 5, 2023, 7), (72, "Dolls", 30, 2024, 8)], MUSEUMS))]


def test_load_from_the_written_folder(spark, workdir):
    responses, gazetteer, rules, cities, museums = tables(spark)
    extract = jobs.extract_enrich_job(responses, gazetteer, rules, os.path.join(workdir, "extract"))
    root = os.path.join(workdir, "warehouse")
    first = jobs.load_written_csv_job(spark, extract.csv_path, root, {"cities": cities, "museums": museums})
    got = {tuple(r)[1:-1]: (r.id, r.city_id) for r in first.new_facts.collect()}
    # The cell's white space is one blank, and trimmed, by the table reader; page 1 comes first.
    assert set(got) == {('Glass, "Old" Hall', 2_000_000, 2024, "Aville", "Xland"), ("Boats", 1_600_000, 2024, "Bville", "Xland")}
    assert sorted(i for i, _ in got.values()) == [73, 74] and {c for _, c in got.values()} == {7, 9}
    assert [tuple(r) for r in first.rejected.collect()] == [(2, 0, 2, "missing_country")]
    assert (first.rows_read, first.rows_rejected, first.cities_added, first.museums_added) == (5, 1, 1, 2)
    again = jobs.load_written_csv_job(spark, extract.csv_path, root, run="again")
    assert (again.cities_added, again.museums_added) == (0, 0)
    assert Warehouse(spark, root).table("museums").count() == 5


def test_end_to_end_equals_its_stages(spark, workdir):
    responses, gazetteer, rules, cities, museums = tables(spark)
    row = jobs.end_to_end_job(spark, responses, gazetteer, rules, cities, museums, os.path.join(workdir, "all")).first()
    extract = jobs.extract_enrich_job(responses, gazetteer, rules, os.path.join(workdir, "one"))
    root = os.path.join(workdir, "two")
    load = jobs.load_written_csv_job(spark, extract.csv_path, root, {"cities": cities, "museums": museums})
    stored = Warehouse(spark, root)
    train = jobs.train_model_job(stored.table("museums"), stored.table("cities"), os.path.join(workdir, "three")).result.first()
    assert diff([tuple(row)], [(extract.enriched.count(), load.rows_read, load.rows_rejected, load.cities_added, load.museums_added,
                                *(train[c] for c in ("n_train", "n_test", "slope", "intercept", "r2", "grade")))]) == []
