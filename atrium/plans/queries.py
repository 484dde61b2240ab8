"""Named queries over a folder of landed and warehouse tables.

Every function takes a session and the folder holding the Parquet tables
(``raw_rows.parquet``, ``api_responses.parquet``, ...) and returns a DataFrame.  Queries
that must write (the warehouse load, the CSV sink, the saved model) write below a fresh
folder inside the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from atrium.functions.text import normalize_key
from atrium.operators import (cleaning, directory, enrichment, forecast, headers, lookups, metro, regression, reporting,
                              selection, upkeep)
from atrium.operators import warehouse as wh_ops
from atrium.operators.history import AttendanceHistory
from atrium.operators.warehouse import Warehouse
from atrium.plans import jobs
from atrium.session import materialize, new_work_dir, spread
from atrium.sources.tables import read_table

log = logging.getLogger(__name__)

OTHER_YEAR = 2023


# ---------------------------------------------------------------- extracted rows and cleaning

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "raw_rows"), headers.TABLE_KEY)


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_table(_raw(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every header cell of every extracted table with its normalised column name."""
    return headers.normalize_headers(_raw(spark, root))


def resolve_measure_column(spark: SparkSession, root: str) -> DataFrame:
    """Per extracted table, the column holding the 2024 visitor figures."""
    return headers.resolve_measure_column(_raw(spark, root))


def select_canonical_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per extracted table, the header positions bound to name, city and country."""
    return headers.select_canonical_columns(_raw(spark, root))


def strip_citations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city cell texts with numeric citation markers removed and trimmed."""
    return cleaning.strip_city_citations(_raw(spark, root))


def parse_report_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitor figure texts with the report year read from them."""
    return cleaning.parse_report_year(_raw(spark, root))


def parse_visitor_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitor figure texts with their whole count and report year."""
    return cleaning.parse_visitor_count(_raw(spark, root))


def drop_unparsed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct extracted rows whose figure parses to a 2024 count."""
    return cleaning.drop_unparsed(_raw(spark, root))


def filter_report_year(spark: SparkSession, root: str) -> DataFrame:
    """The parse and year filter run for report year 2023 instead of the default."""
    return cleaning.filter_year(cleaning.drop_unparsed(_raw(spark, root), OTHER_YEAR), OTHER_YEAR)


def filter_min_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Parsed 2024 rows with strictly more than 1,250,000 visitors."""
    return cleaning.filter_min_visitors(_raw(spark, root))


def clean_attendance_table(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted table cleaned into museum rows for 2024 above 1,250,000 visitors."""
    return _cleaned(spark, root)


def attendance_master_list_job(spark: SparkSession, root: str) -> DataFrame:
    """One list of the museums on all pages, each with its newest 2024 count."""
    return directory.master_list(_raw(spark, root))


def attendance_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Each museum's 2024 count on web pages, in landed batches and in the warehouse."""
    valid, _ = wh_ops.validate(wh_ops.read_enriched_batches(_landed(spark, root)))
    return directory.reconcile_counts(_raw(spark, root), valid, _cities(spark, root), _museums(spark, root))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per extracted table, the rows kept at each cleaning stage."""
    return cleaning.cleaning_funnel(_raw(spark, root))


def header_variant_census(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts, how many tables and rows use them, and how they bind."""
    return cleaning.header_variant_census(_raw(spark, root))


def unparsed_text_census(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent 2024 visitor texts that fail to parse."""
    return cleaning.unparsed_text_census(_raw(spark, root))


# ---------------------------------------------------------------- enrichment

def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_rules")


def _gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer")


def _aliased(spark: SparkSession, root: str) -> DataFrame:
    keys = enrichment.distinct_place_keys(_cleaned(spark, root))
    return enrichment.rewrite_place_alias(keys, _rules(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.enrich_population(_cleaned(spark, root), _rules(spark, root), _gazetteer(spark, root))


def distinct_place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exact (city, country) pairs of the cleaned rows, with their row counts."""
    return enrichment.distinct_place_keys(_cleaned(spark, root))


def rewrite_place_alias(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct place key with the alias rule applied and its lookup key."""
    return _aliased(spark, root)


def split_compound_city(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup city split into its comma-separated parts."""
    return enrichment.split_compound_city(_aliased(spark, root))


def gazetteer_best_match(spark: SparkSession, root: str) -> DataFrame:
    """One population per normalised gazetteer name and country."""
    return enrichment.gazetteer_best_match(_gazetteer(spark, root))


def lookup_population(spark: SparkSession, root: str) -> DataFrame:
    """Population and status of each distinct city part and lookup country."""
    parts = enrichment.split_compound_city(_aliased(spark, root))
    return enrichment.lookup_population(parts, enrichment.gazetteer_best_match(_gazetteer(spark, root)))


def resolve_compound_city(spark: SparkSession, root: str) -> DataFrame:
    """One population and status per place key; compound cities take their largest part."""
    return enrichment.resolve_compound_city(_aliased(spark, root),
                                            enrichment.gazetteer_best_match(_gazetteer(spark, root)))


def enrich_population(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned museum row with its city's population and lookup status."""
    return _enriched(spark, root)


def nullify_lookup_failures(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table in its stored form: failures become a missing population."""
    return enrichment.nullify_failures(_enriched(spark, root)).select(*jobs.ENRICHED_COLUMNS)


def enrich_extracted_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every extracted table with the population of its city, if it names one."""
    return enrichment.enrich_extracted_tables(_raw(spark, root), _rules(spark, root), _gazetteer(spark, root))


def wanted_populations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every wanted place with a population from earlier service answers or the gazetteer; the calls still to make are written."""
    answers = lookups.replay_lookup_attempts(read_table(spark, root, "lookup_attempts"))
    resolved, to_ask = enrichment.wanted_populations(read_table(spark, root, "lookup_keys"), answers, _rules(spark, root),
                                                     _gazetteer(spark, root))
    to_ask.write.mode("errorifexists").parquet(os.path.join(new_work_dir(spark, "wanted"), "calls_to_make"))
    return resolved


def lookup_failures_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows per country split by lookup status."""
    return enrichment.lookup_failures_by_country(_enriched(spark, root))


def enrichment_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many enriched rows got a population and how many did not."""
    return enrichment.enrichment_summary(_enriched(spark, root))


def missing_population_keys(spark: SparkSession, root: str) -> DataFrame:
    """Place keys still lacking a population after enrichment."""
    return enrichment.missing_population_keys(_enriched(spark, root))


def place_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Place keys written in several spellings differing only by case or outer space."""
    return enrichment.place_key_conflicts(enrichment.distinct_place_keys(_cleaned(spark, root)))


def replay_lookup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup query's result rebuilt from the logged service attempts."""
    return lookups.replay_lookup_attempts(read_table(spark, root, "lookup_attempts"))


def approx_distinct_place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct normalised places named in all extracted rows."""
    return reporting.approx_distinct_place_keys(_raw(spark, root))


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten cleaned city texts carrying the most museum rows."""
    return reporting.top_cities(_cleaned(spark, root))


# ---------------------------------------------------------------- API responses and HTML

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "api_responses"), ["page_id"])


def extract_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed API responses to the enriched museum table, with its CSV folder written."""
    out = new_work_dir(spark, "extract-enrich")
    result = jobs.extract_enrich_job(_responses(spark, root), _gazetteer(spark, root), _rules(spark, root), out)
    return result.enriched


# ---------------------------------------------------------------- warehouse

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enriched_batches")


def _seeded_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, label))
    wh.init({"cities": read_table(spark, root, "city_dim"), "museums": read_table(spark, root, "museum_fact")})
    return wh


def read_enriched_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed enriched CSV rows in typed columns."""
    return wh_ops.read_enriched_batches(_landed(spark, root))


def validate_enriched_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows lacking a required value, with the first missing field; written as a quarantine."""
    _, rejected = wh_ops.validate(wh_ops.read_enriched_batches(_landed(spark, root)))
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def batch_duplicate_museums(spark: SparkSession, root: str) -> DataFrame:
    """Museums appearing more than once within one landed batch."""
    valid, _ = wh_ops.validate(wh_ops.read_enriched_batches(_landed(spark, root)))
    return wh_ops.batch_duplicate_museums(valid)


def warehouse_tables_init(spark: SparkSession, root: str) -> DataFrame:
    """Create the city and museum tables when absent and list their declared columns."""
    wh = _seeded_warehouse(spark, root, "warehouse-init")
    wh.init()
    return wh.schema_listing()


def load_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Unseen cities of the valid landed rows, appended to the city dimension."""
    wh = _seeded_warehouse(spark, root, "warehouse-cities")
    _, valid, _ = wh.prepare(_landed(spark, root), "load")
    return wh.load_cities(valid, "load")


def load_museum_facts(spark: SparkSession, root: str) -> DataFrame:
    """Unseen museum-year facts of the valid landed rows, appended to the fact table."""
    wh = _seeded_warehouse(spark, root, "warehouse-facts")
    return wh.load(_landed(spark, root), "load").new_facts


def warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate, append unseen cities then unseen facts, and report; returns the added facts."""
    out = new_work_dir(spark, "warehouse-load")
    seeds = {"cities": read_table(spark, root, "city_dim"), "museums": read_table(spark, root, "museum_fact")}
    result = jobs.warehouse_load_job(spark, _landed(spark, root), out, seeds)
    return result.new_facts


def load_written_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Museums added by loading the CSV folder that the extraction wrote, as a stage of its own."""
    out = new_work_dir(spark, "load-csv")
    extract = jobs.extract_enrich_job(_responses(spark, root), _gazetteer(spark, root), _rules(spark, root),
                                      os.path.join(out, "extract"))
    seeds = {"cities": _cities(spark, root), "museums": _museums(spark, root)}
    return jobs.load_written_csv_job(spark, extract.csv_path, os.path.join(out, "warehouse"), seeds).new_facts


def warehouse_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts that stay once repeated cities and facts are merged and orphans set aside."""
    return upkeep.repair(_seeded_warehouse(spark, root, "warehouse-repair"))


def city_population_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored cities without a population, with what the gazetteer has for them; the city table is written anew."""
    wh = _seeded_warehouse(spark, root, "warehouse-populations")
    return upkeep.fill_in_populations(wh, _rules(spark, root), _gazetteer(spark, root))


def attendance_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of each museum's yearly count with the time it was valid.

    Batches of even number come first, so the others correct versions that are already written.
    """
    _, valid, _ = Warehouse(spark, new_work_dir(spark, "history-input")).prepare(_landed(spark, root), "history")
    kept = AttendanceHistory(spark, new_work_dir(spark, "history"))
    kept.update(valid.filter("batch_id % 2 = 0"))
    kept.update(valid.filter("batch_id % 2 != 0"))
    return kept.versions()


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """What one load read, rejected and added."""
    wh = _seeded_warehouse(spark, root, "warehouse-report")
    return wh.load(_landed(spark, root), "load").report(spark)


def warehouse_rerun_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """The same load run twice: the second run adds nothing."""
    wh = _seeded_warehouse(spark, root, "warehouse-rerun")
    rows = []
    for run in (1, 2):
        res = wh.load(_landed(spark, root), f"run-{run}")
        rows.append((run, res.cities_added, res.museums_added, wh.table("cities").count(),
                     wh.table("museums").count()))
    return spark.createDataFrame(rows, "run int, cities_added bigint, museums_added bigint, "
                                       "cities_total bigint, museums_total bigint")


def ignored_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose count differs from the count the warehouse keeps."""
    wh = _seeded_warehouse(spark, root, "warehouse-ignored")
    museums_before = read_table(spark, root, "museum_fact")
    _, valid, _ = wh.prepare(_landed(spark, root), "load")
    wh.load_cities(valid, "load")
    return wh_ops.ignored_count_changes(valid, wh.table("cities"), museums_before)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the key, uniqueness, not-null and reference rules of the warehouse."""
    return wh_ops.constraint_audit(spark, read_table(spark, root, "city_dim"), read_table(spark, root, "museum_fact"))


# ---------------------------------------------------------------- stored facts and the model

def _cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_dim")


def _museums(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "museum_fact")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return regression.model_features(_museums(spark, root), _cities(spark, root))


def _model(spark: SparkSession, root: str):
    return regression.read_model(regression.fit_ols(_features(spark, root)))


def _predicted(spark: SparkSession, root: str) -> DataFrame:
    features = _features(spark, root)
    return regression.predict(features, regression.read_model(regression.fit_ols(features)))


def museum_city_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each stored museum with its visitor count, city name and population."""
    return wh_ops.museum_city_listing(_museums(spark, root), _cities(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first ten listing rows in a fixed order."""
    return reporting.preview_rows(wh_ops.museum_city_listing(_museums(spark, root), _cities(spark, root)))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Each stored museum-year count paired with its city's population."""
    return _features(spark, root)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 split of the feature rows by fact id."""
    return regression.train_test_split(materialize(_features(spark, root)))


def fit_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of visitors on population over all feature rows."""
    return regression.fit_ols(_features(spark, root))


def holdout_score(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training rows and R squared with its grade on the held-out rows."""
    result, _, _ = regression.holdout_score(_features(spark, root))
    return result


def _features_by_country(spark: SparkSession, root: str) -> DataFrame:
    m = _museums(spark, root).select("id", "city_id", "visitors_count").filter(F.col("visitors_count").isNotNull())
    c = _cities(spark, root).select(F.col("id").alias("city_id"), "population", "country").filter(
        F.col("population").isNotNull())
    return m.join(c, "city_id")


def fit_ols_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per-country fits with in-sample R squared."""
    return regression.fit_ols_by(_features_by_country(spark, root), ["country"])


def leave_country_out_score(spark: SparkSession, root: str) -> DataFrame:
    """How well the model of all other countries predicts each country's visitors."""
    return regression.leave_group_out_score(_features_by_country(spark, root), "country")


def fit_ols_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per-year fits with in-sample R squared."""
    m = _museums(spark, root).select("id", "city_id", "visitors_count", "visitors_year").filter(
        F.col("visitors_count").isNotNull())
    c = _cities(spark, root).select(F.col("id").alias("city_id"), "population").filter(
        F.col("population").isNotNull())
    return regression.fit_ols_by(m.join(c, "city_id"), ["visitors_year"])


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model saved as a one-row table and read back; a failed save still returns it."""
    model = regression.read_model(regression.fit_ols(_features(spark, root)))
    return regression.store_model(spark, model, os.path.join(new_work_dir(spark, "model-store"), "model"))


def predict_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Predicted visitors of each feature row, never below zero."""
    return _predicted(spark, root)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R squared, mean absolute and squared errors of the clipped predictions."""
    return regression.regression_metrics(_predicted(spark, root))


def residuals(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's prediction and residual."""
    return regression.residuals(_predicted(spark, root))


def fit_series(spark: SparkSession, root: str) -> DataFrame:
    """Actual and fitted values ordered by population with padded axis ranges."""
    return regression.fit_series(_predicted(spark, root))


def residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty museums the model explains worst."""
    return reporting.residual_outliers(_predicted(spark, root), _museums(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Counts, mean, deviation, quartiles and range of the model feature columns."""
    return regression.profile_stats(materialize(_features(spark, root)), ["population", "visitors_count"])


def train_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Features, split, fit, holdout score and grade; the model and split are saved."""
    out = new_work_dir(spark, "train")
    return jobs.train_model_job(_museums(spark, root), _cities(spark, root), out).result


def evaluate_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a model, then load it and score it on all feature rows."""
    out = new_work_dir(spark, "evaluate")
    train = jobs.train_model_job(_museums(spark, root), _cities(spark, root), os.path.join(out, "train"))
    if train.model is None:
        return spark.createDataFrame([], "slope double, intercept double, n_rows bigint, r2 double, "
                                         "mae double, mse double, rmse double")
    return jobs.evaluate_model_job(_museums(spark, root), _cities(spark, root), train.model_path,
                                   os.path.join(out, "evaluate"))


def end_to_end_job(spark: SparkSession, root: str) -> DataFrame:
    """Extraction and enrichment, the warehouse load and training, in order."""
    out = new_work_dir(spark, "end-to-end")
    return jobs.end_to_end_job(spark, _responses(spark, root), _gazetteer(spark, root), _rules(spark, root),
                               _cities(spark, root), _museums(spark, root), out)


def attendance_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each museum's visitors for 2024 and 2025 from the years before; the model is saved."""
    return forecast.forecast_attendance(_museums(spark, root), os.path.join(new_work_dir(spark, "forecast"), "model"))


def model_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated errors of several visitor models; the best one is fitted on all rows and saved."""
    path = os.path.join(new_work_dir(spark, "model-selection"), "model")
    return selection.select_model(selection.selection_features(_museums(spark, root), _cities(spark, root)), path)


def visitor_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors a museum would draw in each known place, and how uncertain that is."""
    places = enrichment.gazetteer_best_match(_gazetteer(spark, root)).filter("population is not null").drop("records")
    keyed = _cities(spark, root).select(F.col("id").alias("city_id"), normalize_key("name").alias("name_key"),
                                        normalize_key("country").alias("country_key"))
    stored = _museums(spark, root).join(keyed, "city_id").groupBy("name_key", "country_key").agg(
        F.count_distinct("name").alias("n_museums"))
    known = places.join(stored, ["name_key", "country_key"], "left").select(
        "name_key", "country_key", "population", F.coalesce("n_museums", F.lit(0)).alias("n_museums"))
    return regression.visitor_estimates(_features(spark, root), known)


def metro_area_population(spark: SparkSession, root: str) -> DataFrame:
    """The population of every stored city together with the places around it."""
    return metro.metro_area_population(_cities(spark, root), _gazetteer(spark, root))


def metro_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether metropolitan population predicts visitors better than that of the city proper."""
    areas = materialize(metro_area_population(spark, root))
    return metro.compare_predictors(_museums(spark, root), _cities(spark, root), areas)


# ---------------------------------------------------------------- attendance reports

def city_visitor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored museum visitors per city and year."""
    return reporting.city_visitor_totals(_museums(spark, root), _cities(spark, root))


def country_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored museum attendance per country and year."""
    return reporting.country_attendance_summary(_museums(spark, root), _cities(spark, root))


def top_museums_by_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The ten most visited stored museums of each year."""
    return reporting.top_museums_by_visitors(_museums(spark, root), _cities(spark, root))


def museum_city_year_history(spark: SparkSession, root: str) -> DataFrame:
    """Each museum's counts of 2022 to 2024 side by side, with its city."""
    return reporting.museum_city_year_history(_museums(spark, root), _cities(spark, root))


def museum_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Each stored museum's count against its previous year's count."""
    return reporting.museum_year_change(_museums(spark, root))


def approx_visitor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated visitor-count quantiles of all stored facts."""
    return reporting.approx_visitor_quantiles(_museums(spark, root))


# ---------------------------------------------------------------- monitoring reports

def lookup_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replayed lookup results per status: how many queries, how many tries they took."""
    return reporting.lookup_outcome_summary(lookups.replay_lookup_attempts(read_table(spark, root, "lookup_attempts")))


def ambiguous_gazetteer_places(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer places held by several records, with how far their populations differ."""
    return reporting.ambiguous_gazetteer_places(_gazetteer(spark, root))


def museum_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of one city and year whose names differ only by case or outer white space."""
    return reporting.museum_name_conflicts(_museums(spark, root))
