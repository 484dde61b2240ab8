"""Composed jobs: extract and enrich, warehouse load, model training and evaluation.

Each job takes DataFrames and an output folder, writes its tables there and returns a
small result.  Intermediate tables that several later steps read (parsed records,
enriched rows, model features) are written once and read back, which both avoids
recomputing expensive steps (HTML parsing above all) and cuts the lineage, so a lost
executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atrium.functions.quantity import DEFAULT_YEAR
from atrium.operators import cleaning, enrichment, extraction, regression
from atrium.operators.cleaning import DEFAULT_MINIMUM
from atrium.operators.warehouse import LOAD_ORDER, LoadResult, Warehouse
from atrium.session import materialize
from atrium.sources.csv import read_enriched_csv, write_enriched_csv

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = ["page_id", "table_idx", "row_idx", "name", "city", "country", "visitors_count",
                    "visitors_year", "population"]

# The rows' order in the written CSV folder, by which the load takes a museum's first row.
CSV_ORDER = ("page_id", "table_idx", "row_idx")

SAVED_MODEL = T.StructType([
    T.StructField("slope", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
])


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class ExtractResult:
    enriched: DataFrame        # ENRICHED_COLUMNS, failures nulled
    enriched_status: DataFrame  # with the lookup status
    funnel: DataFrame
    summary: DataFrame
    set_aside: DataFrame
    csv_path: str


def extract_enrich_job(responses: DataFrame, gazetteer: DataFrame, rules: DataFrame, out_dir: str,
                       year: int = DEFAULT_YEAR, minimum: int = DEFAULT_MINIMUM,
                       pattern: str = extraction.DEFAULT_PATTERN,
                       required: tuple[str, ...] = extraction.DEFAULT_REQUIRED) -> ExtractResult:
    """Landed API responses to the enriched museum table and its CSV folder.

    Per page the latest response with HTML is parsed, its attendance table chosen and turned
    into records, which are cleaned and enriched; each distinct place key is resolved once.
    Responses without HTML are set aside with their outcome class.  The JSON bodies are
    parsed once: one aggregation per page yields both the latest HTML and the set-aside list.
    """
    pages = _stage(extraction.latest_with_set_aside(responses), os.path.join(out_dir, "pages"))
    set_aside = _stage(pages.select("page_id", F.explode("set_aside").alias("s")).select(
        "s.response_id", "page_id", "s.outcome"), os.path.join(out_dir, "set_aside"))
    latest = pages.filter(F.col("html").isNotNull()).select("page_id", "response_id", "fetched_at", "html")
    chosen = extraction.chosen_tables(extraction.page_tables(latest), pattern)
    records = _stage(extraction.html_table_records(chosen, required), os.path.join(out_dir, "records"))
    cleaned = cleaning.clean_table(records, year, minimum)
    enriched_status = _stage(enrichment.enrich_population(cleaned, rules, gazetteer),
                             os.path.join(out_dir, "enriched"))
    enriched = enrichment.nullify_failures(enriched_status).select(*ENRICHED_COLUMNS)
    csv_path = os.path.join(out_dir, "enriched_csv")
    write_enriched_csv(enriched, csv_path, CSV_ORDER)
    funnel = cleaning.cleaning_funnel(records, year, minimum)
    summary = enrichment.enrichment_summary(enriched_status)
    totals = funnel.agg(*[F.sum(c).alias(c) for c in ("rows_in", "rows_unparsed", "rows_after_year",
                                                      "rows_after_minimum")]).first()
    s = summary.first()
    log.info("cleaning funnel: %s", totals.asDict() if totals else {})
    log.info("enrichment summary: %s", s.asDict() if s else {})
    return ExtractResult(enriched, enriched_status, funnel, summary, set_aside, csv_path)


def warehouse_load_job(spark: SparkSession, landed: DataFrame, warehouse_root: str,
                       seeds: dict[str, DataFrame] | None = None, run: str = "load",
                       order: tuple[str, ...] = LOAD_ORDER) -> LoadResult:
    """Create the tables if absent, then load landed enriched rows (cities before facts)."""
    wh = Warehouse(spark, warehouse_root)
    wh.init(seeds)
    return wh.load(landed, run, order)


def load_written_csv_job(spark: SparkSession, csv_path: str, warehouse_root: str,
                         seeds: dict[str, DataFrame] | None = None, run: str = "load-csv") -> LoadResult:
    """Load a CSV folder that :func:`extract_enrich_job` wrote, seeing nothing but that folder and the warehouse."""
    wh = Warehouse(spark, warehouse_root)
    wh.init(seeds)
    return wh.load_typed(read_enriched_csv(spark, csv_path, CSV_ORDER), run, CSV_ORDER, CSV_ORDER)


@dataclass
class TrainResult:
    result: DataFrame
    model: regression.LinearModel | None
    model_path: str
    split_path: str


def train_model_job(museums: DataFrame, cities: DataFrame, out_dir: str,
                    test_fraction: float = regression.DEFAULT_TEST_FRACTION,
                    seed: int = regression.DEFAULT_SEED) -> TrainResult:
    """Features, reproducible split, least-squares fit on the training rows, holdout score.

    Writes the model table (slope, intercept, n_train) and the split membership by fact id.
    Without two training rows there is no model, no result row, and nothing is written.
    """
    spark = museums.sparkSession
    features = materialize(regression.model_features(museums, cities))
    scored, model, split = regression.holdout_score(features, test_fraction, seed)
    split_path, model_path = os.path.join(out_dir, "split"), os.path.join(out_dir, "model")
    if model is None:
        empty = spark.createDataFrame([], "n_rows bigint, n_train bigint, n_test bigint, slope double, "
                                          "intercept double, r2 double, grade string")
        return TrainResult(empty, None, model_path, split_path)
    split.select("id", "is_test").write.mode("errorifexists").parquet(split_path)
    row = scored.first()
    n_rows = int(row["n_train"]) + int(row["n_test"])
    spark.createDataFrame([(model.slope, model.intercept, int(row["n_train"]))], SAVED_MODEL).write.mode(
        "errorifexists").parquet(model_path)
    log.info("model: %s; holdout r2 %s (%s)", model.equation(), row["r2"], row["grade"])
    result = scored.select(F.lit(n_rows).cast("bigint").alias("n_rows"), "n_train", "n_test", "slope",
                           "intercept", "r2", "grade")
    return TrainResult(result, model, model_path, split_path)


def read_saved_model(spark: SparkSession, model_path: str) -> regression.LinearModel | None:
    """The model written by :func:`train_model_job`, or None if that table has no row."""
    rows = spark.read.schema(SAVED_MODEL).parquet(model_path).limit(2).collect()
    if not rows:
        return None
    r = rows[0]
    return regression.LinearModel(int(r["n_train"]), float(r["slope"]), float(r["intercept"]))


def evaluate_model_job(museums: DataFrame, cities: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score a saved model on every feature row with clipped predictions.

    Writes per-row predictions, residuals and the fit series; returns one row with the
    coefficients read back and the metrics.
    """
    spark = museums.sparkSession
    model = read_saved_model(spark, model_path)
    features = regression.model_features(museums, cities)
    if model is None:
        return spark.createDataFrame([], "slope double, intercept double, n_rows bigint, r2 double, "
                                         "mae double, mse double, rmse double")
    predicted = _stage(regression.predict(features, model), os.path.join(out_dir, "predictions"))
    regression.residuals(predicted).write.mode("errorifexists").parquet(os.path.join(out_dir, "residuals"))
    regression.fit_series(predicted).write.mode("errorifexists").parquet(os.path.join(out_dir, "fit_series"))
    metrics = regression.regression_metrics(predicted)
    return metrics.select(F.lit(model.slope).alias("slope"), F.lit(model.intercept).alias("intercept"),
                          "n_rows", "r2", "mae", "mse", "rmse")


def end_to_end_job(spark: SparkSession, responses: DataFrame, gazetteer: DataFrame, rules: DataFrame,
                   cities: DataFrame, museums: DataFrame, out_dir: str) -> DataFrame:
    """Extraction and enrichment, then the load of the written CSV folder, then training, in that order.

    Returns one summary row of the three stages.
    """
    extract = extract_enrich_job(responses, gazetteer, rules, os.path.join(out_dir, "extract"))
    load = load_written_csv_job(spark, extract.csv_path, os.path.join(out_dir, "warehouse"),
                                {"cities": cities, "museums": museums})
    wh = Warehouse(spark, os.path.join(out_dir, "warehouse"))
    train = train_model_job(wh.table("museums"), wh.table("cities"), os.path.join(out_dir, "train"))
    t = train.result.first()
    n_enriched = extract.enriched.count()
    return spark.createDataFrame(
        [(n_enriched, load.rows_read, load.rows_rejected, load.cities_added, load.museums_added,
          t["n_train"] if t else None, t["n_test"] if t else None, t["slope"] if t else None,
          t["intercept"] if t else None, t["r2"] if t else None, t["grade"] if t else None)],
        "enriched_rows bigint, rows_read bigint, rows_rejected bigint, cities_added bigint, "
        "museums_added bigint, n_train bigint, n_test bigint, slope double, intercept double, r2 double, "
        "grade string",
    )
