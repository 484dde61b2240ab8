"""Least-squares model of museum attendance on city population, and its evaluation.

The fit is one aggregation (``covar_pop``, ``var_pop``, ``avg``, ``count``), which Spark
computes with numerically stable partial aggregates merged across partitions.  Scoring
uses the fitted coefficients as literals: the model is a single row read back to the
driver, never a join.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atrium.functions.grades import grade_r2
from atrium.session import materialize

MODEL_SCHEMA = T.StructType([
    T.StructField("n_rows", T.LongType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
])

log = logging.getLogger(__name__)

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42
_SPLIT_BUCKET_SHIFT = 44  # 2^20 hash buckets for the exact split cut


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of ``y = slope * x + intercept`` and the number of rows fitted."""

    n_rows: int
    slope: float
    intercept: float

    def equation(self) -> str:
        return f"visitors_count = {self.slope:.6g} * population + {self.intercept:.6g}"


def model_features(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """(fact id, city population, visitors_count) for facts whose city exists, both values set.

    One row per museum and year; counts are never summed per city.
    """
    c = cities.select(F.col("id").alias("_cid"), "population").filter(F.col("population").isNotNull())
    m = museums.select("id", "city_id", "visitors_count").filter(F.col("visitors_count").isNotNull())
    return m.join(c, m["city_id"] == c["_cid"]).select("id", "population", "visitors_count")


def _fit_columns(x: str, y: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("_cov"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
        F.var_pop(F.col(y).cast("double")).alias("_vy"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"),
    ]


def _coefficients() -> dict[str, Column]:
    slope = F.when(F.col("_vx") == 0, F.lit(0.0)).otherwise(F.col("_cov") / F.col("_vx"))
    return {"slope": slope, "intercept": F.col("_my") - slope * F.col("_mx")}


def _in_sample_r2() -> Column:
    # For a least-squares fit SSE = SST * (1 - corr^2); constant y has SSE 0 (r2 = 1) and a
    # constant x with varying y has slope 0 (r2 = 0).
    return (F.when(F.col("_vy") == 0, F.lit(1.0))
            .when(F.col("_vx") == 0, F.lit(0.0))
            .otherwise(F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy"))))


def fit_ols(features: DataFrame, x: str = "population", y: str = "visitors_count") -> DataFrame:
    """One row (n_rows, slope, intercept); no row when fewer than two rows are given."""
    agg = features.agg(*_fit_columns(x, y))
    coef = _coefficients()
    return agg.filter(F.col("n_rows") >= 2).select(
        "n_rows", coef["slope"].alias("slope"), coef["intercept"].alias("intercept"))


def fit_ols_by(features: DataFrame, group: list[str], x: str = "population", y: str = "visitors_count") -> DataFrame:
    """Per group with two or more rows: n_rows, slope, intercept and in-sample r2."""
    agg = features.groupBy(*group).agg(*_fit_columns(x, y))
    coef = _coefficients()
    return agg.filter(F.col("n_rows") >= 2).select(
        *group, "n_rows", coef["slope"].alias("slope"), coef["intercept"].alias("intercept"),
        _in_sample_r2().alias("r2"))


def read_model(model: DataFrame) -> LinearModel | None:
    """The single model row as coefficients, or None when there is no model."""
    rows = model.limit(2).collect()
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError("a model table holds exactly one row")
    r = rows[0]
    return LinearModel(int(r["n_rows"]), float(r["slope"]), float(r["intercept"]))


def model_frame(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """A one-row (or, without a model, empty) DataFrame of the coefficients."""
    rows = [] if model is None else [(model.n_rows, model.slope, model.intercept)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def store_model(spark: SparkSession, model: LinearModel | None, path: str) -> DataFrame:
    """Write the model as a one-row table at ``path`` and return the row read back.

    A failed write is logged and the fitted model is returned as it is; no model writes
    nothing and returns no row.
    """
    if model is None:
        return model_frame(spark, None)
    try:
        model_frame(spark, model).write.mode("errorifexists").parquet(path)
        return spark.read.schema(MODEL_SCHEMA).parquet(path)
    except Exception as err:  # the model must survive a failed save
        log.error("model save to %s failed: %s", path, err)
        return model_frame(spark, model)


def split_hash(seed: int, key: str = "id") -> Column:
    """Deterministic 64-bit hash of the seed and the row key."""
    return F.xxhash64(F.lit(seed), F.col(key))


def with_split(features: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION,
               seed: int = DEFAULT_SEED, key: str = "id") -> DataFrame:
    """``features`` with ``is_test``: exactly ceil(test_fraction * n) rows, chosen by hash.

    Rows are ordered by (hash(seed, key), key); the first ones are the test rows.  The cut is
    found without a global sort: rows are counted per hash bucket (2^20 buckets, a bounded
    table), the bucket holding the cut is located, and only that bucket's rows are ranked.
    Membership depends only on the seed and the keys, not on row order or partitioning.
    """
    fraction = Decimal(str(test_fraction))
    keyed = features.withColumn("_h", split_hash(seed, key)).withColumn(
        "_b", F.shiftright(F.col("_h"), _SPLIT_BUCKET_SHIFT))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = counts.withColumns({
        "_cum": F.sum("_c").over(upto),
        "_n": F.sum("_c").over(everything),
    }).withColumn("_k", F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(fraction)).cast("bigint"))
    cut = cum.filter((F.col("_k") > 0) & (F.col("_cum") >= F.col("_k"))).orderBy("_b").limit(1).collect()
    if not cut:
        return keyed.withColumn("is_test", F.lit(False)).drop("_h", "_b")
    cut_bucket = cut[0]["_b"]
    need = cut[0]["_k"] - (cut[0]["_cum"] - cut[0]["_c"])
    outside = keyed.filter(F.col("_b") != cut_bucket).withColumn("is_test", F.col("_b") < cut_bucket)
    in_cut = keyed.filter(F.col("_b") == cut_bucket)
    ranked = in_cut.withColumn("is_test", F.row_number().over(
        Window.partitionBy("_b").orderBy("_h", key)) <= need)
    return outside.unionByName(ranked).drop("_h", "_b")


def train_test_split(features: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION,
                     seed: int = DEFAULT_SEED, key: str = "id") -> DataFrame:
    """(id, is_test) for every feature row."""
    return with_split(features, test_fraction, seed, key).select(key, "is_test")


def predictions(features: DataFrame, model: LinearModel, clip: bool = True) -> Column:
    """The model's prediction for each row; clipped at zero unless ``clip`` is False."""
    raw = F.lit(model.slope) * F.col("population").cast("double") + F.lit(model.intercept)
    return F.greatest(F.lit(0.0), raw) if clip else raw


def score_r2(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row (n_rows, r2, mae, mse, rmse) over the scored rows; none without rows.

    r2 is ``1 - SSE/SST`` about the mean of the actual values; NULL below two rows; with a
    constant actual it is 1 if SSE is 0, else 0.
    """
    err = F.col(actual).cast("double") - F.col(predicted)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(actual).cast("double")) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    r2 = (F.when(F.col("n_rows") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return agg.filter(F.col("n_rows") > 0).select("n_rows", r2.alias("r2"), "mae", "mse",
                                                   F.sqrt("mse").alias("rmse"))


def holdout_score(features: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION,
                  seed: int = DEFAULT_SEED) -> tuple[DataFrame, LinearModel | None, DataFrame]:
    """Fit on the training rows, score unclipped predictions on the test rows.

    Returns (one-row result, model, split membership).  Without two training rows the
    result has no row and the model is None.  The split is checkpointed once, so the fit,
    the counts and the score read the same rows without recomputing the feature join.
    """
    split = materialize(with_split(features, test_fraction, seed))
    model = read_model(fit_ols(split.filter(~F.col("is_test"))))
    spark = features.sparkSession
    if model is None:
        empty = spark.createDataFrame([], "n_train bigint, n_test bigint, slope double, intercept double, "
                                          "r2 double, grade string")
        return empty, None, split
    is_test = F.col("is_test")
    err = F.col("visitors_count").cast("double") - predictions(split, model, clip=False)
    y = F.col("visitors_count").cast("double")
    one = split.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.sum(F.when(is_test, err * err)).alias("_sse"),
        (F.var_pop(F.when(is_test, y)) * F.count_if(is_test)).alias("_sst"),
    )
    r2 = (F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    row = one.select("n_train", "n_test", r2.alias("r2")).first()
    result = spark.createDataFrame(
        [(int(row["n_train"]), int(row["n_test"]), model.slope, model.intercept, row["r2"])],
        "n_train bigint, n_test bigint, slope double, intercept double, r2 double",
    ).withColumn("grade", grade_r2("r2"))
    return result, model, split


def predict(features: DataFrame, model: LinearModel | None) -> DataFrame:
    """(id, population, actual, predicted, predicted_rounded); never below zero."""
    if model is None:
        return features.sparkSession.createDataFrame(
            [], "id bigint, population bigint, actual bigint, predicted double, predicted_rounded bigint")
    pred = predictions(features, model, clip=True)
    return features.select(
        "id", "population", F.col("visitors_count").alias("actual"), pred.alias("predicted"),
    ).withColumn("predicted_rounded", F.bround("predicted", 0).cast("bigint"))


def leave_group_out_score(features: DataFrame, group: str) -> DataFrame:
    """Score, for each group, the model fitted on all other groups: group, n_train, n_test, slope, intercept, mae, r2.

    The sums of all rows less a group's own are those of the others, so one pass gives every fit.  Sums are whole
    numbers of 38 digits and fits are worked out from them exactly, hence nothing is lost by the subtraction.
    Below two training rows there is no fit and no score; r2 is about the group's own mean, as in :func:`score_r2`.
    """
    x, y = (F.col(c).cast("decimal(19,0)") for c in ("population", "visitors_count"))
    names = ["n", "x", "y", "xx", "xy"]
    sums = materialize(features.groupBy(group).agg(F.count("*").cast("decimal(38,0)").alias("n"), *[
        F.sum(v).cast("decimal(38,0)").alias(c) for c, v in zip(names[1:], (x, y, x * x, x * y))]))
    total = [int(v or 0) for v in sums.agg(*[F.sum(c) for c in names]).first()]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for own in zip(*(batch.column(c).to_pylist() for c in names)):
                n, sx, sy, sxx, sxy = (t - int(v) for t, v in zip(total, own))
                spread = n * sxx - sx * sx
                slope = Fraction(n * sxy - sx * sy, spread) if spread else Fraction(0)
                fits.append((n, float(slope), float((sy - slope * sx) / n)) if n >= 2 else (n, None, None))
            columns = [pa.array(c, t) for c, t in zip(zip(*fits), (pa.int64(), pa.float64(), pa.float64()))]
            if fits:
                yield pa.record_batch([batch.column("g"), *columns], names=["g", "n_train", "slope", "intercept"])

    fits = sums.withColumnRenamed(group, "g").mapInArrow(
        fit, f"g {features.schema[group].dataType.simpleString()}, n_train bigint, slope double, intercept double")
    actual = F.col("visitors_count").cast("double")
    error = actual - (F.col("slope") * F.col("population") + F.col("intercept"))
    scored = features.join(fits, F.col(group).eqNullSafe(F.col("g"))).groupBy(group, "n_train", "slope", "intercept").agg(
        F.count("*").alias("n_test"), F.avg(F.abs(error)).alias("mae"), F.sum(error * error).alias("_sse"),
        (F.var_pop(actual) * F.count("*")).alias("_sst"))
    r2 = (F.when((F.col("n_test") < 2) | F.col("slope").isNull(), F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)).otherwise(1 - F.col("_sse") / F.col("_sst")))
    return scored.select(group, "n_train", "n_test", "slope", "intercept", "mae", r2.alias("r2"))


def visitor_estimates(features: DataFrame, places: DataFrame) -> DataFrame:
    """The model's estimate for one new museum in each place, with its standard error.

    ``places`` has a ``population`` and any other columns.  Adds predicted (never below zero), std_error (NULL below three
    feature rows or where all have one population) and extrapolated: whether the population lies outside the
    features' range.  Without a model there are no rows.
    """
    rows = materialize(features)
    model = read_model(fit_ols(rows))
    if model is None:
        return places.limit(0).withColumns({"predicted": F.lit(0.0), "std_error": F.lit(0.0), "extrapolated": F.lit(False)})
    x = F.col("population").cast("double")
    error = F.col("visitors_count") - predictions(rows, model, clip=False)
    n, low, high, mean, spread, sse = rows.agg(F.count("*"), F.min("population"), F.max("population"), F.avg(x),
                                               F.var_pop(x) * F.count("*"), F.sum(error * error)).first()
    std_error = F.lit(None).cast("double")
    if n > 2 and spread > 0:
        std_error = math.sqrt(sse / (n - 2)) * F.sqrt(1 + 1 / n + (x - mean) * (x - mean) / spread)
    return places.withColumns({"predicted": predictions(places, model), "std_error": std_error,
                               "extrapolated": ~F.col("population").between(low, high)})


def residuals(predicted: DataFrame) -> DataFrame:
    """(id, predicted, residual = actual - predicted)."""
    return predicted.select("id", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def regression_metrics(predicted: DataFrame) -> DataFrame:
    """(n_rows, r2, mae, mse, rmse) of clipped, unrounded predictions."""
    return score_r2(predicted, "actual", "predicted")


def profile_stats(features: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: type, non-NULL count, mean, sample deviation, min, quartiles, max.

    Quartiles interpolate linearly between the closest ranks; they come from a distributed
    sort (see ``ordering.exact_quantiles``), not from a per-group value map.
    """
    from atrium.operators.ordering import exact_quantiles

    spark = features.sparkSession
    dtypes = dict(features.dtypes)
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name).cast("double")
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"sd{i}"),
                 F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
    s = features.agg(*aggs).first()
    rows = []
    for i, name in enumerate(columns):
        q = exact_quantiles(features, name, [0.25, 0.5, 0.75])
        sd = s[f"sd{i}"] if s[f"n{i}"] >= 2 else None
        if sd is not None and math.isnan(sd):
            sd = None
        rows.append((name, dtypes[name], int(s[f"n{i}"]), s[f"mean{i}"], sd, s[f"mn{i}"], q[0.25], q[0.5], q[0.75],
                     s[f"mx{i}"]))
    return spark.createDataFrame(rows, "column_name string, data_type string, non_null bigint, mean double, "
                                       "stddev double, min double, p25 double, p50 double, p75 double, "
                                       "max double")


def fit_series(predicted: DataFrame) -> DataFrame:
    """Actual and fitted values ordered by population (ties by id), with padded axis bounds."""
    from atrium.operators.ordering import with_position

    positioned = with_position(predicted, ["population", "id"], "position")
    bounds = predicted.agg(
        F.min("population").cast("double").alias("_xmin"), F.max("population").cast("double").alias("_xmax"),
        F.least(F.min("actual").cast("double"), F.min("predicted")).alias("_ymin"),
        F.greatest(F.max("actual").cast("double"), F.max("predicted")).alias("_ymax"),
    ).first()
    if bounds["_xmin"] is None:
        return positioned.select("id", F.col("position").cast("int").alias("position"), "population", "actual",
                                 F.col("predicted").alias("fitted"),
                                 *[F.lit(None).cast("double").alias(c) for c in ("x_low", "x_high", "y_low", "y_high")])
    xr = bounds["_xmax"] - bounds["_xmin"]
    yr = bounds["_ymax"] - bounds["_ymin"]
    return positioned.select(
        "id", F.col("position").cast("int").alias("position"), "population", "actual",
        F.col("predicted").alias("fitted"),
        F.lit(bounds["_xmin"] - 0.1 * xr).alias("x_low"),
        F.lit(bounds["_xmax"] + 0.1 * xr).alias("x_high"),
        F.lit(max(0.0, bounds["_ymin"] - 0.1 * yr)).alias("y_low"),
        F.lit(bounds["_ymax"] + 0.1 * yr).alias("y_high"),
    )
