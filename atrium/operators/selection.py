"""Which visitor model predicts best for cities that it hasn't seen.

Every candidate is a least-squares fit on a few terms.  One pass sums up the products of all terms
per fold; the sums of the other folds give each fold's fit, so the data is read once for all fits
and once for all scores, whatever the number of candidates and folds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.session import materialize

FOLDS = 5
TERMS = ("one", "population", "log", "square", "year", "names")
CANDIDATES = {"mean": ("one",), "linear": ("one", "population"), "log": ("one", "log"), "quadratic": ("one", "population", "square"),
              "extended": ("one", "population", "year", "names")}
RESULT = "candidate string, n_rows bigint, mae double, rmse double, r2 double, chosen boolean"
MODEL = "candidate string, term string, centre double, scale double, coefficient double"
# The first candidate whose error is within this many visitors of the least one is chosen.
CLOSE = 1.0


def selection_features(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """fold, visitors and the candidates' terms for every fact whose city has people."""
    names = museums.groupBy("city_id").agg(F.count_distinct("name").alias("names"))
    people = cities.filter("population > 0").select(F.col("id").alias("city_id"), "population")
    rows = museums.filter("visitors_count is not null").join(people.join(names, "city_id"), "city_id")
    x = F.col("population").cast("double")
    return rows.select(F.pmod("city_id", F.lit(FOLDS)).cast("int").alias("fold"), F.col("visitors_count").cast("double").alias("visitors"),
                       F.lit(1.0).alias("one"), x.alias("population"), F.log(x).alias("log"), (x * x).alias("square"),
                       F.col("visitors_year").cast("double").alias("year"), F.col("names").cast("double").alias("names"))


def _fit(sums: np.ndarray, terms: list[int]) -> np.ndarray | None:
    """Coefficients from summed products of terms (the last is the visitors), or None if the rows don't determine them."""
    gram = sums[np.ix_(terms, terms)]
    if sums[0, 0] < len(terms) or np.linalg.matrix_rank(gram / max(sums[0, 0], 1), tol=1e-9) < len(terms):
        return None
    return np.linalg.solve(gram, sums[terms, -1])


def select_model(features: DataFrame, path: str | None = None) -> DataFrame:
    """Cross-validated errors of each candidate: candidate, n_rows, mae, rmse, r2, chosen.

    A row is predicted by the fit on all rows of other folds.  The first candidate whose rmse is close to the smallest
    is chosen, fitted on all rows and saved at ``path``, one row per term: visitors are the sum of
    coefficient * (term - centre) / scale.  A candidate that some fold's training rows don't determine has no errors.
    """
    spark = features.sparkSession
    rows = materialize(features)
    shape = rows.agg(F.count("*"), *[f(t) for t in TERMS for f in (F.avg, F.stddev_pop)]).first()
    if not shape[0]:
        return spark.createDataFrame([], RESULT)
    # Centred and scaled terms span the same models, and their products lose no digits.
    centres, scales = np.array(shape[1::2]), np.array([s if s > 1e-12 * abs(c) else 1.0 for c, s in zip(shape[1::2], shape[2::2])])
    centres[0] = 0.0
    terms: list[Column] = [(F.col(t) - float(c)) / float(s) for t, c, s in zip(TERMS, centres, scales)] + [F.col("visitors")]
    n = len(terms)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = np.zeros((FOLDS, n, n))
    for fold, *values in rows.groupBy("fold").agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect():
        for (i, j), value in zip(pairs, values):
            sums[fold, i, j] = sums[fold, j, i] = value
    used = [f for f in range(FOLDS) if sums[f, 0, 0]]
    errors, fitted = [], {}
    for name, parts in CANDIDATES.items():
        places = [TERMS.index(t) for t in parts]
        fits = {f: _fit(sums.sum(0) - sums[f], places) for f in used}
        if all(fit is not None for fit in fits.values()):
            fitted[name] = places
            by_fold = [fits.get(f, np.zeros(len(parts))) for f in range(FOLDS)]
            predicted = sum(F.get(F.array(*[F.lit(float(fit[k])) for fit in by_fold]), F.col("fold")) * terms[p] for k, p in enumerate(places))
            error = F.col("visitors") - predicted
            errors += [F.avg(F.abs(error)).alias(f"{name}_mae"), F.avg(error * error).alias(f"{name}_mse")]
    found = rows.agg(F.var_pop("visitors").alias("spread"), *errors).first()
    rmse = {name: found[f"{name}_mse"] ** 0.5 for name in fitted}
    chosen = next((name for name in fitted if rmse[name] <= min(rmse.values()) + CLOSE), None)
    if chosen and path:
        fit = _fit(sums.sum(0), fitted[chosen])
        model = [(chosen, TERMS[p], float(centres[p]), float(scales[p]), float(c)) for p, c in zip(fitted[chosen], fit)]
        spark.createDataFrame(model, MODEL).write.mode("errorifexists").parquet(path)
    return spark.createDataFrame(
        [(name, shape[0], found[f"{name}_mae"], rmse[name], 1 - found[f"{name}_mse"] / found["spread"] if found["spread"] else None,
          name == chosen) if name in fitted else (name, shape[0], None, None, None, False) for name in CANDIDATES], RESULT)
