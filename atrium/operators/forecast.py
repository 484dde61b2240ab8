"""Forecasts of each museum's visitors from its own earlier years.

A forecast lies between the latest earlier count and the mean of all earlier counts.  How far from the
mean is learnt per target year: the weight that would have given the least absolute error in the years
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.session import materialize

LAST_YEAR = 2024
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
MODEL = "target_year int, weight double, n_train bigint, forecast_mae double, previous_mae double"


def _blend(weight: F.Column | float) -> F.Column:
    return F.col("mean") + weight * (F.col("previous_count") - F.col("mean"))


def forecast_attendance(museums: DataFrame, path: str | None = None, last_year: int = LAST_YEAR) -> DataFrame:
    """city_id, name, target_year (the last year and the next), previous_count, forecast and actual for each
    museum with an earlier count.  Of several rows for one year the smallest id counts.

    The weights and, where known, the mean absolute errors of forecast and previous_count are saved at ``path``.
    """
    spark = museums.sparkSession
    yearly = museums.groupBy("city_id", "name", "visitors_year").agg(F.min(F.struct("id", "visitors_count")).alias("f")).select(
        "city_id", "name", F.struct(F.col("visitors_year").alias("year"), F.col("f.visitors_count").alias("count")).alias("y"))
    history = yearly.groupBy("city_id", "name").agg(F.array_sort(F.collect_list("y")).alias("years"))
    targets = [last_year, last_year + 1]
    years = F.array_union(F.col("years.year"), F.array(*map(F.lit, targets)))
    earlier = F.filter("years", lambda y: y["year"] < F.col("target_year"))
    cases = materialize(history.withColumn("target_year", F.explode(years)).withColumn("earlier", earlier).filter(
        F.size("earlier") > 0).select(
        "city_id", "name", "target_year", F.element_at("earlier", -1)["count"].alias("previous_count"), F.size("earlier").alias("n_earlier"),
        (F.aggregate("earlier", F.lit(0.0), lambda total, y: total + y["count"]) / F.size("earlier")).alias("mean"),
        F.get(F.filter("years", lambda y: y["year"] == F.col("target_year")), F.lit(0))["count"].alias("actual")))
    errors = [F.sum(F.abs(F.col("actual") - _blend(w))).alias(f"e{i}") for i, w in enumerate(WEIGHTS)]
    tried = cases.filter(f"n_earlier > 1 and actual is not null and target_year <= {last_year}").groupBy("target_year").agg(
        F.count("*").alias("n"), *errors).collect()
    model = {}
    for target in targets:
        past = [r for r in tried if r.target_year < target]
        totals = [sum(r[f"e{i}"] for r in past) for i in range(len(WEIGHTS))]
        model[target] = WEIGHTS[totals.index(min(totals))], sum(r.n for r in past)
    weight = F.element_at(F.create_map(*[F.lit(v) for target in targets for v in (target, model[target][0])]), F.col("target_year"))
    forecasts = cases.filter(F.col("target_year").isin(targets)).withColumn("forecast", F.greatest(F.lit(0.0), _blend(weight)))
    if path:
        scores = {r[0]: r for r in forecasts.groupBy("target_year").agg(
            F.avg(F.abs(F.col("actual") - F.col("forecast"))), F.avg(F.abs(F.col("actual") - F.col("previous_count")))).collect()}
        spark.createDataFrame([(t, *model[t], *(scores[t][1:] if t in scores else (None, None))) for t in targets], MODEL).write.mode(
            "errorifexists").parquet(path)
    return forecasts.select("city_id", "name", "target_year", "previous_count", "forecast", "actual")
