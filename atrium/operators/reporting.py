"""Attendance reports over the warehouse tables and the model output.

Aggregations reduce facts before they meet the city dimension (pre-aggregation), and per
group rankings use the two-stage salted top-k of ``ordering``, so a country or year that
holds a large share of the facts is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.text import normalize_key, strip_citations
from atrium.operators.headers import with_layout
from atrium.operators.ordering import top_k_per_group


def city_visitor_totals(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and year with facts: museum rows and summed visitors, with the city's details."""
    per_city = museums.groupBy("city_id", "visitors_year").agg(
        F.count(F.lit(1)).alias("n_museums"), F.sum("visitors_count").alias("total_visitors"))
    c = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "country", "population")
    return per_city.join(c, "city_id").select(
        "city_id", "city_name", "country", "population", "visitors_year", "n_museums", "total_visitors")


def country_attendance_summary(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Per country and year: museums, distinct cities, total, mean and largest count."""
    per_city = museums.groupBy("city_id", "visitors_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("visitors_count").alias("_sum"),
        F.count("visitors_count").alias("_nn"), F.max("visitors_count").alias("_max"))
    c = cities.select(F.col("id").alias("city_id"), "country")
    joined = per_city.join(c, "city_id")
    return joined.groupBy("country", "visitors_year").agg(
        F.sum("_n").alias("n_museums"),
        F.count_distinct("city_id").alias("n_cities"),
        F.sum("_sum").alias("total_visitors"),
        (F.sum("_sum") / F.sum("_nn")).cast("double").alias("mean_visitors"),
        F.max("_max").alias("max_visitors"),
    )


def top_museums_by_visitors(museums: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited facts of each year (ties: name, then id), with city names."""
    facts = museums.filter(F.col("visitors_count").isNotNull()).select("id", "name", "visitors_count",
                                                                       "visitors_year", "city_id")
    order = [F.col("visitors_count").desc(), F.col("name").asc(), F.col("id").asc()]
    top = top_k_per_group(facts, ["visitors_year"], order, k, tie_key="id", name="rank")
    c = cities.groupBy(F.col("id").alias("city_id")).agg(F.min("name").alias("city_name"))
    return top.join(c, "city_id", "left").select("visitors_year", "rank", "id", "name", "visitors_count",
                                                 "city_name")


def museum_city_year_history(museums: DataFrame, cities: DataFrame, years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """Each museum (city_id, name) with its city and its counts of ``years`` side by side; other years in ``other_years``.

    Of several rows for one year, the smallest id counts.  Museums without a stored city appear too.
    """
    key = ["city_id", "name"]
    yearly = museums.groupBy(*key, "visitors_year").agg(F.min(F.struct("id", "visitors_count")).alias("f")).select(
        *key, "visitors_year", F.col("f.visitors_count").alias("visitors_count"))
    other = F.when(~F.col("visitors_year").isin(*years), F.struct("visitors_year", "visitors_count"))
    wide = yearly.groupBy(*key).agg(
        *[F.max(F.when(F.col("visitors_year") == y, F.col("visitors_count"))).alias(f"visitors_{y}") for y in years],
        F.array_sort(F.collect_list(other)).alias("other_years"))
    places = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "country")
    return wide.join(places, "city_id", "left").select(
        *key, "city_name", "country", *[f"visitors_{y}" for y in years], "other_years")


def museum_year_change(museums: DataFrame) -> DataFrame:
    """Each museum-year count beside the same museum's count one year earlier."""
    one = museums.groupBy("city_id", "name", "visitors_year").agg(
        F.min(F.struct("id", "visitors_count")).alias("f")).select(
        "city_id", "name", "visitors_year", F.col("f.visitors_count").alias("visitors_count"))
    prev = one.select("city_id", "name", (F.col("visitors_year") + 1).alias("visitors_year"),
                      F.col("visitors_count").alias("previous_count"))
    joined = one.join(prev, ["city_id", "name", "visitors_year"])
    change = F.col("visitors_count") - F.col("previous_count")
    return joined.select(
        "city_id", "name", "visitors_year", "visitors_count", "previous_count", change.alias("change"),
        F.when(F.col("previous_count") != 0,
               change.cast("double") / F.col("previous_count").cast("double") * 100).alias("change_pct"),
    )


def preview_rows(listing: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` listing rows in a fixed order (a bounded top-n, not a full sort)."""
    return listing.orderBy(
        F.col("visitors_count").desc(), F.col("museum_name").asc_nulls_last(),
        F.col("city_name").asc_nulls_last(), F.col("population").desc_nulls_last(),
    ).limit(n)


def residual_outliers(predicted: DataFrame, museums: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest absolute residual (ties: id), ranked 1..k."""
    scored = predicted.withColumn("residual", F.col("actual") - F.col("predicted"))
    top = scored.orderBy(F.abs("residual").desc(), F.col("id").asc()).limit(k)
    # The few rows travel to the facts, not the facts to them.
    joined = museums.select("id", "name").join(F.broadcast(top), "id")
    ranked = joined.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs("residual").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", "id", "name", "population", "actual", "predicted", "residual")


def approx_distinct_place_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct normalised (city, country) places in all extracted rows."""
    laid = with_layout(raw)
    city = normalize_key(strip_citations(F.get(F.col("cells"), F.col("city_position"))))
    country = normalize_key(F.get(F.col("cells"), F.col("country_position")))
    places = laid.filter(F.col("city_position").isNotNull()).select(city.alias("c"), country.alias("k")).filter(
        F.col("c").isNotNull() & F.col("k").isNotNull())
    return places.agg(F.approx_count_distinct(F.struct("c", "k"), rsd).cast("double").alias("estimate"))


def approx_visitor_quantiles(museums: DataFrame, qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile estimates of stored counts; rank error at most n / accuracy."""
    est = museums.filter(F.col("visitors_count").isNotNull()).agg(
        F.percentile_approx("visitors_count", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("bigint").alias("value"))


def top_cities(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cleaned city texts carrying the most rows, counted with map-side partial sums."""
    counts = cleaned.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("estimated_rows"))
    return counts.orderBy(F.col("estimated_rows").desc(), F.col("city").asc()).limit(k)


def lookup_outcome_summary(results: DataFrame) -> DataFrame:
    """Per lookup status of the replayed results: queries, attempts used and populations found."""
    return results.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg("attempts_used").cast("double").alias("mean_attempts"),
        F.max("attempts_used").alias("max_attempts"),
        F.count("population").alias("n_with_population"),
    )


def ambiguous_gazetteer_places(gazetteer: DataFrame) -> DataFrame:
    """Normalised gazetteer places held by two or more records, with their population spread.

    Lookups take the largest positive population of such a place; this shows how far apart
    the candidates are and how many carry no population at all.
    """
    keyed = gazetteer.select(normalize_key("name").alias("name_key"), normalize_key("country").alias("country_key"),
                             "name", "population")
    positive = F.when(F.col("population") > 0, F.col("population"))
    grouped = keyed.groupBy("name_key", "country_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(positive).alias("n_positive"),
        F.min(positive).alias("min_population"),
        F.max(positive).alias("max_population"),
        F.count_distinct("name").alias("n_spellings"),
    )
    return grouped.filter(F.col("records") >= 2)


def page_refetch_changes(payload: DataFrame) -> DataFrame:
    """Pages with two or more responses carrying HTML: fetch span and whether the HTML changed."""
    with_html = payload.filter(F.col("html").isNotNull()).select(
        "page_id", "response_id", "fetched_at", F.sha2(F.col("html"), 256).alias("_digest"))
    grouped = with_html.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.struct("fetched_at", "response_id")).alias("_last"),
        F.count_distinct("_digest").alias("n_versions"),
    )
    return grouped.filter(F.col("n_fetches") >= 2).select(
        "page_id", "n_fetches", "first_fetched_at", F.col("_last.fetched_at").alias("latest_fetched_at"),
        F.col("_last.response_id").alias("latest_response_id"), "n_versions",
        (F.col("n_versions") > 1).alias("html_changed"))


def preview(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order`` (required: a preview has a fixed order)."""
    if not order:
        raise ValueError("a preview needs an order")
    return df.orderBy(*order).limit(n)


def museum_name_conflicts(museums: DataFrame) -> DataFrame:
    """Stored facts of one city and year whose museum names differ only by case or outer space.

    Such facts are likely one museum stored twice; the spellings are listed in binary order.
    """
    keyed = museums.select("city_id", "visitors_year", "name", normalize_key("name").alias("name_key"))
    grouped = keyed.groupBy("city_id", "visitors_year", "name_key").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("name").alias("n_spellings"),
        F.array_sort(F.collect_set("name")).alias("spellings"),
    )
    return grouped.filter(F.col("n_spellings") >= 2)
