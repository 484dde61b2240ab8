"""Metropolitan populations: a city together with the places around it.

Places are put on a sphere and into cubes as wide as the search radius, so that whatever lies within
the radius of a place is in its own cube or one of the 26 around it.  This makes the distance search
an equi-join on cubes, and holds at the poles and across the 180th meridian alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.text import normalize_key
from atrium.operators import regression

EARTH_KM = 6371.0
RADIUS_KM = 50.0
# Records that are part of another place: sections and districts.
PARTS_OF_PLACES = ("PPLX", "ADM2")
KEY = ["name_key", "country_key"]
AXES = ("x", "y", "z")


def with_position(places: DataFrame) -> DataFrame:
    """``places`` with their position in kilometres from the middle of the sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon),
                               "z": EARTH_KM * F.sin(lat)})


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def within_radius(centres: DataFrame, places: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Each pair of a centre and another place at most ``radius_km`` apart: the centre's key and the place's population."""
    cubes = [F.floor(F.col(a) / radius_km) for a in AXES]
    around = F.sequence(F.lit(-1), F.lit(1))
    spread = with_position(centres).withColumns({f"c{a}": c for a, c in zip(AXES, cubes)})
    for a in AXES:
        spread = spread.withColumn("_step", F.explode(around)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("_step")).drop("_step")
    there = with_position(places).select(
        *[c.alias(f"c{a}") for a, c in zip(AXES, cubes)], F.col("name_key").alias("_name"), F.col("country_key").alias("_country"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("population").alias("near_population"))
    met = spread.join(there, [f"c{a}" for a in AXES])
    other = (F.col("_name") != F.col("name_key")) | (F.col("_country") != F.col("country_key"))
    return met.filter(other & (distance_km("latitude", "longitude", "_lat", "_lon") <= radius_km)).select(*KEY, "near_population")


def most_populous(gazetteer: DataFrame, fits: Column) -> DataFrame:
    """Per normalised name and country, the fitting record with most people; of equal ones the smallest geo_id."""
    keyed = gazetteer.filter((F.col("population") > 0) & fits).select(
        normalize_key("name").alias("name_key"), normalize_key("country").alias("country_key"), "population",
        (-F.col("geo_id")).alias("_order"), "latitude", "longitude")
    best = keyed.groupBy(*KEY).agg(F.max(F.struct("population", "_order", "latitude", "longitude")).alias("b"))
    return best.select(*KEY, "b.population", "b.latitude", "b.longitude")


def metro_area_population(cities: DataFrame, gazetteer: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For every city: id, n_neighbours and metro_population, the people of its centre and of the places around it.

    The centre is the most populous record of the city's name and country.  Every other name and country within
    ``radius_km`` counts once, with its most populous record that isn't a section or district.  A city without
    a centre has no neighbours and no metropolitan population.
    """
    keyed = cities.select("id", normalize_key("name").alias("name_key"), normalize_key("country").alias("country_key"))
    centres = most_populous(gazetteer, F.lit(True)).join(keyed.select(*KEY).distinct(), KEY, "left_semi")
    whole = ~F.col("feature_code").isin(*PARTS_OF_PLACES)
    near = within_radius(centres, most_populous(gazetteer, F.coalesce(whole, F.lit(True))), radius_km).groupBy(*KEY).agg(
        F.count("*").alias("n_neighbours"), F.sum("near_population").alias("_around"))
    metro = centres.select(*KEY, "population").join(near, KEY, "left")
    return keyed.join(metro, KEY, "left").select(
        "id", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        (F.col("population") + F.coalesce("_around", F.lit(0))).alias("metro_population"))


def compare_predictors(museums: DataFrame, cities: DataFrame, metro: DataFrame) -> DataFrame:
    """How well the population of the city proper ('city') and of its metropolitan area ('metro') predict visitors.

    Both models are fitted and scored on the same rows, those with both populations: predictor, n_rows, slope,
    intercept, r2, mae.  Fewer than two rows give no result.
    """
    known = cities.join(metro.filter("metro_population is not null").select("id", "metro_population"), "id").filter(
        "population is not null")
    rows = museums.filter("visitors_count is not null").join(known.select(F.col("id").alias("city_id"), "population", "metro_population"), "city_id")
    both = rows.select("visitors_count", F.explode(F.create_map(
        F.lit("city"), "population", F.lit("metro"), "metro_population")).alias("predictor", "population"))
    fits = regression.fit_ols_by(both, ["predictor"])
    error = F.abs(F.col("visitors_count") - (F.col("slope") * F.col("population") + F.col("intercept")))
    # Two fits at most, so they can be sent along with the rows.
    scored = both.join(F.broadcast(fits.select("predictor", "slope", "intercept")), "predictor").groupBy("predictor").agg(
        F.avg(error).alias("mae"))
    return fits.join(scored, "predictor").select("predictor", "n_rows", "slope", "intercept", "r2", "mae")
