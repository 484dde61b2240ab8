"""Upkeep of the stored warehouse: repairing its keys and filling in city populations.

Both write whole new tables beside the old ones (:meth:`Warehouse.replace`), so a stopped run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators import enrichment
from atrium.operators.warehouse import Warehouse

FACT_KEY = ["city_id", "visitors_year", "name"]


def merge_cities(cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One city per exact (country, name), and (old_id, new_id) of every city.

    The smallest id stays, with its own population or else that of the smallest id that has one.
    """
    key = ["country", "name"]
    groups = cities.groupBy(*key).agg(
        F.min("id").alias("new_id"),
        F.min(F.when(F.col("population").isNotNull(), F.struct("id", "population"))).alias("known"))
    return (groups.select(F.col("new_id").alias("id"), "name", "country", F.col("known.population").alias("population")),
            with_group(cities.select("id", *key), groups, key).select(F.col("id").alias("old_id"), "new_id"))


def with_group(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the ``new_id`` of their group; NULL equals NULL."""
    named = groups.select("new_id", *[F.col(c).alias(f"_{c}") for c in key])
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]).select(*rows.columns, "new_id")


def merge_facts(museums: DataFrame) -> DataFrame:
    """Facts with ``new_id``: the smallest id that holds the same city, year and name; its row is the one to stay."""
    return with_group(museums, museums.groupBy(*FACT_KEY).agg(F.min("id").alias("new_id")), FACT_KEY)


def repair(warehouse: Warehouse) -> DataFrame:
    """Make the stored tables keep their own rules, and return the facts that stay with their city's population.

    Cities of equal country and name become one, and their facts move to it.  Facts of no known city are set aside
    in the table ``orphans``.  Of facts with equal city, year and name the smallest id stays.  ``merged`` lists the
    ids that went (table_name, old_id) and those that they became part of (new_id).  A repair of repaired tables
    changes nothing.
    """
    cities, moves = merge_cities(warehouse.table("cities"))
    moves = warehouse.stage(moves, "city_moves", "repair")
    museums = warehouse.table("museums")
    placed = museums.join(moves.withColumnRenamed("old_id", "city_id"), "city_id", "left")
    facts = warehouse.stage(merge_facts(placed.filter("new_id is not null").select(
        "id", "name", "visitors_count", "visitors_year", F.col("new_id").alias("city_id"))), "facts", "repair")
    gone = [moves.select(F.lit("cities").alias("table_name"), "old_id", "new_id"),
            facts.select(F.lit("museums").alias("table_name"), F.col("id").alias("old_id"), "new_id")]
    warehouse.replace({
        "cities": cities, "museums": facts.filter("id = new_id"),
        "orphans": placed.filter("new_id is null").select(*museums.columns),
        "merged": gone[0].unionAll(gone[1]).filter("old_id != new_id")})
    population = warehouse.table("cities").select(F.col("id").alias("city_id"), F.col("population").alias("city_population"))
    return warehouse.table("museums").join(population, "city_id").select(*museums.columns, "city_population")


def fill_in_populations(warehouse: Warehouse, rules: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Look up the stored cities without a population, store what is found, and return them with their lookup status.

    Every city stays once, under its id; one that has a population keeps it.  Each distinct name and country is
    looked up once, by the rules for museum rows.
    """
    cities = warehouse.table("cities")
    bare = cities.filter("population is null").select("id", F.col("name").alias("city"), "country")
    resolved = enrichment.resolve_keys(enrichment.distinct_place_keys(bare), rules, gazetteer)
    found = warehouse.stage(enrichment.attach_population(bare, resolved).select(
        "id", F.col("city").alias("name"), "country", "population", "status"), "found", "populations")
    fresh = found.filter("population is not null").select("id", F.col("population").alias("_found"))
    warehouse.replace({"cities": cities.join(fresh, "id", "left").withColumn("population", F.coalesce("population", "_found"))})
    return found
