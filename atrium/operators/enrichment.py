"""Population enrichment of cleaned museum rows.

Flow: distinct (city, country) keys -> alias rules -> compound split -> gazetteer lookup of
each part -> one result per key -> joined back to every row.  Only distinct keys are looked
up; the row-level join is the single wide step over the big table.

Lookup statuses (the place-lookup service's codes, plus ``OK`` and ``MISSING``):
``OK``, ``NO_DATA_FOR_CITY``, ``FETCH_ERROR``, ``NO_DATA_FOR_COMPOUND_CITY``, ``MISSING``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.text import computed_once, normalize_key, split_compound, strip_citations
from atrium.operators.headers import ROW_KEY, header_names
from atrium.session import materialize

OK = "OK"
NO_DATA_FOR_CITY = "NO_DATA_FOR_CITY"
FETCH_ERROR = "FETCH_ERROR"
NO_DATA_FOR_COMPOUND_CITY = "NO_DATA_FOR_COMPOUND_CITY"
MISSING = "MISSING"
FAILURE_CODES = (NO_DATA_FOR_CITY, FETCH_ERROR, NO_DATA_FOR_COMPOUND_CITY)

PLACE_KEY = ["city", "country"]
RULE = "rule_id int, city_contains string, country_contains string, target_city string, target_country string"


def distinct_place_keys(cleaned: DataFrame) -> DataFrame:
    """Distinct exact (city, country) pairs with neither part NULL, with their row counts."""
    return (cleaned.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
            .groupBy(*PLACE_KEY).agg(F.count(F.lit(1)).alias("n_rows")))


def rule_list(rules: DataFrame) -> list[dict]:
    """Alias rules in the order they apply (priority, then rule_id).  Rules are configuration."""
    ordered = rules.orderBy("priority", "rule_id").select(*[f.split()[0] for f in RULE.split(", ")])
    return [r.asDict() for r in ordered.collect()]


def rule_match(rule_rows: list[dict], city: Column, country: Column) -> Column:
    """Struct (rule_id, city, country) of the first rule applying, else NULL.

    All rules are one constant array, so the plan has the same size for any number of them.
    """
    rules = F.from_json(F.lit(json.dumps(rule_rows)), f"array<struct<{RULE.replace(' ', ':').replace(',:', ',')}>>")
    lc, lk = F.lower(city), F.lower(country)
    first = F.get(F.filter(rules, lambda r: lc.contains(r["city_contains"]) & (
        r["country_contains"].isNull() | lk.contains(r["country_contains"]))), F.lit(0))
    return F.when(first.isNotNull(), F.struct(first["rule_id"].alias("rule_id"), first["target_city"].alias("city"),
                                              first["target_country"].alias("country")))


def rewrite_place_alias(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Per key, the applying alias rule and the lookup key it gives (the key itself if none)."""
    match = rule_match(rule_list(rules), F.col("city"), F.col("country"))
    return keys.withColumn("_rule", match).select(
        *PLACE_KEY,
        F.col("_rule.rule_id").alias("rule_id"),
        F.coalesce(F.col("_rule.city"), F.col("city")).alias("lookup_city"),
        F.coalesce(F.col("_rule.country"), F.col("country")).alias("lookup_country"),
    )


def split_compound_city(aliased: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per key and comma-separated part of its lookup city, in text order.

    With ``keep_empty`` a key without parts keeps one row with NULL ``part_idx`` and ``part``.
    """
    parts = split_compound("lookup_city")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return aliased.select(*PLACE_KEY, explode(parts).alias("part_idx", "part"), "lookup_country").select(
        *PLACE_KEY, F.col("part_idx").cast("int").alias("part_idx"), "part", "lookup_country")


def gazetteer_best_match(gazetteer: DataFrame) -> DataFrame:
    """One row per normalised (name, country): record count and the largest positive population."""
    return gazetteer.groupBy(
        normalize_key("name").alias("name_key"), normalize_key("country").alias("country_key")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.when(F.col("population") > 0, F.col("population"))).alias("population"),
    )


def _status_of_match(matched: Column, population: Column) -> Column:
    return (F.when(~matched, F.lit(FETCH_ERROR))
            .when(population.isNull(), F.lit(NO_DATA_FOR_CITY))
            .otherwise(F.lit(OK)))


def _lookup_parts(parts: DataFrame, best: DataFrame) -> DataFrame:
    """Parts joined to the gazetteer on their normalised key, with a status per part."""
    keyed = parts.withColumns({"_nk": normalize_key("part"), "_ck": normalize_key("lookup_country")})
    found = best.select(F.col("name_key").alias("_nk"), F.col("country_key").alias("_ck"),
                        F.lit(True).alias("_hit"), F.col("population").alias("_gpop"))
    joined = keyed.join(found, ["_nk", "_ck"], "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    status = _status_of_match(matched, F.col("_gpop"))
    return joined.withColumns({
        "status": F.when(F.col("part").isNotNull(), status),
        "population": F.when(status == OK, F.col("_gpop")),
    }).drop("_nk", "_ck", "_hit", "_gpop")


def lookup_population(parts: DataFrame, best: DataFrame) -> DataFrame:
    """Population and status of each distinct (part, lookup_country) pair."""
    pairs = parts.select("part", "lookup_country").filter(F.col("part").isNotNull()).distinct()
    return _lookup_parts(pairs, best).select("part", "lookup_country", "population", "status")


def resolve_compound_city(aliased: DataFrame, best: DataFrame) -> DataFrame:
    """One population and status per place key.

    No part: ``NO_DATA_FOR_COMPOUND_CITY``.  One part: that part's result.  Several parts: the
    largest ``OK`` population among them, else ``NO_DATA_FOR_COMPOUND_CITY``.
    """
    parts = split_compound_city(aliased, keep_empty=True)
    looked = _lookup_parts(parts, best)
    per_key = looked.groupBy(*PLACE_KEY).agg(
        F.count("part").alias("_n_parts"),
        F.max(F.when(F.col("status") == OK, F.col("population"))).alias("_best_ok"),
        F.any_value("status", ignoreNulls=True).alias("_single_status"),
        F.any_value("population", ignoreNulls=True).alias("_single_pop"),
    )
    status = (F.when(F.col("_n_parts") == 0, F.lit(NO_DATA_FOR_COMPOUND_CITY))
              .when(F.col("_n_parts") == 1, F.col("_single_status"))
              .when(F.col("_best_ok").isNotNull(), F.lit(OK))
              .otherwise(F.lit(NO_DATA_FOR_COMPOUND_CITY)))
    population = (F.when(F.col("_n_parts") == 1, F.col("_single_pop"))
                  .when(F.col("_n_parts") > 1, F.col("_best_ok")))
    return per_key.select(*PLACE_KEY, population.alias("population"), status.alias("status"))


def resolve_keys(keys: DataFrame, rules: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Alias rules, compound split and gazetteer lookup for distinct place keys."""
    return resolve_compound_city(rewrite_place_alias(keys, rules), gazetteer_best_match(gazetteer))


def attach_population(cleaned: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every cleaned row with the population and status of its exact (city, country) key.

    A row with a NULL city or country gets ``MISSING`` without entering the join: NULL keys
    never match, and sending them through a shuffle would put them all in one partition.
    The row count is kept: resolved keys are unique, so the join never duplicates a row.
    Skew on real keys (one city holding a large share of rows) is split by adaptive
    execution's skew-join handling, or avoided by a broadcast when the key table is small.
    """
    res = resolved.select(*PLACE_KEY, F.col("population").alias("population"), F.col("status").alias("status"))
    keyed = F.col("city").isNotNull() & F.col("country").isNotNull()
    matched = cleaned.filter(keyed).join(res, PLACE_KEY, "left").select(*cleaned.columns, "population", "status")
    missing = cleaned.filter(~keyed).select(*cleaned.columns, F.lit(None).cast("bigint").alias("population"),
                                            F.lit(MISSING).alias("status"))
    return matched.unionByName(missing)


def enrich_population(cleaned: DataFrame, rules: DataFrame, gazetteer: DataFrame,
                      materialize_input: bool = True) -> DataFrame:
    """Resolve each distinct key of ``cleaned`` once and attach the result to every row.

    ``cleaned`` feeds both the key branch and the row join; it is checkpointed first (unless
    ``materialize_input`` is False, e.g. for an input that is already a stored table) so the
    cleaning runs once.
    """
    if materialize_input:
        cleaned = materialize(cleaned)
    return attach_population(cleaned, resolve_keys(distinct_place_keys(cleaned), rules, gazetteer))


def wanted_populations(wanted: DataFrame, answers: DataFrame, rules: DataFrame, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Populations of wanted places from answers that the lookup service gave before, else from the gazetteer.

    ``wanted`` has a row per wish (city, country), ``answers`` a row per ``query`` with status and population.  Returns one
    row per distinct place (city, country, n_keys, status, population, source) and the queries that neither can answer.
    """
    keys = distinct_place_keys(wanted)
    parts = _lookup_parts(split_compound_city(rewrite_place_alias(keys, rules), keep_empty=True), gazetteer_best_match(gazetteer))
    given = answers.filter(F.col("status") == OK).select("query", F.col("population").alias("_given"))
    asked = F.when(F.col("part").isNotNull(), F.concat("part", F.lit(", "), "lookup_country"))
    looked = materialize(parts.withColumn("query", asked).join(given, "query", "left").withColumns({
        "status": F.when(F.col("_given").isNotNull(), F.lit(OK)).otherwise(F.col("status")),
        "population": F.coalesce("_given", "population")}))
    # Of equal populations the service's comes first.
    best = F.max(F.when(F.col("population").isNotNull(), F.struct("population", F.col("_given").isNotNull().alias("service"))))
    per_key = looked.groupBy(*PLACE_KEY).agg(F.count("part").alias("_n"), F.any_value("status", ignoreNulls=True).alias("_one"), best.alias("_best"))
    status = (F.when(F.col("_best").isNotNull(), F.lit(OK)).when(F.col("_n") == 1, F.col("_one"))
              .otherwise(F.lit(NO_DATA_FOR_COMPOUND_CITY)))
    source = F.when(F.col("_best.service"), F.lit("service")).when(F.col("_best").isNotNull(), F.lit("gazetteer"))
    resolved = per_key.join(keys, PLACE_KEY).select(
        *PLACE_KEY, F.col("n_rows").alias("n_keys"), status.alias("status"), F.col("_best.population").alias("population"), source.alias("source"))
    return resolved, looked.filter("part is not null and population is null").select("query").distinct()


def enrich_extracted_tables(raw: DataFrame, rules: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every row of every extracted table with its city, country, population and status; no row is filtered out.

    City and country are the leftmost columns of exactly these names.  A table without one, or a row that ends
    before it, has a NULL there and the status ``MISSING``.
    """
    named = computed_once(raw, {"_names": header_names("header")})
    city, country = (F.get(F.col("cells"), (F.array_position("_names", role) - 1).cast("int")) for role in PLACE_KEY)
    rows = named.select(*ROW_KEY, strip_citations(city).alias("city"), country.alias("country")).distinct()
    return enrich_population(rows, rules, gazetteer)


def nullify_failures(enriched: DataFrame) -> DataFrame:
    """Drop the status; population stays only where the status is ``OK``."""
    cols = [c for c in enriched.columns if c not in ("population", "status")]
    return enriched.select(*cols, F.when(F.col("status") == OK, F.col("population")).alias("population"))


def lookup_failures_by_country(enriched: DataFrame) -> DataFrame:
    """Rows per exact country text (NULL as one group), split by lookup status."""
    s = F.col("status")
    return enriched.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s == OK).alias("n_ok"),
        F.count_if(s == NO_DATA_FOR_CITY).alias("n_no_data_for_city"),
        F.count_if(s == FETCH_ERROR).alias("n_fetch_error"),
        F.count_if(s == NO_DATA_FOR_COMPOUND_CITY).alias("n_no_data_for_compound"),
        F.count_if(s == MISSING).alias("n_missing"),
    )


def enrichment_summary(enriched: DataFrame) -> DataFrame:
    """Rows in total, with a population, with a failure code and with no value at all."""
    s = F.col("status")
    counts = enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(s == OK).alias("with_population"),
        F.count_if(s.isin(*FAILURE_CODES)).alias("failure_code"),
        F.count_if(s == MISSING).alias("no_value"),
    )
    return counts.withColumn("missing_total", F.col("failure_code") + F.col("no_value"))


def missing_population_keys(enriched: DataFrame) -> DataFrame:
    """Distinct (city, country), NULLs included, among rows whose population is NULL."""
    return enriched.filter(F.col("population").isNull()).groupBy(*PLACE_KEY).agg(
        F.any_value("status").alias("status"), F.count(F.lit(1)).alias("n_rows"))


def place_key_conflicts(keys: DataFrame) -> DataFrame:
    """Normalised place keys written in two or more exact spellings."""
    spelled = keys.select(
        normalize_key("city").alias("city_key"),
        normalize_key("country").alias("country_key"),
        F.concat_ws("|", "city", "country").alias("spelling"),
        "n_rows",
    )
    grouped = spelled.groupBy("city_key", "country_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
    )
    return grouped.filter(F.col("n_spellings") >= 2)
