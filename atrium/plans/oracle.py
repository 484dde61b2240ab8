"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is a complete query over the tables registered as views under their
names (``raw_rows``, ``gazetteer``, ...).  Tests run them in DuckDB and compare with the
Spark plans; they restate the rules independently and are never used by the plans.

DuckDB's regular expressions (RE2) are ASCII by default, so Unicode white space is spelt
out as a class and digits use ``\\p{Nd}``; Unicode digits are mapped to ASCII with the
same generated table the Spark expressions use.
"""

from __future__ import annotations

from atrium.functions.text import ASCII_DIGITS, UNICODE_DIGITS

_WS = r"[\s\pZ\x{0B}\x{85}]"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm_header(x: str) -> str:
    return f"replace(lower({_utrim(x)}), ' ', '_')"


def _norm_key(x: str) -> str:
    return f"lower({_utrim(x)})"


def _strip_citations(x: str) -> str:
    return _utrim(f"regexp_replace({x}, '\\[\\p{{Nd}}+\\]', '', 'g')")


def _ascii(x: str) -> str:
    return f"translate({x}, {_q(UNICODE_DIGITS)}, {_q(ASCII_DIGITS)})"


def _year(x: str, year: int) -> str:
    found = f"regexp_extract({_strip_citations(x)}, '\\((\\p{{Nd}}{{4}})\\)', 1)"
    return f"coalesce(CASE WHEN {found} <> '' THEN CAST({_ascii(found)} AS INTEGER) END, {year})"


def _count(x: str, year: int) -> str:
    text = _strip_citations(x)
    run = _ascii(f"regexp_extract({text}, '[\\p{{Nd}},.]+', 0)")
    million = f"contains(lower({text}), 'million')"
    num = f"CASE WHEN {million} THEN replace({run}, ',', '.') ELSE replace({run}, ',', '') END"
    value = f"TRY_CAST({num} AS DECIMAL(30,8))"
    scaled = f"CASE WHEN {million} THEN {value} * 1000000 ELSE {value} END"
    return (f"CASE WHEN {_year(x, year)} = {year} AND {run} <> '' "
            f"THEN TRY_CAST(trunc({scaled}) AS BIGINT) END")


def _pos(expr: str) -> str:
    return f"nullif(coalesce({expr}, 0), 0)"


def _layout_sql(year: int = 2024) -> str:
    names = f"list_transform(header, lambda h: {_norm_header('h')})"
    measure = (f"coalesce({_pos(f'list_position({names}, ' + _q(f'visitors_in_{year}') + ')')}, "
               f"{_pos(f'list_position({names}, ' + _q('visitors') + ')')}, "
               f"{_pos(f'list_position(list_transform({names}, lambda n: contains(n, ' + _q('visitors') + ') AND (contains(n, ' + _q(str(year)) + ') OR contains(n, ' + _q('year') + '))), true)')}) - 1")

    def role(t: str) -> str:
        return (f"coalesce({_pos(f'list_position({names}, {_q(t)})')}, "
                f"{_pos(f'list_position(list_transform({names}, lambda n: contains(n, {_q(t)})), true)')}) - 1")

    return (f"SELECT page_id, table_idx, row_idx, header, cells, {measure} AS mp, {role('name')} AS np, "
            f"{role('city')} AS cp, {role('country')} AS kp FROM raw_rows")


def _rows_sql(year: int = 2024) -> str:
    return f"SELECT DISTINCT * FROM ({_layout_sql(year)})"


def _parsed_sql(year: int = 2024) -> str:
    return (f"SELECT page_id, table_idx, row_idx, cells, np, cp, kp, cells[mp + 1] AS raw, "
            f"{_count('cells[mp + 1]', year)} AS visitors_count, {_year('cells[mp + 1]', year)} AS visitors_year "
            f"FROM ({_rows_sql(year)}) WHERE mp IS NOT NULL")


NORMALIZE_HEADERS_SQL = f"""
WITH t AS (SELECT DISTINCT page_id, table_idx, header FROM raw_rows)
SELECT page_id, table_idx, CAST(p - 1 AS INTEGER) AS position, header[p] AS header,
       {_norm_header('header[p]')} AS column_name
FROM t, range(1, len(header) + 1) r(p)
"""

RESOLVE_MEASURE_COLUMN_SQL = f"""
WITH t AS (SELECT DISTINCT page_id, table_idx, header, mp FROM ({_layout_sql()}))
SELECT page_id, table_idx, CAST(mp AS INTEGER) AS measure_position,
       {_norm_header('header[mp + 1]')} AS measure_column
FROM t
"""

SELECT_CANONICAL_COLUMNS_SQL = f"""
SELECT DISTINCT page_id, table_idx, CAST(np AS INTEGER) AS name_position, CAST(cp AS INTEGER) AS city_position,
       CAST(kp AS INTEGER) AS country_position
FROM ({_layout_sql()})
"""

STRIP_CITATIONS_SQL = f"""
SELECT DISTINCT cells[cp + 1] AS raw, {_strip_citations('cells[cp + 1]')} AS cleaned
FROM ({_layout_sql()}) WHERE cells[cp + 1] IS NOT NULL
"""

PARSE_REPORT_YEAR_SQL = f"""
SELECT raw, {_year('raw', 2024)} AS visitors_year
FROM (SELECT DISTINCT cells[mp + 1] AS raw FROM ({_layout_sql()}) WHERE mp IS NOT NULL)
"""

PARSE_VISITOR_COUNT_SQL = f"""
SELECT raw, {_count('raw', 2024)} AS visitors_count, {_year('raw', 2024)} AS visitors_year
FROM (SELECT DISTINCT cells[mp + 1] AS raw FROM ({_layout_sql()}) WHERE mp IS NOT NULL)
"""

DROP_UNPARSED_COUNTS_SQL = f"""
SELECT page_id, table_idx, row_idx, visitors_count, visitors_year
FROM ({_parsed_sql()}) WHERE visitors_count IS NOT NULL
"""

FILTER_REPORT_YEAR_SQL = f"""
SELECT page_id, table_idx, row_idx, visitors_count, visitors_year
FROM ({_parsed_sql(2023)}) WHERE visitors_count IS NOT NULL AND visitors_year = 2023
"""

FILTER_MIN_VISITORS_SQL = f"""
SELECT page_id, table_idx, row_idx, visitors_count, visitors_year
FROM ({_parsed_sql()}) WHERE visitors_count IS NOT NULL AND visitors_year = 2024 AND visitors_count > 1250000
"""

_CLEANED = f"""
SELECT page_id, table_idx, row_idx, cells[np + 1] AS name, {_strip_citations('cells[cp + 1]')} AS city,
       cells[kp + 1] AS country, visitors_count, visitors_year
FROM ({_parsed_sql()}) WHERE visitors_count IS NOT NULL AND visitors_year = 2024 AND visitors_count > 1250000
"""

CLEAN_ATTENDANCE_TABLE_SQL = _CLEANED

CLEANING_FUNNEL_SQL = f"""
SELECT page_id, table_idx, count(*) AS rows_in,
       count(*) FILTER (WHERE visitors_count IS NULL OR visitors_year <> 2024) AS rows_unparsed,
       count(*) FILTER (WHERE visitors_count IS NOT NULL AND visitors_year = 2024) AS rows_after_year,
       count(*) FILTER (WHERE visitors_count IS NOT NULL AND visitors_year = 2024
                        AND visitors_count > 1250000) AS rows_after_minimum
FROM ({_parsed_sql()}) GROUP BY page_id, table_idx
"""

UNPARSED_TEXT_CENSUS_SQL = f"""
SELECT raw, count(*) AS n_rows FROM ({_parsed_sql()})
WHERE visitors_count IS NULL AND visitors_year = 2024
GROUP BY raw ORDER BY n_rows DESC, raw ASC NULLS FIRST LIMIT 20
"""

HEADER_VARIANT_CENSUS_SQL = f"""
WITH t AS (SELECT page_id, table_idx, any_value(header) AS header, count(DISTINCT row_idx) AS n_rows,
                  any_value(mp) AS mp, any_value(np) AS np, any_value(cp) AS cp, any_value(kp) AS kp
           FROM ({_layout_sql()}) GROUP BY page_id, table_idx)
SELECT header, count(*) AS n_tables, sum(n_rows) AS n_rows,
       any_value({_norm_header('header[mp + 1]')}) AS measure_column,
       CAST(any_value(np) AS INTEGER) AS name_position, CAST(any_value(cp) AS INTEGER) AS city_position,
       CAST(any_value(kp) AS INTEGER) AS country_position
FROM t GROUP BY header
"""

DISTINCT_PLACE_KEYS_SQL = f"""
SELECT city, country, count(*) AS n_rows FROM ({_CLEANED})
WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city, country
"""

_ALIASED = f"""
WITH k AS ({DISTINCT_PLACE_KEYS_SQL}),
m AS (
  SELECT k.city, k.country, r.rule_id, r.target_city, r.target_country,
         row_number() OVER (PARTITION BY k.city, k.country ORDER BY r.priority, r.rule_id) AS rn
  FROM k JOIN place_rules r
    ON contains(lower(k.city), r.city_contains)
   AND (r.country_contains IS NULL OR contains(lower(k.country), r.country_contains))
)
SELECT k.city, k.country, m.rule_id, coalesce(m.target_city, k.city) AS lookup_city,
       coalesce(m.target_country, k.country) AS lookup_country
FROM k LEFT JOIN m ON k.city = m.city AND k.country = m.country AND m.rn = 1
"""

REWRITE_PLACE_ALIAS_SQL = _ALIASED

_PARTS = f"""
WITH a AS ({_ALIASED}),
pieces AS (
  SELECT city, country, lookup_country, p, {_utrim('string_split(lookup_city, \',\')[p]')} AS piece
  FROM a, range(1, len(string_split(lookup_city, ',')) + 1) r(p)
)
SELECT city, country, CAST(row_number() OVER (PARTITION BY city, country ORDER BY p) - 1 AS INTEGER) AS part_idx,
       piece AS part, lookup_country
FROM pieces WHERE piece <> ''
"""

SPLIT_COMPOUND_CITY_SQL = _PARTS

GAZETTEER_BEST_MATCH_SQL = f"""
SELECT {_norm_key('name')} AS name_key, {_norm_key('country')} AS country_key, count(*) AS records,
       max(population) FILTER (WHERE population > 0) AS population
FROM gazetteer GROUP BY 1, 2
"""

_LOOKUP = f"""
WITH pairs AS (SELECT DISTINCT part, lookup_country FROM ({_PARTS})),
g AS ({GAZETTEER_BEST_MATCH_SQL})
SELECT pairs.part, pairs.lookup_country,
       CASE WHEN g.name_key IS NOT NULL AND g.population IS NOT NULL THEN g.population END AS population,
       CASE WHEN g.name_key IS NULL THEN 'FETCH_ERROR' WHEN g.population IS NULL THEN 'NO_DATA_FOR_CITY'
            ELSE 'OK' END AS status
FROM pairs LEFT JOIN g ON g.name_key = {_norm_key('pairs.part')} AND g.country_key = {_norm_key('pairs.lookup_country')}
"""

LOOKUP_POPULATION_SQL = _LOOKUP

_RESOLVED = f"""
WITH k AS ({DISTINCT_PLACE_KEYS_SQL}),
p AS ({_PARTS}),
l AS ({_LOOKUP}),
pl AS (SELECT p.city, p.country, l.population, l.status FROM p JOIN l
       ON p.part = l.part AND p.lookup_country = l.lookup_country),
agg AS (SELECT city, country, count(*) AS n, max(population) FILTER (WHERE status = 'OK') AS best,
               any_value(status) AS s1, any_value(population) AS p1 FROM pl GROUP BY city, country)
SELECT k.city, k.country,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN NULL WHEN agg.n = 1 THEN agg.p1 ELSE agg.best END AS population,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN 'NO_DATA_FOR_COMPOUND_CITY' WHEN agg.n = 1 THEN agg.s1
            WHEN agg.best IS NOT NULL THEN 'OK' ELSE 'NO_DATA_FOR_COMPOUND_CITY' END AS status
FROM k LEFT JOIN agg ON k.city = agg.city AND k.country = agg.country
"""

RESOLVE_COMPOUND_CITY_SQL = _RESOLVED

_ENRICHED = f"""
WITH c AS ({_CLEANED}), r AS ({_RESOLVED})
SELECT c.*, CASE WHEN c.city IS NULL OR c.country IS NULL THEN NULL ELSE r.population END AS population,
       CASE WHEN c.city IS NULL OR c.country IS NULL THEN 'MISSING' ELSE r.status END AS status
FROM c LEFT JOIN r ON c.city = r.city AND c.country = r.country
"""

ENRICH_POPULATION_SQL = _ENRICHED

NULLIFY_LOOKUP_FAILURES_SQL = f"""
SELECT page_id, table_idx, row_idx, name, city, country, visitors_count, visitors_year,
       CASE WHEN status = 'OK' THEN population END AS population
FROM ({_ENRICHED})
"""

LOOKUP_FAILURES_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_rows, count(*) FILTER (WHERE status = 'OK') AS n_ok,
       count(*) FILTER (WHERE status = 'NO_DATA_FOR_CITY') AS n_no_data_for_city,
       count(*) FILTER (WHERE status = 'FETCH_ERROR') AS n_fetch_error,
       count(*) FILTER (WHERE status = 'NO_DATA_FOR_COMPOUND_CITY') AS n_no_data_for_compound,
       count(*) FILTER (WHERE status = 'MISSING') AS n_missing
FROM ({_ENRICHED}) GROUP BY country
"""

ENRICHMENT_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE status = 'OK') AS with_population,
       count(*) FILTER (WHERE status IN ('NO_DATA_FOR_CITY', 'FETCH_ERROR', 'NO_DATA_FOR_COMPOUND_CITY'))
         AS failure_code,
       count(*) FILTER (WHERE status = 'MISSING') AS no_value,
       count(*) FILTER (WHERE status <> 'OK') AS missing_total
FROM ({_ENRICHED})
"""

MISSING_POPULATION_KEYS_SQL = f"""
SELECT city, country, any_value(status) AS status, count(*) AS n_rows
FROM ({_ENRICHED}) WHERE population IS NULL GROUP BY city, country
"""

PLACE_KEY_CONFLICTS_SQL = f"""
SELECT {_norm_key('city')} AS city_key, {_norm_key('country')} AS country_key, count(*) AS n_spellings,
       sum(n_rows) AS n_rows, list_sort(list(city || '|' || country)) AS spellings
FROM ({DISTINCT_PLACE_KEYS_SQL}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

APPROX_TOP_CITIES_SQL = f"""
SELECT city, count(*) AS estimated_rows FROM ({_CLEANED}) WHERE city IS NOT NULL
GROUP BY city ORDER BY estimated_rows DESC, city LIMIT 10
"""

REPLAY_LOOKUP_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT request_id, query, attempt, requested_at, outcome, population FROM lookup_attempts),
s AS (SELECT query, arg_max(requested_at, (requested_at, request_id)) AS sequence_start,
             arg_max(request_id, (requested_at, request_id)) AS start_id
      FROM a WHERE attempt = 1 GROUP BY query),
seq AS (SELECT a.*, s.sequence_start FROM a JOIN s USING (query)
        WHERE a.attempt BETWEEN 1 AND 3
          AND ((a.attempt = 1 AND a.request_id = s.start_id)
               OR (a.attempt > 1 AND a.requested_at >= s.sequence_start))),
d AS (SELECT query, any_value(sequence_start) AS sequence_start, CAST(count(*) AS INTEGER) AS attempts_used,
             arg_min(outcome, (attempt, requested_at, request_id))
               FILTER (WHERE outcome IN ('ok', 'no_population')) AS d_outcome,
             arg_min_null(population, (attempt, requested_at, request_id))
               FILTER (WHERE outcome IN ('ok', 'no_population')) AS d_population
      FROM seq GROUP BY query)
SELECT query, sequence_start, attempts_used,
       CASE WHEN d_outcome IS NULL THEN 'FETCH_ERROR'
            WHEN d_outcome = 'ok' AND d_population > 0 THEN 'OK' ELSE 'NO_DATA_FOR_CITY' END AS status,
       CASE WHEN d_outcome = 'ok' AND d_population > 0 THEN d_population END AS population
FROM d
"""


def _whole(x: str, target: str) -> str:
    d = f"TRY_CAST({_utrim(x)} AS DECIMAL(38,18))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {target}) END"


READ_ENRICHED_BATCHES_SQL = f"""
SELECT batch_id, src_order, nullif(name, '') AS name, nullif(city, '') AS city, nullif(country, '') AS country,
       {_whole('visitors_count', 'BIGINT')} AS visitors_count, {_whole('visitors_year', 'INTEGER')} AS visitors_year,
       {_whole('population', 'BIGINT')} AS population, landed_at
FROM (SELECT DISTINCT * FROM enriched_batches)
"""

VALIDATE_ENRICHED_BATCHES_SQL = f"""
SELECT batch_id, src_order,
       CASE WHEN name IS NULL THEN 'missing_name' WHEN city IS NULL THEN 'missing_city'
            WHEN country IS NULL THEN 'missing_country' WHEN visitors_count IS NULL THEN 'missing_visitors_count'
            ELSE 'missing_visitors_year' END AS reason
FROM ({READ_ENRICHED_BATCHES_SQL})
WHERE name IS NULL OR city IS NULL OR country IS NULL OR visitors_count IS NULL OR visitors_year IS NULL
"""

_VALID = f"""
SELECT * FROM ({READ_ENRICHED_BATCHES_SQL})
WHERE name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND visitors_count IS NOT NULL
  AND visitors_year IS NOT NULL
"""

BATCH_DUPLICATE_MUSEUMS_SQL = f"""
SELECT batch_id, name, city, country, visitors_year, count(*) AS n_rows, min(src_order) AS first_src_order,
       count(DISTINCT visitors_count) AS n_counts
FROM ({_VALID}) GROUP BY batch_id, name, city, country, visitors_year HAVING count(*) >= 2
"""

LOAD_REPORT_SQL = f"""
WITH v AS ({_VALID}),
first_city AS (SELECT city, country FROM v GROUP BY city, country),
new_city AS (SELECT f.* FROM first_city f ANTI JOIN city_dim c ON c.name = f.city AND c.country = f.country),
keys AS (SELECT city, country, visitors_year, name FROM v GROUP BY ALL),
ids AS (SELECT name, country, min(id) AS city_id FROM city_dim GROUP BY name, country),
new_fact AS (SELECT k.* FROM keys k LEFT JOIN ids ON ids.name = k.city AND ids.country = k.country
             WHERE ids.city_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM museum_fact m WHERE m.city_id = ids.city_id
                               AND m.visitors_year = k.visitors_year AND m.name = k.name))
SELECT (SELECT count(*) FROM (SELECT DISTINCT batch_id, src_order FROM enriched_batches)) AS rows_read,
       (SELECT count(*) FROM ({VALIDATE_ENRICHED_BATCHES_SQL})) AS rows_rejected,
       (SELECT count(*) FROM new_city) AS cities_added,
       (SELECT count(*) FROM new_fact) AS museums_added,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM new_fact) AS rows_not_added
"""

_LOAD_ORDERED = f"""
WITH v AS ({_VALID}),
ids AS (SELECT name, country, min(id) AS city_id FROM city_dim GROUP BY name, country),
firsts AS (SELECT city, country, visitors_year, name,
                  arg_min(visitors_count, (batch_id, src_order)) AS first_count,
                  min((batch_id, src_order)) AS first_pos
           FROM v GROUP BY city, country, visitors_year, name),
existing AS (SELECT city_id, visitors_year, name, arg_min(visitors_count, id) AS kept
             FROM museum_fact GROUP BY city_id, visitors_year, name)
SELECT v.*, f.first_count, f.first_pos, e.kept AS existing_count
FROM v JOIN firsts f USING (city, country, visitors_year, name)
LEFT JOIN ids ON ids.name = v.city AND ids.country = v.country
LEFT JOIN existing e ON e.city_id = ids.city_id AND e.visitors_year = v.visitors_year AND e.name = v.name
"""

IGNORED_COUNT_CHANGES_SQL = f"""
SELECT batch_id, src_order, name, city, country, visitors_year, coalesce(existing_count, first_count) AS kept_count,
       visitors_count AS ignored_count
FROM ({_LOAD_ORDERED})
WHERE NOT (existing_count IS NULL AND (batch_id, src_order) = first_pos)
  AND visitors_count <> coalesce(existing_count, first_count)
"""

NEW_CITIES_WITHOUT_IDS_SQL = f"""
WITH v AS ({_VALID})
SELECT city AS name, country, arg_min_null(population, (batch_id, src_order)) AS population
FROM v WHERE NOT EXISTS (SELECT 1 FROM city_dim c WHERE c.name = v.city AND c.country = v.country)
GROUP BY city, country
"""

NEW_FACTS_WITHOUT_IDS_SQL = f"""
SELECT name, first_count AS visitors_count, visitors_year, city AS city_name, country AS city_country
FROM ({_LOAD_ORDERED}) WHERE existing_count IS NULL AND (batch_id, src_order) = first_pos
"""

MUSEUM_CITY_LISTING_SQL = """
SELECT m.name AS museum_name, m.visitors_count, nullif(c.name, '') AS city_name, c.population
FROM museum_fact m JOIN city_dim c ON m.city_id = c.id
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({MUSEUM_CITY_LISTING_SQL})
ORDER BY visitors_count DESC, museum_name ASC NULLS LAST, city_name ASC NULLS LAST, population DESC NULLS LAST
LIMIT 10
"""

MODEL_FEATURES_SQL = """
SELECT m.id, c.population, m.visitors_count FROM museum_fact m JOIN city_dim c ON m.city_id = c.id
WHERE c.population IS NOT NULL AND m.visitors_count IS NOT NULL
"""

_FIT = """
count(*) AS n_rows,
CASE WHEN var_pop(population::DOUBLE) = 0 THEN 0.0
     ELSE covar_pop(population::DOUBLE, visitors_count::DOUBLE) / var_pop(population::DOUBLE) END AS slope,
avg(visitors_count::DOUBLE) - CASE WHEN var_pop(population::DOUBLE) = 0 THEN 0.0
     ELSE covar_pop(population::DOUBLE, visitors_count::DOUBLE) / var_pop(population::DOUBLE) END
     * avg(population::DOUBLE) AS intercept
"""

FIT_OLS_SQL = f"SELECT {_FIT} FROM ({MODEL_FEATURES_SQL}) HAVING count(*) >= 2"

_R2_IN_SAMPLE = """
CASE WHEN var_pop(visitors_count::DOUBLE) = 0 THEN 1.0 WHEN var_pop(population::DOUBLE) = 0 THEN 0.0
     ELSE 1 - sum(power(visitors_count - ({slope} * population + {intercept}), 2))
              / (var_pop(visitors_count::DOUBLE) * count(*)) END
"""


def _fit_by(group: str, extra_join: str, extra_cols: str) -> str:
    return f"""
WITH f AS (SELECT m.id, c.population, m.visitors_count{extra_cols}
           FROM museum_fact m JOIN city_dim c ON m.city_id = c.id {extra_join}
           WHERE c.population IS NOT NULL AND m.visitors_count IS NOT NULL),
fit AS (SELECT {group}, {_FIT} FROM f GROUP BY {group} HAVING count(*) >= 2)
SELECT fit.{group}, any_value(fit.n_rows) AS n_rows, any_value(fit.slope) AS slope,
       any_value(fit.intercept) AS intercept,
       CASE WHEN var_pop(f.visitors_count::DOUBLE) = 0 THEN 1.0 WHEN var_pop(f.population::DOUBLE) = 0 THEN 0.0
            ELSE 1 - sum(power(f.visitors_count - (fit.slope * f.population + fit.intercept), 2))
                     / (var_pop(f.visitors_count::DOUBLE) * count(*)) END AS r2
FROM fit JOIN f USING ({group}) GROUP BY fit.{group}
"""


FIT_OLS_BY_COUNTRY_SQL = _fit_by("country", "", ", c.country")
FIT_OLS_BY_YEAR_SQL = _fit_by("visitors_year", "", ", m.visitors_year")

GRADE_R2_SQL = f"""
SELECT country, r2, CASE WHEN r2 IS NULL OR isnan(r2) THEN 'CATASTROPHIC :(' WHEN r2 > 0.8 THEN 'Good'
                         WHEN r2 > 0.5 THEN 'Moderate' WHEN r2 > 0.2 THEN 'Low' WHEN r2 >= 0 THEN 'Terrible'
                         ELSE 'CATASTROPHIC :(' END AS grade
FROM ({FIT_OLS_BY_COUNTRY_SQL})
"""

_PREDICTED = f"""
WITH f AS ({MODEL_FEATURES_SQL}), m AS ({FIT_OLS_SQL})
SELECT f.id, f.population, f.visitors_count AS actual,
       greatest(0.0, m.slope * f.population + m.intercept) AS predicted
FROM f, m
"""

PREDICT_VISITORS_SQL = f"""
SELECT id, population, actual, predicted, CAST(round_even(predicted, 0) AS BIGINT) AS predicted_rounded
FROM ({_PREDICTED})
"""

RESIDUALS_SQL = f"SELECT id, predicted, actual - predicted AS residual FROM ({_PREDICTED})"

REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS n_rows,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual::DOUBLE) = 0 THEN CASE WHEN sum(power(actual - predicted, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(power(actual - predicted, 2)) / (var_pop(actual::DOUBLE) * count(*)) END AS r2,
       avg(abs(actual - predicted)) AS mae, avg(power(actual - predicted, 2)) AS mse,
       sqrt(avg(power(actual - predicted, 2))) AS rmse
FROM ({_PREDICTED}) HAVING count(*) > 0
"""

RESIDUAL_OUTLIERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(actual - predicted) DESC, p.id) AS INTEGER) AS rank, p.id, m.name,
       p.population, p.actual, p.predicted, p.actual - p.predicted AS residual
FROM ({_PREDICTED}) p LEFT JOIN museum_fact m ON m.id = p.id
ORDER BY rank LIMIT 20
"""

FIT_SERIES_SQL = f"""
WITH p AS ({_PREDICTED}),
b AS (SELECT min(population)::DOUBLE AS xmin, max(population)::DOUBLE AS xmax,
             least(min(actual)::DOUBLE, min(predicted)) AS ymin,
             greatest(max(actual)::DOUBLE, max(predicted)) AS ymax FROM p)
SELECT p.id, CAST(row_number() OVER (ORDER BY p.population, p.id) AS INTEGER) AS position, p.population,
       p.actual, p.predicted AS fitted,
       b.xmin - 0.1 * (b.xmax - b.xmin) AS x_low, b.xmax + 0.1 * (b.xmax - b.xmin) AS x_high,
       greatest(0.0, b.ymin - 0.1 * (b.ymax - b.ymin)) AS y_low, b.ymax + 0.1 * (b.ymax - b.ymin) AS y_high
FROM p, b
"""

PROFILE_COLUMNS_SQL = f"""
WITH f AS ({MODEL_FEATURES_SQL}),
u AS (SELECT 'population' AS column_name, population::DOUBLE AS v FROM f
      UNION ALL SELECT 'visitors_count', visitors_count::DOUBLE FROM f)
SELECT column_name, 'bigint' AS data_type, count(v) AS non_null, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
"""

CITY_VISITOR_TOTALS_SQL = """
SELECT c.id AS city_id, c.name AS city_name, c.country, c.population, m.visitors_year,
       count(*) AS n_museums, sum(m.visitors_count) AS total_visitors
FROM museum_fact m JOIN city_dim c ON m.city_id = c.id
GROUP BY c.id, c.name, c.country, c.population, m.visitors_year
"""

COUNTRY_ATTENDANCE_SUMMARY_SQL = """
SELECT c.country, m.visitors_year, count(*) AS n_museums, count(DISTINCT m.city_id) AS n_cities,
       sum(m.visitors_count) AS total_visitors, avg(m.visitors_count)::DOUBLE AS mean_visitors,
       max(m.visitors_count) AS max_visitors
FROM museum_fact m JOIN city_dim c ON m.city_id = c.id GROUP BY c.country, m.visitors_year
"""

TOP_MUSEUMS_BY_VISITORS_SQL = """
WITH r AS (SELECT m.*, CAST(row_number() OVER (PARTITION BY visitors_year
                                               ORDER BY visitors_count DESC, name, id) AS INTEGER) AS rank
           FROM museum_fact m WHERE visitors_count IS NOT NULL)
SELECT r.visitors_year, r.rank, r.id, r.name, r.visitors_count, c.name AS city_name
FROM r LEFT JOIN city_dim c ON c.id = r.city_id WHERE r.rank <= 10
"""

MUSEUM_YEAR_CHANGE_SQL = """
WITH one AS (SELECT city_id, name, visitors_year, arg_min(visitors_count, id) AS visitors_count
             FROM museum_fact GROUP BY city_id, name, visitors_year)
SELECT a.city_id, a.name, a.visitors_year, a.visitors_count, b.visitors_count AS previous_count,
       a.visitors_count - b.visitors_count AS change,
       CASE WHEN b.visitors_count <> 0
            THEN (a.visitors_count - b.visitors_count)::DOUBLE / b.visitors_count::DOUBLE * 100 END AS change_pct
FROM one a JOIN one b ON a.city_id = b.city_id AND a.name = b.name AND a.visitors_year = b.visitors_year + 1
"""

CONSTRAINT_AUDIT_SQL = """
WITH
cpk AS (SELECT id, count(*) AS n FROM city_dim GROUP BY id HAVING count(*) > 1 OR id IS NULL),
cun AS (SELECT country, name, count(*) AS n FROM city_dim GROUP BY country, name HAVING count(*) > 1),
mpk AS (SELECT id, count(*) AS n FROM museum_fact GROUP BY id HAVING count(*) > 1 OR id IS NULL),
mun AS (SELECT city_id, visitors_year, name, count(*) AS n FROM museum_fact
        GROUP BY city_id, visitors_year, name HAVING count(*) > 1),
mfk AS (SELECT city_id, count(*) AS n FROM museum_fact m WHERE city_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM city_dim c WHERE c.id = m.city_id) GROUP BY city_id)
SELECT 'city_dim' AS table_name, 'pk' AS check_name, coalesce(sum(n), 0)::BIGINT AS violating_rows,
       count(*) AS violating_keys FROM cpk
UNION ALL SELECT 'city_dim', 'unique', coalesce(sum(n), 0)::BIGINT, count(*) FROM cun
UNION ALL SELECT 'city_dim', 'not_null', count(*) FILTER (WHERE name IS NULL OR country IS NULL),
                 count(*) FILTER (WHERE name IS NULL OR country IS NULL) FROM city_dim
UNION ALL SELECT 'museum_fact', 'pk', coalesce(sum(n), 0)::BIGINT, count(*) FROM mpk
UNION ALL SELECT 'museum_fact', 'unique', coalesce(sum(n), 0)::BIGINT, count(*) FROM mun
UNION ALL SELECT 'museum_fact', 'not_null',
                 count(*) FILTER (WHERE name IS NULL OR visitors_count IS NULL OR visitors_year IS NULL
                                  OR city_id IS NULL),
                 count(*) FILTER (WHERE name IS NULL OR visitors_count IS NULL OR visitors_year IS NULL
                                  OR city_id IS NULL) FROM museum_fact
UNION ALL SELECT 'museum_fact', 'fk', coalesce(sum(n), 0)::BIGINT, count(*) FROM mfk
"""

_PAYLOAD = """
SELECT response_id, page_id, fetched_at, status_code, body,
       json_valid(body) AS ok_json,
       CASE WHEN json_valid(body) THEN json_type(body, '/parse/text/*') END AS html_type,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '/parse/text/*') END AS html_text,
       CASE WHEN json_valid(body) THEN json_exists(body, '$.error') END AS has_error
FROM api_responses
"""

API_PAYLOAD_HTML_SQL = f"""
SELECT response_id, page_id, fetched_at,
       CASE WHEN status_code = 200 AND html_type = 'VARCHAR' THEN html_text END AS html
FROM ({_PAYLOAD})
"""

LATEST_PAGE_RESPONSE_SQL = f"""
SELECT page_id, arg_max(response_id, (fetched_at, response_id)) AS response_id,
       max(fetched_at) AS fetched_at, arg_max(html, (fetched_at, response_id)) AS html
FROM ({API_PAYLOAD_HTML_SQL}) WHERE html IS NOT NULL GROUP BY page_id
"""

RESPONSE_STATUS_REPORT_SQL = f"""
WITH c AS (
  SELECT page_id,
         CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'http_error'
              WHEN body IS NULL OR body = '' THEN 'empty_body'
              WHEN NOT ok_json THEN 'bad_json'
              WHEN has_error THEN 'api_error'
              WHEN html_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_html'
              ELSE 'ok' END AS outcome
  FROM ({_PAYLOAD})),
k AS (SELECT * FROM (VALUES ('http_error'), ('empty_body'), ('bad_json'), ('api_error'), ('missing_html'),
                            ('ok')) v(outcome))
SELECT k.outcome, count(c.outcome) AS n_responses, count(DISTINCT c.page_id) AS n_pages
FROM k LEFT JOIN c ON c.outcome = k.outcome GROUP BY k.outcome
"""

LOOKUP_OUTCOME_SUMMARY_SQL = f"""
SELECT status, count(*) AS n_queries, avg(attempts_used)::DOUBLE AS mean_attempts, max(attempts_used) AS max_attempts,
       count(population) AS n_with_population
FROM ({REPLAY_LOOKUP_ATTEMPTS_SQL}) GROUP BY status
"""

AMBIGUOUS_GAZETTEER_PLACES_SQL = f"""
SELECT {_norm_key('name')} AS name_key, {_norm_key('country')} AS country_key, count(*) AS records,
       count(*) FILTER (WHERE population > 0) AS n_positive,
       min(population) FILTER (WHERE population > 0) AS min_population,
       max(population) FILTER (WHERE population > 0) AS max_population,
       count(DISTINCT name) AS n_spellings
FROM gazetteer GROUP BY 1, 2 HAVING count(*) >= 2
"""

PAGE_REFETCH_CHANGES_SQL = f"""
SELECT page_id, count(*) AS n_fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS latest_fetched_at,
       arg_max(response_id, (fetched_at, response_id)) AS latest_response_id,
       count(DISTINCT sha256(html)) AS n_versions, count(DISTINCT sha256(html)) > 1 AS html_changed
FROM ({API_PAYLOAD_HTML_SQL}) WHERE html IS NOT NULL GROUP BY page_id HAVING count(*) >= 2
"""

MUSEUM_NAME_CONFLICTS_SQL = f"""
SELECT city_id, visitors_year, {_norm_key('name')} AS name_key, count(*) AS n_facts,
       count(DISTINCT name) AS n_spellings, list_sort(list(DISTINCT name)) AS spellings
FROM museum_fact GROUP BY 1, 2, 3 HAVING count(DISTINCT name) >= 2
"""

_METRO_PLACES = f"""
keyed AS (
  SELECT {_norm_key('name')} AS nk, {_norm_key('country')} AS ck, geo_id, latitude AS lat, longitude AS lon, population, feature_code
  FROM gazetteer WHERE population > 0),
centres AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY nk, ck ORDER BY population DESC, geo_id) = 1),
places AS (SELECT * FROM keyed WHERE feature_code NOT IN ('PPLX', 'ADM2')
           QUALIFY row_number() OVER (PARTITION BY nk, ck ORDER BY population DESC, geo_id) = 1),
cities AS (SELECT id, {_norm_key('name')} AS nk, {_norm_key('country')} AS ck FROM city_dim),
areas AS (
  SELECT c.id, count(p.nk) AS n_neighbours, any_value(m.population) + coalesce(sum(p.population), 0) AS metro_population
  FROM cities c LEFT JOIN centres m USING (nk, ck)
  LEFT JOIN places p ON (p.nk <> m.nk OR p.ck <> m.ck) AND 2 * 6371 * asin(least(1, sqrt(
    sin(radians(p.lat - m.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(m.lat)) * sin(radians(p.lon - m.lon) / 2) ** 2))) <= 50
  GROUP BY c.id)"""

METRO_AREA_POPULATION_SQL = f"WITH {_METRO_PLACES} SELECT id, n_neighbours, CAST(metro_population AS BIGINT) FROM areas"

METRO_MODEL_JOB_SQL = f"""
WITH {_METRO_PLACES},
features AS (
  SELECT m.visitors_count::DOUBLE AS y, c.population::DOUBLE AS city, a.metro_population::DOUBLE AS metro
  FROM museum_fact m JOIN city_dim c ON m.city_id = c.id JOIN areas a ON a.id = c.id
  WHERE c.population IS NOT NULL AND a.metro_population IS NOT NULL),
both_ AS (SELECT 'city' AS predictor, city AS x, y FROM features UNION ALL SELECT 'metro', metro, y FROM features),
fits AS (SELECT predictor, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
         FROM both_ GROUP BY predictor HAVING count(*) >= 2)
SELECT predictor, n, any_value(slope), any_value(intercept), any_value(r2), avg(abs(y - slope * x - intercept))
FROM both_ JOIN fits USING (predictor) GROUP BY predictor, n
"""

WAREHOUSE_REPAIR_JOB_SQL = """
WITH cities AS (
  SELECT country, name, min(id) AS id, arg_min(population, id) FILTER (WHERE population IS NOT NULL) AS population
  FROM city_dim GROUP BY country, name),
moved AS (
  SELECT m.id, m.name, m.visitors_count, m.visitors_year, c.id AS city_id, c.population
  FROM museum_fact m JOIN city_dim d ON d.id = m.city_id JOIN cities c ON c.country = d.country AND c.name = d.name)
SELECT * FROM moved QUALIFY row_number() OVER (PARTITION BY city_id, visitors_year, name ORDER BY id) = 1
"""

# The lookup of other place keys than those of the cleaned rows.
_STORED_KEYS = "SELECT DISTINCT name AS city, country FROM city_dim WHERE population IS NULL"
CITY_POPULATION_BACKFILL_JOB_SQL = f"""
SELECT d.id, d.name, d.country, r.population, r.status
FROM city_dim d JOIN ({_RESOLVED.replace(DISTINCT_PLACE_KEYS_SQL, _STORED_KEYS)}) r ON r.city = d.name AND r.country = d.country
WHERE d.population IS NULL
"""

_TABLE_NAMES = f"list_transform(header, lambda h: {_norm_header('h')})"
_TABLE_PLACES = f"""
SELECT DISTINCT page_id, table_idx, row_idx, {_strip_citations(f"cells[list_position({_TABLE_NAMES}, 'city')]")} AS city,
       cells[list_position({_TABLE_NAMES}, 'country')] AS country
FROM raw_rows
"""
_TABLE_KEYS = f"SELECT DISTINCT city, country FROM ({_TABLE_PLACES}) WHERE city IS NOT NULL AND country IS NOT NULL"
ENRICH_EXTRACTED_TABLES_SQL = f"""
SELECT t.*, r.population, coalesce(r.status, 'MISSING') AS status
FROM ({_TABLE_PLACES}) t LEFT JOIN ({_RESOLVED.replace(DISTINCT_PLACE_KEYS_SQL, _TABLE_KEYS)}) r
ON r.city = t.city AND r.country = t.country
"""

ATTENDANCE_HISTORY_JOB_SQL = f"""
WITH counting AS (
  SELECT * FROM ({_VALID})
  QUALIFY row_number() OVER (PARTITION BY name, city, country, visitors_year, landed_at ORDER BY batch_id DESC, src_order DESC) = 1),
starts AS (
  SELECT * FROM counting QUALIFY visitors_count IS DISTINCT FROM
    lag(visitors_count) OVER (PARTITION BY name, city, country, visitors_year ORDER BY landed_at))
SELECT name, city, country, visitors_year, row_number() OVER w AS version, visitors_count, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY name, city, country, visitors_year ORDER BY landed_at)
"""

LEAVE_COUNTRY_OUT_SCORE_SQL = """
WITH f AS (SELECT c.country, c.population::DOUBLE AS x, m.visitors_count::DOUBLE AS y
           FROM museum_fact m JOIN city_dim c ON c.id = m.city_id WHERE c.population IS NOT NULL),
fits AS (
  SELECT k.country, count(f.x) AS n_train, CASE WHEN var_pop(f.x) = 0 THEN 0 ELSE covar_pop(f.y, f.x) / var_pop(f.x) END AS slope,
         avg(f.y) - CASE WHEN var_pop(f.x) = 0 THEN 0 ELSE covar_pop(f.y, f.x) / var_pop(f.x) END * avg(f.x) AS intercept
  FROM (SELECT DISTINCT country FROM f) k LEFT JOIN f ON f.country <> k.country GROUP BY k.country)
SELECT country, n_train, count(*) AS n_test, slope, intercept, avg(abs(y - slope * x - intercept)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - slope * x - intercept) ** 2) = 0 THEN 1 ELSE 0 END
            ELSE 1 - sum((y - slope * x - intercept) ** 2) / (var_pop(y) * count(*)) END AS r2
FROM f JOIN fits USING (country) GROUP BY country, n_train, slope, intercept
"""

MUSEUM_CITY_YEAR_HISTORY_SQL = """
WITH yearly AS (SELECT city_id, name, visitors_year AS y, arg_min(visitors_count, id) AS n FROM museum_fact GROUP BY ALL)
SELECT h.city_id, h.name, any_value(c.name), any_value(c.country), max(n) FILTER (WHERE y = 2022), max(n) FILTER (WHERE y = 2023),
       max(n) FILTER (WHERE y = 2024), coalesce(list((y, n) ORDER BY y) FILTER (WHERE y NOT IN (2022, 2023, 2024)), [])
FROM yearly h LEFT JOIN city_dim c ON c.id = h.city_id GROUP BY h.city_id, h.name
"""

_CELL_TEXTS = ", ".join(f"coalesce({_strip_citations(f'cells[{p} + 1]')}, '') AS {c}" for p, c in (("np", "name"), ("cp", "city"), ("kp", "country")))
_LISTED = f"""
SELECT page_id, table_idx, row_idx, r.fetched_at, visitors_count, {_CELL_TEXTS}
FROM ({_parsed_sql()}) JOIN (SELECT DISTINCT page_id, table_idx, row_idx, fetched_at FROM raw_rows) r USING (page_id, table_idx, row_idx)
WHERE visitors_count IS NOT NULL
"""
_NEWEST_LISTINGS = f"""
SELECT lower(name) AS name_key, lower(city) AS city_key, lower(country) AS country_key,
       max((fetched_at, page_id, table_idx, row_idx, name, city, country, visitors_count)) AS newest,
       count(DISTINCT page_id) AS n_pages, min(visitors_count) AS min_count, max(visitors_count) AS max_count
FROM ({_LISTED}) WHERE name <> '' GROUP BY ALL
"""
ATTENDANCE_MASTER_LIST_JOB_SQL = f"""
SELECT newest[5] AS name, newest[6] AS city, newest[7] AS country, newest[8] AS visitors_count, n_pages, min_count, max_count
FROM ({_NEWEST_LISTINGS}) WHERE newest[8] > 1250000
"""

_KEY_TEXTS = ", ".join(f"lower(coalesce({_strip_citations(c)}, '')) AS {c}_key" for c in ("name", "city", "country"))
ATTENDANCE_RECONCILIATION_JOB_SQL = f"""
WITH pages AS (SELECT name_key, city_key, country_key, newest[8] AS pages_count FROM ({_NEWEST_LISTINGS})),
batches AS (SELECT {_KEY_TEXTS}, arg_max(visitors_count, (landed_at, batch_id, src_order)) AS batches_count
            FROM ({_VALID}) WHERE visitors_year = 2024 GROUP BY ALL),
stored AS (SELECT {_KEY_TEXTS}, arg_min(visitors_count, id) AS warehouse_count
           FROM (SELECT m.id, m.name, m.visitors_count, c.name AS city, c.country FROM museum_fact m JOIN city_dim c ON c.id = m.city_id
                 WHERE visitors_year = 2024) GROUP BY ALL)
SELECT *, CAST((pages_count IS NOT NULL)::INT + (batches_count IS NOT NULL)::INT + (warehouse_count IS NOT NULL)::INT AS INTEGER),
       greatest(pages_count, batches_count, warehouse_count) - least(pages_count, batches_count, warehouse_count)
FROM pages FULL JOIN batches USING (name_key, city_key, country_key) FULL JOIN stored USING (name_key, city_key, country_key)
WHERE name_key <> ''
"""

_WANTED_KEYS = "SELECT city, country, count(*) AS n_keys FROM lookup_keys WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY ALL"
WANTED_POPULATIONS_JOB_SQL = f"""
WITH keys AS ({_WANTED_KEYS}),
answers AS (SELECT query, population FROM ({REPLAY_LOOKUP_ATTEMPTS_SQL}) WHERE status = 'OK'),
parts AS (
  SELECT p.city, p.country, coalesce(a.population, l.population) AS population, a.population IS NOT NULL AS service,
         CASE WHEN a.population IS NOT NULL THEN 'OK' ELSE l.status END AS status
  FROM ({_PARTS.replace(DISTINCT_PLACE_KEYS_SQL, _WANTED_KEYS)}) p
  JOIN ({_LOOKUP.replace(DISTINCT_PLACE_KEYS_SQL, _WANTED_KEYS)}) l ON l.part = p.part AND l.lookup_country = p.lookup_country
  LEFT JOIN answers a ON a.query = p.part || ', ' || p.lookup_country),
best AS (SELECT city, country, count(*) AS n, any_value(status) AS one, max((population, service)) FILTER (WHERE population IS NOT NULL) AS top
         FROM parts GROUP BY ALL)
SELECT k.city, k.country, k.n_keys, CASE WHEN top IS NOT NULL THEN 'OK' WHEN n = 1 THEN one ELSE 'NO_DATA_FOR_COMPOUND_CITY' END AS status,
       top[1] AS population, CASE WHEN top[2] THEN 'service' WHEN top IS NOT NULL THEN 'gazetteer' END AS source
FROM keys k LEFT JOIN best b ON b.city = k.city AND b.country = k.country
"""

VISITOR_ESTIMATES_JOB_SQL = f"""
WITH f AS (SELECT c.population::DOUBLE AS x, m.visitors_count::DOUBLE AS y FROM museum_fact m JOIN city_dim c ON c.id = m.city_id
           WHERE c.population IS NOT NULL),
fit AS (SELECT count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(x) AS mx, var_pop(x) * count(*) AS sxx,
               min(x) AS low, max(x) AS high FROM f),
s AS (SELECT sqrt(sum((y - b * x - a) ** 2) / (any_value(n) - 2)) AS s FROM f, fit),
stored AS (SELECT {_norm_key('c.name')} AS nk, {_norm_key('c.country')} AS ck, count(DISTINCT m.name) AS n
           FROM museum_fact m JOIN city_dim c ON c.id = m.city_id GROUP BY ALL)
SELECT g.name_key, g.country_key, g.population, coalesce(stored.n, 0), greatest(0, b * g.population + a),
       s * sqrt(1 + 1 / fit.n + (g.population - mx) ** 2 / sxx), g.population NOT BETWEEN low AND high
FROM ({GAZETTEER_BEST_MATCH_SQL}) g LEFT JOIN stored ON nk = g.name_key AND ck = g.country_key, fit, s WHERE g.population IS NOT NULL
"""

ORACLE_SQL = {
    "attendance_reconciliation_job": ATTENDANCE_RECONCILIATION_JOB_SQL,
    "wanted_populations_job": WANTED_POPULATIONS_JOB_SQL,
    "visitor_estimates_job": VISITOR_ESTIMATES_JOB_SQL,
    "warehouse_repair_job": WAREHOUSE_REPAIR_JOB_SQL,
    "city_population_backfill_job": CITY_POPULATION_BACKFILL_JOB_SQL,
    "enrich_extracted_tables": ENRICH_EXTRACTED_TABLES_SQL,
    "attendance_history_job": ATTENDANCE_HISTORY_JOB_SQL,
    "leave_country_out_score": LEAVE_COUNTRY_OUT_SCORE_SQL,
    "museum_city_year_history": MUSEUM_CITY_YEAR_HISTORY_SQL,
    "attendance_master_list_job": ATTENDANCE_MASTER_LIST_JOB_SQL,
    "metro_area_population": METRO_AREA_POPULATION_SQL,
    "metro_model_job": METRO_MODEL_JOB_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "resolve_measure_column": RESOLVE_MEASURE_COLUMN_SQL,
    "select_canonical_columns": SELECT_CANONICAL_COLUMNS_SQL,
    "strip_citations": STRIP_CITATIONS_SQL,
    "parse_report_year": PARSE_REPORT_YEAR_SQL,
    "parse_visitor_count": PARSE_VISITOR_COUNT_SQL,
    "drop_unparsed_counts": DROP_UNPARSED_COUNTS_SQL,
    "filter_report_year": FILTER_REPORT_YEAR_SQL,
    "filter_min_visitors": FILTER_MIN_VISITORS_SQL,
    "clean_attendance_table": CLEAN_ATTENDANCE_TABLE_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "unparsed_text_census": UNPARSED_TEXT_CENSUS_SQL,
    "header_variant_census": HEADER_VARIANT_CENSUS_SQL,
    "distinct_place_keys": DISTINCT_PLACE_KEYS_SQL,
    "rewrite_place_alias": REWRITE_PLACE_ALIAS_SQL,
    "split_compound_city": SPLIT_COMPOUND_CITY_SQL,
    "gazetteer_best_match": GAZETTEER_BEST_MATCH_SQL,
    "lookup_population": LOOKUP_POPULATION_SQL,
    "resolve_compound_city": RESOLVE_COMPOUND_CITY_SQL,
    "enrich_population": ENRICH_POPULATION_SQL,
    "nullify_lookup_failures": NULLIFY_LOOKUP_FAILURES_SQL,
    "lookup_failures_by_country": LOOKUP_FAILURES_BY_COUNTRY_SQL,
    "enrichment_summary": ENRICHMENT_SUMMARY_SQL,
    "missing_population_keys": MISSING_POPULATION_KEYS_SQL,
    "place_key_conflicts": PLACE_KEY_CONFLICTS_SQL,
    "approx_top_cities": APPROX_TOP_CITIES_SQL,
    "replay_lookup_attempts": REPLAY_LOOKUP_ATTEMPTS_SQL,
    "read_enriched_batches": READ_ENRICHED_BATCHES_SQL,
    "validate_enriched_batches": VALIDATE_ENRICHED_BATCHES_SQL,
    "batch_duplicate_museums": BATCH_DUPLICATE_MUSEUMS_SQL,
    "load_report": LOAD_REPORT_SQL,
    "museum_city_listing": MUSEUM_CITY_LISTING_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "model_features": MODEL_FEATURES_SQL,
    "fit_ols": FIT_OLS_SQL,
    "fit_ols_by_country": FIT_OLS_BY_COUNTRY_SQL,
    "fit_ols_by_year": FIT_OLS_BY_YEAR_SQL,
    "predict_visitors": PREDICT_VISITORS_SQL,
    "residuals": RESIDUALS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "residual_outliers": RESIDUAL_OUTLIERS_SQL,
    "fit_series": FIT_SERIES_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "city_visitor_totals": CITY_VISITOR_TOTALS_SQL,
    "country_attendance_summary": COUNTRY_ATTENDANCE_SUMMARY_SQL,
    "top_museums_by_visitors": TOP_MUSEUMS_BY_VISITORS_SQL,
    "museum_year_change": MUSEUM_YEAR_CHANGE_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "lookup_outcome_summary": LOOKUP_OUTCOME_SUMMARY_SQL,
    "ignored_count_changes": IGNORED_COUNT_CHANGES_SQL,
    "ambiguous_gazetteer_places": AMBIGUOUS_GAZETTEER_PLACES_SQL,
    "museum_name_conflicts": MUSEUM_NAME_CONFLICTS_SQL,
}
