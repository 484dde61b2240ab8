"""One directory of museums from the many pages that list them.

Museums are compared by name, city and country without citation markers, outer white space and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.quantity import DEFAULT_YEAR
from atrium.functions.text import strip_citations
from atrium.operators.cleaning import DEFAULT_MINIMUM, parsed_rows
from atrium.operators.extraction import chosen_tables, html_table_records, page_tables
from atrium.operators.headers import ROLE_TARGETS, ROW_KEY
from atrium.session import materialize

MUSEUM_KEY = [f"{role}_key" for role in ROLE_TARGETS]


def with_museum_key(rows: DataFrame) -> DataFrame:
    """``rows`` with cleaned name, city and country (NULL as empty text) and their keys; rows without a name go."""
    clean = rows.withColumns({c: F.coalesce(strip_citations(c), F.lit("")) for c in ROLE_TARGETS}).filter("name != ''")
    return clean.withColumns({key: F.lower(c) for key, c in zip(MUSEUM_KEY, ROLE_TARGETS)})


def listed_museums(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every extracted row with a count for ``year``, as a museum with its key."""
    counted = parsed_rows(raw, year).filter(F.col("visitors_count").isNotNull())
    cells = [F.get(F.col("cells"), F.col(f"{role}_position")).alias(role) for role in ROLE_TARGETS]
    return with_museum_key(counted.select(*ROW_KEY, "fetched_at", "visitors_count", *cells))


def newest_listings(listed: DataFrame) -> DataFrame:
    """One row per museum: the texts and count of its newest row, on how many pages it stands, and its range of counts.

    The newest row has the latest fetched_at, then the largest page_id, table_idx and row_idx.  Rows are first
    gathered per museum and page, so a museum that very many pages list isn't gathered in one task.
    """
    newest = F.struct("fetched_at", *ROW_KEY, *ROLE_TARGETS, "visitors_count")
    per_page = listed.groupBy(*MUSEUM_KEY, "page_id").agg(
        F.max(newest).alias("newest"), F.min("visitors_count").alias("low"), F.max("visitors_count").alias("high"))
    return per_page.groupBy(*MUSEUM_KEY).agg(
        F.max("newest").alias("newest"), F.count("*").alias("n_pages"), F.min("low").alias("min_count"),
        F.max("high").alias("max_count")).select(
        *MUSEUM_KEY, *[f"newest.{c}" for c in (*ROLE_TARGETS, "visitors_count")], "n_pages", "min_count", "max_count")


def master_list(raw: DataFrame, year: int = DEFAULT_YEAR, minimum: int = DEFAULT_MINIMUM) -> DataFrame:
    """The museums whose newest count for ``year`` is above ``minimum``."""
    return newest_listings(listed_museums(raw, year)).filter(F.col("visitors_count") > minimum).drop(*MUSEUM_KEY)


def reconcile_counts(raw: DataFrame, valid: DataFrame, cities: DataFrame, museums: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each museum's count for ``year`` on web pages, in landed batches and in the warehouse, and how far they differ.

    Pages give a museum's newest row, batches (valid typed rows) the last landed, the warehouse the smallest fact id.
    """
    landed = with_museum_key(valid.filter(F.col("visitors_year") == year)).groupBy(*MUSEUM_KEY).agg(
        F.max(F.struct("landed_at", "batch_id", "src_order", "visitors_count"))["visitors_count"].alias("batches_count"))
    places = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "country")
    stored = with_museum_key(museums.filter(F.col("visitors_year") == year).join(places, "city_id")).groupBy(*MUSEUM_KEY).agg(
        F.min(F.struct("id", "visitors_count"))["visitors_count"].alias("warehouse_count"))
    listed = newest_listings(listed_museums(raw, year)).select(*MUSEUM_KEY, F.col("visitors_count").alias("pages_count"))
    counts = ["pages_count", "batches_count", "warehouse_count"]
    together = listed.unionByName(landed, True).unionByName(stored, True).groupBy(*MUSEUM_KEY).agg(*[F.max(c).alias(c) for c in counts])
    known = F.array_compact(F.array(*counts))
    return together.select("*", F.size(known).alias("n_sources"), (F.array_max(known) - F.array_min(known)).alias("spread"))


def listing_changes(pages: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """What each new fetch of a page changed in its attendance table: museums added, removed or given another count.

    ``pages`` holds every response with HTML: response_id, page_id, fetched_at, html.  Of a museum's rows in one
    response the first counts.  Responses without museums are skipped; each other one is compared with the one before.
    """
    # Each response is read as a page of its own.
    tables = page_tables(pages.select(F.col("response_id").alias("page_id"), "html"))
    records = html_table_records(chosen_tables(tables)).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    museum = F.struct(*ROLE_TARGETS, "visitors_count")
    listed = materialize(listed_museums(records, year).groupBy(F.col("page_id").alias("response_id"), *MUSEUM_KEY).agg(
        F.min(F.struct("row_idx", museum.alias("m")))["m"].alias("m")))
    by_time = Window.partitionBy("page_id").orderBy("fetched_at", "response_id")
    order = pages.select("page_id", "response_id", "fetched_at").join(listed.select("response_id").distinct(), "response_id").select(
        "page_id", "response_id", F.lag("response_id").over(by_time).alias("before"), F.lead("response_id").over(by_time).alias("after"))
    # A museum's row is the new state of its own response and the old state of the next one.
    rows = listed.join(order, "response_id")
    new = rows.filter("before is not null").select("page_id", "response_id", F.col("before").alias("previous_response_id"), *MUSEUM_KEY, F.col("m").alias("new"))
    old = rows.filter("after is not null").select("page_id", F.col("after").alias("response_id"), F.col("response_id").alias("previous_response_id"),
                                                  *MUSEUM_KEY, F.col("m").alias("old"))
    both = new.unionByName(old, True).groupBy("page_id", "response_id", "previous_response_id", *MUSEUM_KEY).agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("new.visitors_count") != F.col("old.visitors_count"), "changed"))
    return both.withColumn("change", change).filter("change is not null").select(
        "page_id", "response_id", "previous_response_id", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ROLE_TARGETS],
        "change", F.col("old.visitors_count").alias("previous_count"), F.col("new.visitors_count").alias("visitors_count"))
