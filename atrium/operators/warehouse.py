"""The two-table warehouse (``cities`` dimension, ``museums`` facts) and its idempotent load.

Tables are Parquet folders below a warehouse root.  Parquet enforces no key, so the load
keeps the rules itself:

* Landed rows are typed, de-duplicated and validated; invalid rows are quarantined with a
  reason and never block the others.
* Cities are appended before the facts that use them.  A city key is (city, country) as
  exact text; an existing city is never updated.  A new city takes the population of its
  key's first row in load order.
* A fact key is (city id, visitors_year, name).  A new fact takes the count of its key's
  first row in load order; existing facts keep their counts.
* Every delta is staged (written, ids included) before it is appended, so ids, counts and
  the append all see one materialised result, and a rerun or a restart after a stop adds nothing
  twice: both deltas are anti-joins against what the tables already hold.

New ids follow the highest id given so far without gaps: a staged delta is numbered from its
row counts per partition, without a global sort.  The highest id is kept as a small
high-water-mark record per table (``_ids/<table>``), written after a delta is staged and before it
is appended, so a stopped load can leave a gap in the ids but never hand one out twice; a table
without marks is scanned once for its largest id.

Facts are stored by year, and a load reads only the years that its rows name.

Tables can also be replaced as a whole (:meth:`Warehouse.replace`): new contents are written beside
the old ones and count from the moment they are complete, so a stopped run leaves the old tables whole.
All this assumes one writer at a time, and that the tables are only written through this class.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atrium.functions.text import blank_to_null, whole_number
from atrium.operators.ordering import numbered, with_places
from atrium.session import path_exists
from atrium.sources.tables import CITIES, MUSEUMS, nullable

log = logging.getLogger(__name__)

LOAD_ORDER = ("batch_id", "src_order")
# A load that names more years than this reads all facts.
MOST_YEARS = 1000
REQUIRED_FIELDS = ("name", "city", "country", "visitors_count", "visitors_year")


def read_enriched_batches(landed: DataFrame) -> DataFrame:
    """Landed enriched CSV rows, typed.

    Repeated deliveries (same batch_id and src_order) are identical and counted once.  Text
    fields turn an empty string into NULL and are otherwise unchanged; numbers must be
    whole (``'2000000.0'`` is 2000000, ``'n/a'`` or ``'1.5'`` is NULL).
    """
    cols = ["batch_id", "src_order", "name", "city", "country", "visitors_count", "visitors_year",
            "population", "landed_at"]
    distinct = landed.select(*cols).distinct()
    return distinct.select(
        "batch_id", "src_order",
        blank_to_null("name").alias("name"),
        blank_to_null("city").alias("city"),
        blank_to_null("country").alias("country"),
        whole_number("visitors_count", "bigint").alias("visitors_count"),
        whole_number("visitors_year", "int").alias("visitors_year"),
        whole_number("population", "bigint").alias("population"),
        "landed_at",
    )


def rejection_reason() -> Column:
    """The first missing required field of a typed row, as ``missing_<field>``, else NULL."""
    expr = None
    for field in REQUIRED_FIELDS:
        cond = F.col(field).isNull()
        value = F.lit(f"missing_{field}")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def validate(typed: DataFrame, key: tuple[str, ...] = LOAD_ORDER) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows as their ``key`` and ``reason``)."""
    reasoned = typed.withColumn("reason", rejection_reason())
    valid = reasoned.filter(F.col("reason").isNull()).drop("reason")
    rejected = reasoned.filter(F.col("reason").isNotNull()).select(*key, "reason")
    return valid, rejected


def _first_in_order(order: tuple[str, ...], *payload: str) -> Column:
    """Struct ordered by the load order, whose minimum is a key's first row."""
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(p) for p in payload]))


def new_city_keys(valid: DataFrame, cities: DataFrame, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Keys of ``valid`` that equal no existing city, with the first row's population."""
    keys = valid.groupBy("city", "country").agg(_first_in_order(order, "population").alias("f"))
    existing = cities.select(F.col("name").alias("city"), "country")
    fresh = keys.join(existing, ["city", "country"], "left_anti")
    return fresh.select(F.col("city").alias("name"), "country", F.col("f.population").alias("population"))


def first_fact_rows(valid: DataFrame, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Per (city, country, year, name) key of ``valid``: the first row's count and position."""
    keys = valid.groupBy("city", "country", "visitors_year", "name").agg(
        _first_in_order(order, "visitors_count").alias("f"))
    return keys.select("city", "country", "visitors_year", "name",
                       F.col("f.visitors_count").alias("visitors_count"),
                       *[F.col(f"f.{c}").alias(f"first_{c}") for c in order])


def city_ids(cities: DataFrame) -> DataFrame:
    """One id per (name, country): the smallest when a key is stored several times."""
    return cities.groupBy("name", "country").agg(F.min("id").alias("city_id"))


def new_facts(valid: DataFrame, cities: DataFrame, museums: DataFrame,
              order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Fact keys of ``valid`` absent from ``museums``, with the first row's count.

    ``cities`` must already hold every city of ``valid``.  Rows are reduced to one per key
    before the join with the dimension, so the join and the anti-join see keys, not rows.
    """
    firsts = first_fact_rows(valid, order)
    ids = city_ids(cities).select(F.col("name").alias("city"), "country", "city_id")
    keyed = firsts.join(ids, ["city", "country"])
    existing = museums.select("city_id", "visitors_year", "name")
    fresh = keyed.join(existing, ["city_id", "visitors_year", "name"], "left_anti")
    return fresh.select("name", "visitors_count", "visitors_year", F.col("city").alias("city_name"),
                        F.col("country").alias("city_country"), "city_id")


@dataclass
class LoadResult:
    """What one load read, rejected and added; the DataFrames read staged files."""

    rows_read: int
    rows_rejected: int
    cities_added: int
    museums_added: int
    rows_not_added: int
    new_cities: DataFrame
    new_facts: DataFrame
    rejected: DataFrame

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_read, self.rows_rejected, self.cities_added, self.museums_added, self.rows_not_added)],
            "rows_read bigint, rows_rejected bigint, cities_added bigint, museums_added bigint, "
            "rows_not_added bigint",
        )


class Warehouse:
    """``cities`` and ``museums`` Parquet tables below ``root``, plus staging and quarantine."""

    TABLES = {"cities": CITIES, "museums": MUSEUMS}
    STORED_BY = {"museums": ["visitors_year"]}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Where the table's current contents lie: in the newest complete replacement that holds it, else below the root."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(os.path.join(self.root, "_replaced", "*", "COMPLETE"))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        for folder in sorted((status.getPath().getParent().getName() for status in found), reverse=True):
            if path_exists(self.spark, self.root, "_replaced", folder, name):
                return os.path.join(self.root, "_replaced", folder, name)
        return os.path.join(self.root, name)

    def _write(self, df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> None:
        schema = self.TABLES.get(name, df.schema)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        by = self.STORED_BY.get(name, [])
        # Gather each year's rows, or a file would be written per task and year.
        (rows.hint("rebalance", *map(F.col, by)) if by else rows).write.mode(mode).partitionBy(*by).parquet(path)

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Store new contents of whole tables, all of them taking effect at once.

        Other names than those of :attr:`TABLES` are stored beside them.  Earlier contents are kept.
        """
        folder = os.path.join(self.root, "_replaced", f"{time.time_ns():020d}")
        for name, df in tables.items():
            self._write(df, name, os.path.join(folder, name))
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "COMPLETE"))
        done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()

    def init(self, seeds: dict[str, DataFrame] | None = None) -> list[str]:
        """Create each table only if absent, optionally seeded with existing rows.

        Existing tables are left untouched.  Returns the names of the tables created.
        """
        created = []
        for name, schema in self.TABLES.items():
            if path_exists(self.spark, self.path(name)):
                continue
            seed = (seeds or {}).get(name)
            if seed is None:
                seed = self.spark.createDataFrame([], nullable(schema))
            self._write(seed, name, self.path(name))
            created.append(name)
        return created

    def _marks(self, name: str) -> str:
        return os.path.join(self.root, "_ids", name)

    def _mark(self, name: str, highest: int) -> None:
        self.spark.createDataFrame([(int(highest),)], "highest_id bigint").coalesce(1).write.mode(
            "append").parquet(self._marks(name))

    def highest_id(self, name: str) -> int:
        """The highest id given in table ``name`` so far (0 for an empty table)."""
        path = self._marks(name)
        if path_exists(self.spark, path):
            top = self.spark.read.schema("highest_id bigint").parquet(path).agg(
                F.max("highest_id").alias("m")).first()["m"]
            if top is not None:
                return int(top)
        top = self.table(name).agg(F.max("id").alias("m")).first()["m"]
        top = int(top or 0)
        self._mark(name, top)
        return top

    def table(self, name: str) -> DataFrame:
        read = self.spark.read
        if name not in self.TABLES:
            return read.parquet(self.path(name))
        return read.schema(nullable(self.TABLES[name])).parquet(self.path(name)).select(*self.TABLES[name].fieldNames())

    def schema_listing(self) -> DataFrame:
        """One row per table and column in declared order, read from tables that exist."""
        rows = []
        for name, schema in self.TABLES.items():
            if not path_exists(self.spark, self.path(name)):
                raise FileNotFoundError(self.path(name))
            for pos, f in enumerate(schema.fields):
                rows.append((name, pos, f.name, f.dataType.simpleString(), f.nullable))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, nullable boolean")

    def stage(self, df: DataFrame, label: str, run: str) -> DataFrame:
        """Write ``df`` below the folder of ``run`` and read it back."""
        path = os.path.join(self.root, "_staging", run, f"{label}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _claim_and_append(self, staged: DataFrame, name: str) -> None:
        """Record the delta's highest id, then append it (a stop in between only leaves a gap)."""
        top = staged.agg(F.max("id").alias("m")).first()["m"]
        if top is None:
            return
        self._mark(name, top)
        self._write(staged, name, self.path(name), "append")

    def _stage_with_ids(self, delta: DataFrame, name: str, run: str) -> DataFrame:
        """The delta, staged, with ids that follow the highest one of table ``name``."""
        first = self.highest_id(name) + 1
        numbers = numbered(self.stage(with_places(delta), f"new_{name}", run), "id", first)
        return self.stage(numbers.select("id", *delta.columns), f"new_{name}_with_ids", run)

    def prepare(self, landed: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Type and validate landed rows once: (typed, valid, rejected), all read from staged files."""
        return self.prepare_typed(read_enriched_batches(landed), run)

    def prepare_typed(self, rows: DataFrame, run: str,
                      key: tuple[str, ...] = LOAD_ORDER) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Validate typed rows once; the quarantine (rejected rows with their reason) is written below the run folder."""
        typed = self.stage(rows, "typed", run)
        valid, rejected = validate(typed, key)
        return typed, valid, self.stage(rejected, "quarantine", run)

    def load_cities(self, valid: DataFrame, run: str, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        """Append the unseen cities of ``valid``; returns the appended rows (staged)."""
        delta = self._stage_with_ids(new_city_keys(valid, self.table("cities"), order), "cities", run)
        self._claim_and_append(delta, "cities")
        return delta

    def load_facts(self, valid: DataFrame, run: str, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
        """Append the unseen facts of ``valid`` (its cities must be loaded); returns them (staged)."""
        years = [r[0] for r in valid.select("visitors_year").distinct().limit(MOST_YEARS + 1).collect()]
        museums = self.table("museums")
        if len(years) <= MOST_YEARS:
            museums = museums.filter(F.col("visitors_year").isin(years))
        delta = self._stage_with_ids(new_facts(valid, self.table("cities"), museums, order), "museums", run)
        self._claim_and_append(delta, "museums")
        return delta

    def load(self, landed: DataFrame, run: str, order: tuple[str, ...] = LOAD_ORDER) -> LoadResult:
        """Load landed enriched rows: quarantine, append new cities, then new facts.

        ``run`` names the folder of this load's staged deltas and quarantine; every staged
        file set gets a fresh folder, so nothing earlier is overwritten.
        """
        return self.load_typed(read_enriched_batches(landed), run, order)

    def load_typed(self, rows: DataFrame, run: str, order: tuple[str, ...] = LOAD_ORDER,
                   key: tuple[str, ...] = LOAD_ORDER) -> LoadResult:
        """The same for rows that are typed already; ``key`` names a rejected row."""
        typed, valid, rejected = self.prepare_typed(rows, run, key)
        cities_delta = self.load_cities(valid, run, order)
        facts_delta = self.load_facts(valid, run, order)
        counts = typed.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(rejection_reason().isNotNull()).alias("r")).first()
        n_cities = cities_delta.count()
        n_facts = facts_delta.count()
        n_valid = counts["n"] - counts["r"]
        log.info("load %s: read %d, rejected %d, cities added %d, museums added %d",
                 run, counts["n"], counts["r"], n_cities, n_facts)
        return LoadResult(counts["n"], counts["r"], n_cities, n_facts, n_valid - n_facts,
                          cities_delta, facts_delta, rejected)


def ignored_count_changes(valid: DataFrame, cities: DataFrame, museums_before: DataFrame,
                          order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Valid rows that added no fact and whose count differs from the count kept.

    The kept count is the existing fact's (smallest id when several), else the count of the
    key's first row in load order.  ``cities`` must hold every city of ``valid``.
    """
    firsts = first_fact_rows(valid, order)
    ids = city_ids(cities).select(F.col("name").alias("city"), "country", "city_id")
    existing = museums_before.groupBy("city_id", "visitors_year", "name").agg(
        F.min(F.struct("id", "visitors_count")).alias("e"))
    keys = firsts.join(ids, ["city", "country"]).join(existing, ["city_id", "visitors_year", "name"], "left")
    key_cols = ["city", "country", "visitors_year", "name"]
    kept = keys.select(*key_cols, F.col("e").isNotNull().alias("_existed"),
                       F.coalesce(F.col("e.visitors_count"), F.col("visitors_count")).alias("kept_count"),
                       *[F.col(f"first_{c}") for c in order])
    rows = valid.join(kept, key_cols)
    is_first = F.lit(True)
    for c in order:
        is_first = is_first & (F.col(c) == F.col(f"first_{c}"))
    added = ~F.col("_existed") & is_first
    return rows.filter(~added & (F.col("visitors_count") != F.col("kept_count"))).select(
        "batch_id", "src_order", "name", "city", "country", "visitors_year", "kept_count",
        F.col("visitors_count").alias("ignored_count"))


def batch_duplicate_museums(valid: DataFrame) -> DataFrame:
    """Museums (name, city, country, year) held by two or more rows of one batch."""
    grouped = valid.groupBy("batch_id", "name", "city", "country", "visitors_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("src_order").alias("first_src_order"),
        F.count_distinct("visitors_count").alias("n_counts"),
    )
    return grouped.filter(F.col("n_rows") >= 2)


def _key_groups(df: DataFrame, key_sets: dict[str, list[str]], null_check: Column) -> DataFrame:
    """One pass over ``df``: row counts per key of every key set, plus one grand-total row.

    Grouping sets expand each row once per set before the map-side partial aggregation, so
    several key checks share a single scan.  ``set`` names the key set of each output row
    (``total`` for the grand total, which carries the not-null violation count).
    """
    cols = sorted({c for keys in key_sets.values() for c in keys})
    sets = [[F.col(c) for c in keys] for keys in key_sets.values()] + [[]]
    grouped = df.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(null_check).alias("n_null"), F.grouping_id().alias("_gid"))
    label = F.lit("total")
    for name, keys in key_sets.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return grouped.withColumn("set", label)


def _checks_of(groups: DataFrame, table: str, pk_col: str, key_sets: dict[str, list[str]]) -> DataFrame:
    """Key, uniqueness and not-null results of one table from its grouping-set counts.

    All numbers come out of a single aggregation over the grouped rows, so the grouped rows
    (and the scan under them) are computed once.
    """
    aggs = []
    for name in key_sets:
        in_set = F.col("set") == name
        bad = (F.col("n") > 1) | F.col(pk_col).isNull() if name == "pk" else F.col("n") > 1
        aggs += [F.coalesce(F.sum(F.when(in_set & bad, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{name}_rows"),
                 F.count_if(in_set & bad).alias(f"{name}_keys")]
    aggs.append(F.coalesce(F.sum(F.when(F.col("set") == "total", F.col("n_null"))), F.lit(0)).cast("bigint")
                .alias("not_null_rows"))
    one = groups.agg(*aggs)
    checks = list(key_sets) + ["not_null"]
    pairs = ", ".join(f"'{c}', {c}_rows, {'not_null_rows' if c == 'not_null' else c + '_keys'}" for c in checks)
    return one.selectExpr(f"'{table}' AS table_name",
                          f"stack({len(checks)}, {pairs}) AS (check_name, violating_rows, violating_keys)")


def constraint_audit(spark: SparkSession, cities: DataFrame, museums: DataFrame,
                     city_table: str = "city_dim", fact_table: str = "museum_fact") -> DataFrame:
    """Violations of the key, uniqueness, not-null and reference rules of the two tables.

    One row per table and check: rows taking part in a violation, and distinct offending
    keys (rows, for not-null checks).  Each table's key, uniqueness and not-null checks
    share one scan (grouping sets); the reference check reads only the facts' city ids,
    reduced to distinct ids before they meet the city ids.
    """
    city_sets = {"pk": ["id"], "unique": ["country", "name"]}
    city_null = F.col("name").isNull() | F.col("country").isNull()
    city_checks = _checks_of(_key_groups(cities, city_sets, city_null), city_table, "id", city_sets)

    fact_sets = {"pk": ["id"], "unique": ["city_id", "visitors_year", "name"]}
    fact_null = (F.col("name").isNull() | F.col("visitors_count").isNull() | F.col("visitors_year").isNull()
                 | F.col("city_id").isNull())
    fact_checks = _checks_of(_key_groups(museums, fact_sets, fact_null), fact_table, "id", fact_sets)

    refs = museums.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = refs.join(cities.select(F.col("id").alias("city_id")).distinct(), "city_id", "left_anti")
    fk = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
                     F.count(F.lit(1)).alias("violating_keys")).select(
        F.lit(fact_table).alias("table_name"), F.lit("fk").alias("check_name"), "*")
    return city_checks.unionByName(fact_checks).unionByName(fk)


def museum_city_listing(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """(museum_name, visitors_count, city_name, population) for facts with a matching city."""
    c = cities.select(F.col("id").alias("_cid"), F.col("name").alias("_cname"), "population")
    m = museums.select("name", "visitors_count", "city_id")
    return m.join(c, m["city_id"] == c["_cid"]).select(
        F.col("name").alias("museum_name"), "visitors_count",
        F.when(F.col("_cname") != "", F.col("_cname")).alias("city_name"), "population")
