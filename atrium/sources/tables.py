"""Declared schemas of the landed and warehouse tables, and their readers.

Every reader passes an explicit schema, so a scan never infers types and only the
columns a plan uses are read (Catalyst prunes the rest at the Parquet scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
])

GAZETTEER = T.StructType([
    T.StructField("geo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("ascii_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("feature_code", T.StringType()),
    T.StructField("admin1", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("elevation_m", T.IntegerType()),
    T.StructField("alt_names", T.ArrayType(T.StringType())),
    T.StructField("modified_at", T.TimestampType()),
])

LOOKUP_ATTEMPTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

LOOKUP_KEYS = T.StructType([
    T.StructField("key_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

ENRICHED_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("src_order", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("visitors_count", T.StringType()),
    T.StructField("visitors_year", T.StringType()),
    T.StructField("population", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CITIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("population", T.LongType(), True),
])

MUSEUMS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("visitors_count", T.LongType(), False),
    T.StructField("visitors_year", T.IntegerType(), False),
    T.StructField("city_id", T.LongType(), False),
])

PLACE_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("city_contains", T.StringType()),
    T.StructField("country_contains", T.StringType()),
    T.StructField("target_city", T.StringType()),
    T.StructField("target_country", T.StringType()),
])

SCHEMAS = {
    "api_responses": API_RESPONSES,
    "raw_rows": RAW_ROWS,
    "gazetteer": GAZETTEER,
    "lookup_attempts": LOOKUP_ATTEMPTS,
    "lookup_keys": LOOKUP_KEYS,
    "enriched_batches": ENRICHED_BATCHES,
    "city_dim": CITIES,
    "museum_fact": MUSEUMS,
    "place_rules": PLACE_RULES,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, for reading files that promise nothing."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named tables of a folder with its declared schema."""
    schema = nullable(SCHEMAS[name])
    return spark.read.schema(schema).parquet(table_path(root, name))
