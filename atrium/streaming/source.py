"""The file source shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_files(spark: SparkSession, schema: T.StructType, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first.

    Without ``max_files_per_trigger`` each trigger takes every file landed since the last.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
