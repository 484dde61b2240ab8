"""Continuous warehouse load of landed enriched rows.

Every micro-batch is one warehouse load (``Warehouse.load``) in processing order
(landed_at, batch_id, src_order): invalid rows are quarantined, unseen cities appended,
then unseen facts.  The load is insert-if-absent against the tables themselves, so a
micro-batch replayed after a failure, a repeated delivery or a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.operators.warehouse import Warehouse
from atrium.streaming.source import landed_files
from atrium.sources.tables import ENRICHED_BATCHES, nullable

PROCESSING_ORDER = ("landed_at", "batch_id", "src_order")


def run_batch_load(spark: SparkSession, source_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Load every enriched file landed in ``source_dir`` (parquet) into ``warehouse``, then stop."""
    stream = landed_files(spark, nullable(ENRICHED_BATCHES), source_dir, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.load(batch, f"stream-{batch_id}", PROCESSING_ORDER)

    query = (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def facts_added(warehouse: Warehouse, starting_facts: DataFrame) -> DataFrame:
    """Facts in the warehouse that were not in ``starting_facts``, with their city's name."""
    museums = warehouse.table("museums")
    cities = warehouse.table("cities").select(F.col("id").alias("city_id"), F.col("name").alias("city_name"),
                                              F.col("country").alias("city_country"))
    added = museums.join(starting_facts.select("id"), "id", "left_anti")
    return added.join(cities, "city_id").select("id", "name", "visitors_count", "visitors_year", "city_name",
                                                "city_country", "city_id")
