"""atrium: museum-attendance web data turned into a clean, enriched, modelled warehouse on Spark.

Sub-packages:

* ``functions``  Column-level helpers (text cleanup, parsers, grades).
* ``sources``    Table readers with declared schemas, the HTML table reader, CSV sink/source.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, enrichment, warehouse,
                 regression, reporting).
* ``plans``      Composed jobs and the named queries that read a folder of tables.
* ``streaming``  Structured Streaming versions of ingest, load and lookup tracking.
"""

__version__ = "0.1.0"
