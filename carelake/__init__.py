"""carelake: nurse-staffing and facility-occupancy reporting on Spark.

The package turns landed staffing, provider-roster and quality files into a
month-partitioned daily staffing fact, a facility dimension and a quality
table, and reports hours per resident day, nurse hours and bed utilization by
month, state and facility.  File ingestion (listing, change detection,
landing, checkpointing) is expressed as DataFrame operations over manifest and
checkpoint tables so it works on any Spark-readable filesystem.

Layout:

* ``functions``  - column expressions (key padding, date parsing, KPIs)
* ``sources``    - table, raw-zone and processed-zone readers and writers
* ``operators``  - standardization, the fact/dimension model, history,
  data-quality checks and approximate sketches
* ``plans``      - reports, staffing analytics, the batch refresh and ingestion
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``jobs``       - one ``(spark, tables_dir)`` function per published query
* ``duckdb_sql`` - DuckDB statements stating what the queries return
* ``__main__``   - command line: ``python -m carelake report|refresh|ingest``
"""

__version__ = "0.1.0"
