"""cohortscope: cohort profiling and staff-activity reporting on Spark.

The package is organised by role:

* ``sources``   - readers for the raw tables (Parquet, JSON lines, text, JDBC, catalog).
* ``sinks``     - writers: append/replace catalog tables, file exports, day-partitioned
                  tables with partition-only overwrite, versioned key-merged tables.
* ``functions`` - column expressions shared by many jobs (phone normalisation,
                  canonical sex/education, tokenisers, date checks).
* ``operators`` - DataFrame -> DataFrame transformations; these hold the logic.
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir, **params)`` that read
                  the inputs, run the operators, write any outputs and return a
                  DataFrame.  Reference SQL for DuckDB sits beside them as ``.sql`` files.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
