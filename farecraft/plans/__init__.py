"""Runnable jobs. Each takes ``(spark, source)`` and returns its result as a DataFrame.

``source`` is the location of the input tables (see ``sources.catalog.read_table``). Jobs that write
also take an ``output`` folder, by default a new one under ``spark.checkpoint.dir``. Jobs that load
the application's tables also take a ``database``. Each module has a ``<module>_sql`` counterpart
with the DuckDB reference queries that the tests compare its results against.
"""
