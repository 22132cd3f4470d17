"""Ready-to-run jobs over a study extract (see :mod:`rowgraft.sources.extract`).

Most take a SparkSession and the extract directory and return a DataFrame. Jobs that save tables
write to ``output`` if provided, or to a new directory under ``spark.checkpoint.dir`` otherwise.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use
as a reference. The jobs in ``deliveries`` and ``streams`` also take the incoming data.
"""
