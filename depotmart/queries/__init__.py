"""Predefined queries and jobs over a data directory, each a function of ``(spark, data_dir)``.

Queries never modify the data directory. A query that needs to write tables creates a new warehouse
under ``spark.checkpoint.dir`` and returns the result read back from it.

Each module has a companion ``<module>_sql`` with reference DuckDB SQL for the queries that can be
expressed in SQL. The tests compare those queries' results against the reference SQL.
"""
