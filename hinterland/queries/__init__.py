"""Predefined queries over a data folder: functions of ``(spark, folder)`` with default settings.

Each module has a companion ``_sql`` module with brute-force reference queries in DuckDB SQL, and
the tests compare the two. Queries that write data do so under ``spark.checkpoint.dir``.
"""
