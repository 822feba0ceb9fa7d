"""Predefined queries over a directory of tables (see ``editscreen.schemas.TABLES``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain independent
DuckDB SQL reference implementations that the tests compare results against.
"""
