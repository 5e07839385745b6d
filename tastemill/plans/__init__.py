"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
take ``output_dir``, which defaults to a new location under the shared scratch directory.

The ``*_sql`` modules provide equivalent DuckDB SQL for validating the results.
"""
