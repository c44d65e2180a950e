"""Queries and jobs for the study, organized by domain.

Functions that take DataFrames contain the transformation logic. Functions that take ``(spark, data_dir)``
apply it to the input tables; those that write output also take ``out_dir``, which defaults to a new
directory under the shared directory. A ``.sql`` file next to a module is a DuckDB reference query for tests.
"""
