"""Spark jobs, grouped by domain.

Each entry point takes ``(spark, data_dir)``, runs a job on the input tables with its default settings and
returns the result. The underlying steps take DataFrames, settings and an output folder. Each domain's
``sql`` module holds equivalent DuckDB SQL queries, which the tests use as a reference.
"""
