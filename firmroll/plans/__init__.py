"""Predefined jobs and reports.

Each plan is a function that takes ``(spark, folder)`` and returns a DataFrame. The folder contains
one ``NAME.parquet`` per input table. Plans that write data accept an ``output`` location, which
defaults to a scratch folder. The ``*_sql`` modules provide DuckDB SQL reference implementations
that the tests compare the plans against.
"""
