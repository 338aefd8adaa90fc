"""Batch jobs and reports, grouped by domain.

In each package, the modules define functions over DataFrames and tables. ``queries`` runs them against
a data directory, and ``sql`` provides equivalent DuckDB SQL as a reference for the tests.
"""
