"""Batch jobs, one module per subject area.

A job is a function that transforms DataFrames into a DataFrame. A companion ``_query`` function
runs it with the default parameters on the tables in a data directory. The ``sql`` directory holds
reference implementations in plain DuckDB SQL, and the tests validate the jobs against them.
"""
