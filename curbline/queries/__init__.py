"""Entry points for running every job and report on a directory of input files.

Each query takes a Spark session and that directory, whose layout ``inputs.Inputs`` describes, and
returns a DataFrame. Queries that write tables use their own scratch warehouse, so they can run on
real data without touching production tables. The ``sql`` directory contains DuckDB reference
implementations, independent of the Spark code, and the tests compare the results of the two.
"""
