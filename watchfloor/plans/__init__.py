"""Predefined jobs, one package per data domain.

Every function in a package's ``jobs`` module takes a Spark session and the input table directory, and returns a
DataFrame with a flat schema. Jobs that also write output take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The accompanying ``.sql`` files are equivalent DuckDB queries used as test references.
"""
