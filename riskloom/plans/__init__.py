"""Predefined batch jobs for a directory of questionnaire tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``out_dir``, which defaults to a new subdirectory of the session's shared folder.

The ``sql`` directory contains DuckDB reference queries for the jobs with exactly computable
results. The tests validate those jobs against the queries.
"""
