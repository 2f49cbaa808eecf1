"""Reporting and maintenance jobs for the warehouse.

A job is a function ``(spark, data_dir, **parameters)`` that reads the raw tables in ``data_dir`` and
returns a DataFrame. Jobs that write data use a new directory or database under
``spark.checkpoint.dir``, then read the output back and return it.

The ``*_SQL`` constant after a job is a DuckDB reference query for its default parameters.
The tests compare the job's output against it.
"""
