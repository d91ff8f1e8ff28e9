"""Jobs that classify rental listings as expensive and evaluate the predictions.

A function taking ``(spark, data_dir)`` runs a job with default settings on a directory of the
tables in :mod:`tabwright.sources.listings` and returns the result. Any output is written to a new
directory under ``spark.checkpoint.dir``. The larger jobs also have a ``run_`` function, which takes
explicit paths and settings.
"""
