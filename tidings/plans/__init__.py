"""Predefined jobs over a data folder. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A plan specifies its input tables and parameters, and delegates processing to the rest of the library.
Plans that write files accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. If a plan can be expressed in SQL, ``sql/<plan>.sql`` holds the equivalent DuckDB query.
"""
