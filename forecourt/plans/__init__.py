"""Predefined queries. Each takes a Spark session and the input table directory, and returns a DataFrame.

Queries that write tables or files also take an optional ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a reference implementation in an adjacent
``<name>.sql`` file, and the tests compare the two results.
"""
