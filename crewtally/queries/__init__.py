"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run operators and jobs on the inputs with the parameters in :mod:`.defaults`, and return
monetary amounts as doubles. Output tables are written to ``warehouse``, or to a new directory under
``spark.checkpoint.dir`` if none is given. The ``sql`` directory contains plain SQL reference
implementations of most queries for the tests to compare against.
"""
