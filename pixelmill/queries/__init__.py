"""Predefined queries, each of which takes ``(spark, tables_dir)`` and returns a DataFrame.

Queries run the library's operators and jobs with standard settings on a directory of tables
(``<tables_dir>/<table>.parquet``). Any output is written to a new directory under
``spark.checkpoint.dir``. Queries expressible in SQL have an equivalent statement in ``sql/``.
"""

SEED = 42
