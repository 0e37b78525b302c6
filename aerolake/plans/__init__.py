"""Jobs and reports. Each takes ``(spark, data)`` and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB reference SQL for its sibling module ``x``. The jobs never
use it; the tests compare the results of the two implementations.
"""
