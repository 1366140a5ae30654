"""Built-in queries over a folder of input tables, each a function of ``(spark, data_dir)``.

The folder holds one ``<name>.parquet`` per table in ``barsmith.sources.schemas.INPUTS``. Queries
that write tables use a new scratch folder and return the results read back from it.

A ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL. It is deliberately
simple, using recursion where the Spark job uses a closed form, so that tests can compare the two.
"""
