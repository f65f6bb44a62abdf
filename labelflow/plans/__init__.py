"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module is an independent DuckDB SQL reference implementation of its sibling module.
The tests compare the Spark results against it.
"""
