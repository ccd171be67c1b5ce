"""Predefined queries over a data directory containing the standard tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a
job use a new scratch directory, so they are a safe way to test the job on real input.

Each ``<name>_sql`` module defines the expected results of module ``<name>`` in plain DuckDB SQL
over views of the same tables. The tests compare the two.
"""
