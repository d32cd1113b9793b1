"""Predefined queries over a snapshot directory, each a function taking (spark, data_dir).

Queries that write data use a new warehouse or lake under the cluster's shared directory, so the snapshot is never
modified. Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as an
independent cross-check.
"""
