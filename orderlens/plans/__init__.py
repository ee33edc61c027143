"""Queries over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A plan loads the feeds it needs with declared schemas and composes the
operators of ``orderlens.operators``. Nothing is collected: the caller runs
the action. Where a query's result can be stated in SQL, the module holds
that SQL as a constant; the test suite runs it in DuckDB over the same
tables and compares.
"""
