"""The jobs, one package per subject.

In each package, ``queries`` runs the jobs over a folder of tables and ``sql`` states the same
results independently in DuckDB's dialect, for the tests to compare with.
"""
