"""End-to-end jobs, one package per data domain.

In each package, ``queries`` holds the named queries: functions that take a session and a data
directory, run a job over its full input in a new workspace, and return the result. ``sql`` holds
the equivalent DuckDB queries that tests use as a reference. The other modules implement the jobs
themselves, which take DataFrames, directory paths and table names.
"""
