"""The data work, by subject.

In each package, ``jobs`` holds the entry points, which take a session and a data folder;
``plain_sql`` states their results in unoptimised DuckDB SQL, which the tests compare them with; and
the other modules hold the logic as functions of DataFrames.
"""
