"""Predefined queries over a snapshot, each a function of ``(spark, data_dir)``.

Reports read the snapshot directly. Jobs that modify data run in a sandbox restored from it.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
equivalent DuckDB query over the snapshot's datasets; the tests check that the results match.
"""
