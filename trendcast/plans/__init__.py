"""End-to-end jobs.  Each public job is a function of ``(spark, table_dir)``.

``table_dir`` is the folder holding the tables as ``<name>.parquet``.  The
``*_SQL`` constants beside the jobs state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""
