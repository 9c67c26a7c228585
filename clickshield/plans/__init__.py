"""End-to-end jobs and the named queries, each a function of ``(spark, folder)``.

``folder`` holds the stored tables as ``{folder}/{table}.parquet``.  The
``*_SQL`` constants beside some queries state the same result in plain SQL over
views named after the tables; the test suite checks each query against its SQL.
"""
