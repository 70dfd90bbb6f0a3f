"""Queries over a folder of tables, and whole file-to-file jobs.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the
Parquet tables it needs from ``folder`` (``<folder>/<table>.parquet``).
Beside each query module, ``<query>.sql`` states the same result in plain SQL
over the same tables; the tests compare the two.
"""
