"""tagatlas: word statistics and per-country tag analytics on Spark.

The library turns raw text lines and harvested photo metadata into counts,
rankings and reports.  Every step is a DataFrame transformation made of Spark
built-in expressions, so Catalyst can prune columns, push filters into the
scan and run each stage as generated code.

Packages:

* ``functions`` - Column expressions (tokens, decoding, coordinates).
* ``sources``   - readers and writers for tables, dump files and reports.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - queries over a folder of tables and whole file-to-file jobs.
* ``streaming`` - Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
