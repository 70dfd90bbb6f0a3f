"""Structured Streaming versions of the counting and record-keeping jobs.

Each job reads its source with a file stream (new files are picked up once,
tracked in the checkpoint), keeps running state in Spark's state store where
it needs any, and publishes results through ``foreachBatch`` into an
epoch-partitioned table: micro-batch ``e`` writes partition ``epoch=e``.  A
replayed micro-batch finds its partition committed and writes nothing, so
restarts neither lose nor double count.
"""
