"""Structured Streaming jobs: file sources, idempotent micro-batch sinks, saved progress.

Every job reads files that arrive in a folder and keeps its progress in a
checkpoint location, so a stopped job resumes where it left off.  Sinks
written from ``foreachBatch`` replace the output of their batch id
(dynamic partition overwrite), so a batch replayed after a failure
overwrites its first attempt instead of adding to it.  Aggregating jobs
keep their totals in Spark's state store and rewrite a small result table
after every batch.
"""
