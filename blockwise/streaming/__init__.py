"""Structured Streaming versions of the aggregates and of the ingest job.

Every query keeps its progress and state in a checkpoint folder, so stopping and restarting it
with the same checkpoint resumes without lost or doubled rows.  Results are kept as each batch's
changes (see ``changes``) and read through a function beside the query; final rows go to Spark's
file sink, which commits each batch exactly once.
"""
