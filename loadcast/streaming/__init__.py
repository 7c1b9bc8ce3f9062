"""Incremental jobs on Structured Streaming: reading ingest, daily running totals and upserts.

Every job reads landed files with a fixed schema, keeps its progress in a
checkpoint folder and can be stopped and restarted without losing or
repeating a file's rows. ``trigger_once=True`` processes what has landed and
stops, which is how the batch tests and scheduled runs drive them.
"""
