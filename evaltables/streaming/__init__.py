"""Structured Streaming versions of the score rollup, score de-duplication and result ingest.

Each function takes a streaming DataFrame (for example ``spark.readStream.schema(...).parquet``),
an output location and a checkpoint location, and starts a query. Progress and operator state
live in the checkpoint, so a stopped query restarted with the same checkpoint resumes without
losing or repeating input.
"""
