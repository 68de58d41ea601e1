"""Structured Streaming jobs: running counts, vocabularies, change streams and metrics.

Streams read landed files from a folder (Parquet chunks of a table, or a tree of text
files) and run with ``trigger(availableNow=True)`` by default, which processes what has
landed and stops; started again with the same checkpoint, a job resumes where it
stopped. Results go to keyed tables (``wordmill.sources.store.VersionedTable``) with
one commit per micro-batch, numbered by the batch id: a batch replayed after a failure
finds its commit and is skipped, so nothing is applied twice or lost.
"""
