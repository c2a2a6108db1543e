"""Predefined queries that run each job and report against a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame; see
:class:`stridelake.sources.dataset.Dataset` for the directory contents. Queries that write tables
use a new lake in the session's workspace and return the data read back from it.
"""
