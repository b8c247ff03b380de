"""Incremental jobs over landed day documents with Structured Streaming.

A file stream picks up each newly landed file exactly once (progress is in
the query's checkpoint folder) and hands every micro-batch to a writer that
is idempotent per batch, so a batch retried after a failure or restart
writes the same result again instead of adding to it.
"""
