"""Structured Streaming jobs over the transaction topic.

Sinks are replay-safe: each micro-batch writes its own partition
(``batch_id``) with dynamic partition overwrite, so a micro-batch replayed
after a failure replaces its earlier output instead of adding to it, and a
restart from the checkpoint resumes at the first uncommitted batch.
"""
