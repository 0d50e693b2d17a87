"""Structured Streaming jobs over landed trip files and CSV export files.

Every job reads a file stream (one landed file per source file), keeps its
state in Spark's state store or in small tables it rewrites idempotently per
micro-batch, and checkpoints to a folder the caller names, so a stopped job
restarts where it left off without losing or repeating rows.
"""
