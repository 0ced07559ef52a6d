"""Structured Streaming jobs over arriving feed files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
exactly where it left off: file sinks commit each micro-batch once, and
``foreachBatch`` sinks write idempotently per batch, so a replayed batch
changes nothing.
"""
