"""Structured Streaming jobs over ratings files as they arrive.

Every job reads a folder of ratings files as a file stream with the
declared schema, keeps its progress and state in a checkpoint folder, and
writes through sinks that are idempotent per micro-batch: replaying a batch
after a failure or a restart rewrites the same rows instead of adding them
again.
"""
