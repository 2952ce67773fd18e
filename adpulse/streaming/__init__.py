"""Incremental jobs on Structured Streaming.

Both jobs read the event table's files as a stream, keep their progress in
a checkpoint and produce the same result as the batch job however the input
is split into micro-batches and however often the job stops and resumes.
"""
