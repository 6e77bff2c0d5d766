"""Structured Streaming jobs that update their results incrementally.

``start_*`` functions take streaming DataFrames and return running queries; ``stream_*`` functions
run them on the tables in a data directory and return the final result, or run indefinitely if
``every`` is set. Data can arrive months late, so no job sets a watermark. All jobs resume from
their checkpoints and write each row exactly once.
"""
