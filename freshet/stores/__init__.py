"""Persistent tables updated incrementally by scheduled or streaming jobs.

A merge reads only the partitions containing the batch's keys and writes only changed rows.
Merges are idempotent, even when retried after a failure between commits to two tables.
"""
