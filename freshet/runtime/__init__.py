"""Spark runtime utilities for jobs: shared directories, task size limits and outputs."""
