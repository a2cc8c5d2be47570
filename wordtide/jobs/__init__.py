"""Batch jobs that process their inputs and write to files, a topic or a table."""
