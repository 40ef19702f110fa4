"""Batch jobs that read stored data, apply operators, then write and validate the results."""
