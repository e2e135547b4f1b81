"""Batch jobs that read their inputs and write result folders."""
