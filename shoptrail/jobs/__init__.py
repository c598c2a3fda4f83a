"""Batch jobs that read inputs, run analyses and write result tables."""
