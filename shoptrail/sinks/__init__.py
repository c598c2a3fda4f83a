"""Idempotent sinks that prevent data loss and duplicate rows on reruns and restarts."""
