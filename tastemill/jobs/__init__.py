"""Batch jobs that read from and write to storage and are safe to rerun."""
