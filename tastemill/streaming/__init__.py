"""Streaming jobs that incrementally update stored tables.

The jobs never drop late data, so they use no watermarks. Each provides exactly-once processing
across restarts, and its output does not depend on micro-batch boundaries.
"""
