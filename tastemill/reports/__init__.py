"""Audits and metrics for logs, ratings, models and stored recommendation lists."""
