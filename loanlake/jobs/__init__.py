"""Batch jobs. Each takes its paths from the caller and is safe to rerun after an interruption."""
