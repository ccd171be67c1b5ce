"""Structured Streaming jobs.

Each job stores its checkpoint and output in one folder and resumes from there. By default, a job
processes all available data and returns. If ``every`` is set, it runs at that trigger interval.

Statements can arrive months late and must still be processed, so no job uses a watermark.
State is persisted in tables, because a state store would grow without bound.
"""
