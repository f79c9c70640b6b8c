"""Structured Streaming jobs that incrementally update tables from the live poll feed.

Polls can arrive duplicated, out of order and days late. Monitors never drop late data: their output always equals the
batch result over everything received so far. Each micro-batch reads only the affected days, never the full history.
"""
