"""Structured Streaming jobs that update results incrementally as data arrives.

Statements can arrive months late, so these jobs use no watermark and never finalise a month. Each
job stores its checkpoint alongside its tables and labels every write with its micro-batch ID, so
replaying a batch after a restart is idempotent.
"""
