"""Structured Streaming jobs that incrementally maintain stored tables.

Each job takes streaming DataFrames and a target directory, and returns a ``StreamJob``. No job uses
a watermark, because late records must never be dropped.
"""
