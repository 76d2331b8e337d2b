"""Structured Streaming jobs that update tables incrementally.

Sales rows can arrive months late and must not be dropped, so no job sets a watermark.
"""
