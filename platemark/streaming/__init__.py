"""Streaming jobs that update tables incrementally with exactly-once semantics.

Records can arrive years late and must still be counted, so none of these streams sets a watermark.
"""
