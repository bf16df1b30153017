"""Atomic operations on the star schema: loading, deleting and publishing."""
