"""Cleaning and type conversion for raw records, with fault injection for testing."""
