"""Warehouse constraints, data quality checks and audits of incoming batches."""
