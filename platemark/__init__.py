"""ETL for restaurant inspection records, from a paginated API to a star schema and reports."""

__version__ = "0.1.0"
