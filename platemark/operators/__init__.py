"""Domain-independent DataFrame operators that take column names as arguments."""
