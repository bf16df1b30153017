"""Entity resolution for records of the same business with different names or permit numbers."""
