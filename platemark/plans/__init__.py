"""End-to-end jobs that combine the source, cleaning, warehouse and reporting layers."""
