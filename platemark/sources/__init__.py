"""Sources and sinks: the source API, landed CSV, Parquet tables, databases and the catalog."""
