"""Star schema reports: the six published reports, dashboards, visit histories and estimates."""
