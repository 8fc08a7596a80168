"""ETL jobs that read from and write to storage, configured by a JSON spec or called from Python."""
