"""Table readers and writers for Parquet, CSV, JDBC and the versioned store."""
