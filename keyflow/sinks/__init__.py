"""Writers for text, per-key folders, Parquet, JSON, CSV, JDBC and catalog tables."""
