"""Ready-made jobs, each a function ``(spark, base_dir) -> DataFrame`` over the named tables."""
