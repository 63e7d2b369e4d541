"""Complete jobs over named tables. Each public job takes ``(spark, data_dir)``."""
