"""End-to-end jobs, each a function of ``(spark, data_dir)`` returning a DataFrame."""
