"""Whole jobs over a folder of tables. Each public job is a function of ``(spark, data_dir)``."""
