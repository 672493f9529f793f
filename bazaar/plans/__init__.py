"""Jobs: the models wired together over a raw data folder, and the entry
points (``run_*``) that take ``(spark, source_dir)`` and return a DataFrame."""
