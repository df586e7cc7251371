"""Batch jobs. Each takes ``(spark, source)``; jobs that write output also take ``output_dir``."""
