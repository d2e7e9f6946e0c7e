"""Built-in jobs. Each takes a SparkSession and a landing directory and returns a flat DataFrame.

Jobs that write tables also take ``warehouse_dir``. Reusing the same directory resumes from the previous
run; omitting it starts from an empty warehouse in the session's scratch directory.
"""
