"""Runnable jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write output take an ``out_dir``. Reusing the same directory resumes from its stored state;
if omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
