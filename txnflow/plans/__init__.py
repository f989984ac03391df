"""Runnable jobs: each binds the tables under a dataset root to operators.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table
per name, and returns a DataFrame.  Jobs that write (the lake, the totals
store, the warehouse, stream sinks) write under the shared checkpoint
folder and return what they wrote, read back.
"""
