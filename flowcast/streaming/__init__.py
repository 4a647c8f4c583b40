"""Structured Streaming jobs that incrementally update counts, features and forecasts.

Tollgate data can arrive days late and must not be dropped. Without a watermark, Spark's state
store could never evict a window. These jobs therefore keep their state in stored tables,
partitioned by date if they grow over time, and each micro-batch writes only the rows it changes.
"""
