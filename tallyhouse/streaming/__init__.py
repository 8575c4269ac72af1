"""Streaming jobs that incrementally update stored tables as files arrive.

They share their logic with the batch jobs and produce the same results. They use no watermarks,
because late data is always accepted, and they keep all state in their tables rather than in Spark.
Each job creates its tables on startup so that they can be read before any file has arrived.
"""
