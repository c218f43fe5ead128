"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads its inputs from that folder (``<dir>/<table>.parquet``) and
returns a DataFrame; jobs that must persist results write them under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""
