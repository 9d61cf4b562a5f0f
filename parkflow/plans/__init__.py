"""Whole jobs over a folder of Parquet tables, one function per job.

Every function takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that write (history, messages, GeoJSON) put their output in a fresh
folder under the session's shared checkpoint folder and return what they wrote, read
back.
"""
