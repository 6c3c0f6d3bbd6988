"""Queries and scheduled jobs over a folder of head-end tables.

Every query function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; the jobs additionally write their tables to an output folder.
"""
