"""Batch reports and jobs, grouped by the team that runs them.

A report takes ``(spark, source)``, where ``source`` is the data lake directory to read, and returns
a DataFrame. A job also takes a ``target`` output directory; without one it performs a dry run.
"""
