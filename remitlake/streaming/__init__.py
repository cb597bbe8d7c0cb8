"""Structured Streaming jobs.

Each job takes ``(spark, source, target)`` and a trigger configuration, ``pace``. By default it processes
all available data, stops, and returns its table. Rerunning with the same target resumes from the checkpoint.
"""
