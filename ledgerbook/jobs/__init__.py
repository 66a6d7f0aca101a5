"""Runnable jobs. Each takes a Spark session and the folder of landed extract
tables, and returns its result as a DataFrame."""
