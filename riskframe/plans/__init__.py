"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

Defaults for dates and thresholds are the ones the application uses; every
one of them is an argument.
"""
