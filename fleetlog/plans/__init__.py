"""Jobs: each reads the pipeline's tables from a folder and returns the result as a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with documented defaults.  The
defaults are fixed dates, never the clock, so reruns give the same answer.
"""
