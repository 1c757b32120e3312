"""monthlens: share, growth, outlier and lagged-correlation analytics for monthly series on Spark.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark's own
expressions, keyed by area and release ("edition"), so one job scores any
number of independent series. ``monthlens.plans.jobs`` holds the ready-made
jobs that read the raw tables from a folder and return their result.
"""

__version__ = "0.1.0"
