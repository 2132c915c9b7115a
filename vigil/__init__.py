"""Data-quality checks, profiling, release drift and incident grouping as Spark jobs.

Every operator takes DataFrames keyed by a dataset, table or tenant column and
returns a DataFrame, so one Spark plan covers every file, report or signal.
"""

__version__ = "0.1.0"
