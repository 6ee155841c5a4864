"""civicpulse: topic, sentiment and stance analytics over posts and their authors, on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), table readers and writers (``sources``), whole jobs
that read a folder of input tables (``plans``) and Structured Streaming jobs that
keep derived tables current (``streaming``).
"""

__version__ = "0.1.0"
