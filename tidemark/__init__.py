"""tidemark: market time-series and news analytics on Spark.

The package is organised as plain ``DataFrame -> DataFrame`` building blocks
(``functions``, ``operators``), readers and writers (``sources``), whole jobs
over the raw tables (``plans``) and Structured Streaming jobs (``streaming``).
Every job takes the folder that holds the raw tables as an argument.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
