"""viewrank: windowed page-view analytics on Spark.

Joins page views to a changing table of users, totals view time and counts
distinct viewers of each page over hopping event-time windows, and ranks the
most-viewed pages for each gender. Every operator is a plain
``DataFrame -> DataFrame`` function built on Spark SQL, so the same code runs
as a batch backfill or inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
