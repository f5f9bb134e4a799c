"""accesslens: web access-log analytics on Apache Spark.

Landed JSON-Lines files are loaded into a raw table of semi-structured
records, flattened into a typed clean table, and reported on through
DataFrame functions and SQL views.  Every transformation is a plain
``DataFrame -> DataFrame`` function so the same code serves batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"
