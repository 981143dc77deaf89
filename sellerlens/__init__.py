"""Seller analytics on Spark.

Builds the reporting datasets of an online marketplace -- sales and delivery
facts, monthly seller summaries, cleaned postal-code centroids, delivery alerts
and a set of operational reports -- as lazy DataFrame plans that run from the
Parquet or CSV scan to the sink on Spark.

Subpackages:

* ``sources``   -- declared schemas, table discovery, readers and sinks.
* ``functions`` -- column expressions (calendar parts, lead times, haversine,
  lookup labels).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (dedupe,
  enrichment joins, geocode cleaning, exact quantiles, sketches).
* ``plans``     -- the datasets and reports, one function per dataset.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``datasets``  -- one ``(spark, folder)`` job per dataset with default run dates.
* ``session``   -- the session settings the jobs are designed for.

``python -m sellerlens daily|sales`` runs a refresh from the command line.
"""

__version__ = "0.1.0"
