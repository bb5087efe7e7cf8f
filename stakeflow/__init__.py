"""stakeflow: portfolio enrichment and round-feed analytics on Spark.

The package turns fetched listing pages, staged crawl records, a funding-round
feed and an organisation-profile feed into typed, enriched portfolio tables.
Every operator is a function from DataFrames to DataFrames (or Columns to
Columns) so that Catalyst sees one declarative plan per job.

Layout:

* ``sources``    table readers, JSON scans, sinks with atomic publishing
* ``functions``  native column expressions (dates, tags, names, amounts)
* ``operators``  reusable relational building blocks (keep-first, checked
                 broadcast, skew-safe ordered windows, HTML table rows, graphs)
* ``plans``      the jobs themselves, grouped by subject
* ``streaming``  Structured Streaming versions of the feed jobs
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` entry point per job
"""

__version__ = "0.1.0"
