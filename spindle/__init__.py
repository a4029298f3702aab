"""spindle: analytics jobs on Spark DataFrames.

The package turns raw tables (a movie catalogue stored as attribute rows,
hourly page-view count lines, book ratings, raw delimited feeds and small
categorical training sets) into typed relations, profiles, rankings, data
cubes, graph scores and decision trees. Every job is a Spark plan: the
functions take a SparkSession or DataFrames and return DataFrames, so Catalyst
chooses join strategies, prunes columns and pushes filters into the scans.

Layout:

- ``sources``: declared schemas, table loading, CSV and text round trips.
- ``functions``: column expressions for parsing raw text (strict integers,
  delimited fields, key prefixes, release dates, hour of a count file).
- ``operators``: reusable relational building blocks (frequency tables,
  ranking, histograms, sampling, cubes, graph algorithms, tree learning).
- ``plans``: the named jobs of each domain, built from the pieces above.
- ``streaming``: the Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
