"""ridelake: a Spark-native ride-sharing data platform.

It lands trip files, generates stand-in customer and driver dimensions, enriches trips into
rides, cleans keys, runs quality gates, publishes warehouse tables only when every check passes,
and reports on drivers, customers and ride patterns. Every job is expressed with the DataFrame,
Spark SQL and Structured Streaming APIs so that Catalyst plans it and the work spreads over the
cluster.

Subpackages:

- ``sources``: reading the landed tables and CSV text, writing CSV landing folders.
- ``functions``: column expressions (key cleaning, exact fare sums, seeded hashes, geometry).
- ``operators``: reusable multi-step operators (per-key row choice, distributed numbering,
  seeded key draws, interval sweeps, sessionization, nearest-rank percentiles).
- ``plans``: the jobs themselves, grouped by subject; each has a ``*_job(spark, base_dir)``
  entry that reads the tables it needs from ``base_dir``.
- ``streaming``: file-driven Structured Streaming jobs (ingest, watermarked counts, dedup,
  running totals, per-file quality).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
