"""The jobs, grouped by subject.

- ``cleaning``: key prefixes stripped and typed; clean zones.
- ``dimensions``: one row per customer and driver key; duplicate keys; domain checks.
- ``quality``: the publishing gate and row-level audits.
- ``landing``: landed CSV written and read back (declared, inferred, warehouse types).
- ``warehouse``: catalog tables, overwrite loads, gated and partitioned publishing.
- ``generation``: stand-in dimensions, key weights, trip enrichment.
- ``rides``: second-layout harmonisation, feed union, latest copy per ride.
- ``reports`` and ``timelines``: driver, customer and pattern reports.
- ``approximate``: sketches with stated error bounds, and sampling.
- ``models``: trip duration model and pickup hotspots.
- ``pipeline``: the daily run.
"""
