"""File-driven Structured Streaming jobs over a landing folder of ride files.

- ``ingest``: landed files into the raw zone, each exactly once.
- ``watermark``: hourly counts with a 48-hour watermark and a quarantine for late rows.
- ``dedup``: each ride ID passed once, from the first file carrying it.
- ``totals``: per-driver running totals (streaming state) and per-file quality counts.
- ``idle``: drivers gone idle, each spell reported once.
- ``merge``: upsert of landed files into the ride table by clean ID, in landing order.

Every job runs with ``trigger(availableNow=True)`` and a checkpoint, so it takes the files that
are there, stops, and resumes from its progress on the next run.
"""
