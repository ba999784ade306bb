"""botsieve: click-stream bot detection on Spark.

Modules:

- ``settings``: detector profiles (window, rule limits, watermark, registry TTLs).
- ``functions``: column expressions (line cleaning, strict event parsing, rules, text).
- ``operators``: DataFrame operators (events, window statistics, partial merges, ordered
  scans, registry and set semantics).
- ``sources`` / ``sinks``: stored tables, spool folders, topic records, table writers and
  the key-value store writer.
- ``plans``: reports and jobs taking ``(spark, base_dir)``; reference SQL in ``*_sql``.
- ``streaming``: the event-time and arrival-time detectors and log ingestion.

Run ``python -m botsieve --help`` for the command line.
"""
