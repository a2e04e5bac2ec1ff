"""matchday: a Spark-native warehouse for sports-post feeds.

The package turns a JSON post feed and changing operational tables into a
dimensional warehouse with DataFrames, Spark SQL and Structured Streaming:

* ``sources``   - readers for the landed feed, the message topic, source
  tables and headerless pipe-separated lookup files;
* ``functions`` - Column-returning helpers (keys, hashes, JSON literals,
  ISO instants, name normalisation);
* ``operators`` - reusable DataFrame-to-DataFrame steps (feed parsing and
  rule matching, mention explosion, Type 2 snapshots, incremental loads,
  hybrid Type 1 overlays, change-feed application, graph components);
* ``streaming`` - checkpointed streaming jobs (ingest, landing, archive,
  live windowed counts);
* ``plans``     - the named warehouse queries, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
