"""reelbase: a PySpark library for nested film-catalog data.

Raw catalog replies are landed as Bronze bundles, cleaned into a flat
one-row-per-movie Silver table, extended with profit and return metrics
(the KPI table), and summarised into Gold rankings, searches, leaderboards,
chart tables, sketches and graph measures. Every step is a DataFrame
transformation built from Spark's own functions, so the same code runs on a
laptop or a cluster.

Sub-packages:

* ``functions`` -- column expressions (blank handling, pipe strings, tokens).
* ``operators`` -- generic ``DataFrame -> DataFrame`` transformations.
* ``sources``   -- table loading, JSON landing files, captured replies, sinks.
* ``plans``     -- the end-to-end jobs, each taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of Silver and ingest jobs.
"""

__version__ = "0.1.0"
