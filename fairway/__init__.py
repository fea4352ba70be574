"""fairway: forecasting ranked, multi-round golf competitions on Spark.

The package turns raw vendor feeds (player lists, ratings, skill snapshots,
nested round scores, rosters and vendor forecasts) into typed tables,
per-player history features, ridge models, simulated outcome probabilities,
back-tests and data-quality reports.  Every operator is a DataFrame-in,
DataFrame-out function keyed by ``event_id`` so that one job serves every
event at once.

Layout:

* ``fairway.sources``   reading raw tables and feeds, writing tables.
* ``fairway.functions`` column-level helpers (parsing, ranks, display, draws).
* ``fairway.operators`` the data work: staging, history, features, model,
  scenarios, evaluation, reporting and quality checks.
* ``fairway.plans``     runnable jobs taking ``(spark, tables_dir)``.
* ``fairway.streaming`` the streaming ingestion of the scores feed.
"""

__version__ = "0.1.0"
