"""emporia: a Spark-native real-time e-commerce warehouse.

Database change feeds and app behaviour logs are turned into rule-driven
dimension tables, cleaned traffic records, fact tables and daily summaries.
Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so the same code runs over a batch of Parquet files or
under Structured Streaming.

Layout:

* ``sources``   - readers for feeds, rule feeds, the code dictionary, text.
* ``sinks``     - topic, upsert, dimension and serving-table writers.
* ``functions`` - column expressions (JSON parsing, calendars, numbers).
* ``operators`` - reusable relational building blocks (interval joins,
  latest-per-key, as-of rule application, tumbling windows, ...).
* ``plans``     - the warehouse jobs themselves, one function per job.
* ``streaming`` - the streaming forms of the jobs, with checkpointed progress.
"""

DEFAULT_DATABASE = "shopdb"
DEFAULT_ZONE = "+08:00"

__all__ = ["DEFAULT_DATABASE", "DEFAULT_ZONE"]
