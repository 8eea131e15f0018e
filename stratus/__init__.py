"""Weather-observation analytics on Apache Spark.

The package turns raw current-conditions responses and hourly forecast blocks
into typed rows, ingests topic messages into a Parquet archive and a
time-series feed, and publishes per-city and per-day summaries.  Everything is
expressed with the DataFrame API so Catalyst plans it and the same operators
serve batch and Structured Streaming jobs.

Layout:

* ``stratus.sources``   readers for the tables, the topic and the archive
* ``stratus.sinks``     writers for the archive, views, topic and point store
* ``stratus.functions`` column-expression helpers (JSON, time text, escaping)
* ``stratus.operators`` ``DataFrame -> DataFrame`` building blocks
* ``stratus.plans``     runnable batch jobs of ``(spark, data_dir)``
* ``stratus.streaming`` Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
