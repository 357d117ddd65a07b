"""usagelens: product-usage telemetry analytics on Apache Spark.

Raw application events, message-bus records and exported payload events are
turned into an hourly usage fact, and from there into feature rankings, user
activity spans, segments, funnels, sessions, data-quality reports and a TF-IDF
event search.  Every transformation is a DataFrame-to-DataFrame function so
Catalyst can push filters, prune columns and pick join strategies.

Layout:
    functions/  column expressions (timestamp parsing, rounding, tokens)
    operators/  DataFrame -> DataFrame transformations
    sources/    readers and writers for Parquet, CSV and JSON tables
    plans/      the named jobs, each taking (spark, data_dir)
    streaming/  Structured Streaming jobs sharing the batch transformations
"""

__version__ = "0.1.0"
