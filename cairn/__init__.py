"""cairn: a Spark-native loader, profiler and star-schema builder for marketplace sales feeds.

The library lands five e-commerce feeds (orders, per-order customer accounts, order items,
products and category translations) as raw text, profiles them for missing values, repeated
keys, failed casts and broken references, stages them under declared types, keys and checks
with a quarantine for rejected rows, and builds a sales star schema and marts from the staged
tables.  Every operator takes and returns Spark DataFrames and stays lazy; only the sinks and
validation gates run jobs.
"""

__version__ = "0.1.0"
