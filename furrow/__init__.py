"""furrow: retail and location data pipelines on Spark DataFrames.

The package loads raw shop snapshots into bronze tables with keyed merges,
conforms them into silver tables (with an address dead-letter queue), enriches
addresses against a gazetteer, and produces gold reports, marts and dashboard
feeds. It also turns landing text files (run logs, Ctrl-A dumps, cell puts,
JSON documents) into tables, and joins weather readings to restaurants by
geohash cell. Every job is a function from DataFrames to a DataFrame built
from native Spark expressions.
"""

__all__ = ["session"]
