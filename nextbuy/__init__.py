"""nextbuy: predict, from a shop's order and page-view logs, where each user buys next month.

The package is a set of DataFrame-to-DataFrame functions on Spark:

* ``sources``   reads the raw feeds (parquet, CSV, BIG5 text) and writes CSV / BIG5 sinks;
* ``functions`` holds column expressions (parsers, keys, labels);
* ``operators`` holds the table operations (refining, features, sampling, forests, submissions);
* ``plans``     wires operators into the jobs a data team runs (store and category predictors);
* ``streaming`` refines the raw feeds continuously with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
