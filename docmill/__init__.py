"""docmill: turn document collections into fine-tuning datasets with Spark.

The package is a set of plain DataFrame functions grouped by role:

* ``docmill.functions`` - column expressions (text cleaning, path routing,
  reply parsing, Markdown rendering).
* ``docmill.sources`` - readers that turn listings, decoder outputs and raw
  bytes into typed DataFrames.
* ``docmill.operators`` - the DataFrame-in, DataFrame-out steps of the
  extraction and generation flows.
* ``docmill.sinks`` - writers for text corpora, JSON Lines, published splits
  and append-only logs.
* ``docmill.backends`` - model clients called from executors.
* ``docmill.plans`` - whole jobs composed from the operators.
* ``docmill.streaming`` - Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__version__ = "0.1.0"
