"""marketlake: a Spark-native batch and streaming engine for daily equity-market data.

Layers:

* ``sources``   – table schemas, Parquet and JDBC readers and the three write modes
                  (append, whole-snapshot replace, replace whole trade dates).
* ``functions`` – column expressions (numeric cleaning, tickers, change rates, check text)
                  and the HTML page reader that runs inside Arrow batches.
* ``operators`` – DataFrame -> DataFrame building blocks: page extraction, bar normalisation,
                  deduplication, marts, quality checks and bounded read queries.
* ``plans``     – composite daily jobs (listing, price and summary runs, corrections,
                  incremental refreshes) and the table-level entry points.
* ``streaming`` – Structured Streaming versions of the landing and maintenance jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
